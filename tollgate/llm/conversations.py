"""A prefix tree of conversations: what they have in common before they part.

Conversations that begin with the same turns share the nodes of those turns, so
a server that keeps its work for a prefix does it once for all of them.

A conversation's path is the digest and text length of each turn, one behind the
other.  Equal paths are counted first, so that any number of copies is one path.
The distinct paths are sorted and cut into shards.  Each shard packs its paths
into a double array: turn ids are dense within the shard, the child of node ``s``
by turn ``c`` is at ``base[s] + c``, and ``check`` there names ``s``.  A walk over
the arrays gives every path's nodes, and with them all counts.

Neighbouring shards share only the nodes that the last path of one has in common
with the first path of the next.  What must count once for such a node is left to
the last shard that has it, so the shards' parts add up to the whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.work import small, stored

#: A turn in a path: 16 bytes of digest, then the length of its text.
TURN = np.dtype([("high", ">u8"), ("low", ">u8"), ("size", ">i8")])
SHARD_TURNS = 400_000
#: The ids of a path's conversations are hashed in runs within so many bits.
RUN_BITS = 16
TRIES = 64
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class DoubleArray:
    """A trie packed into two arrays; node 0 is the root and turn ids start at 1."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self.size, self._from = 0, 1, 1

    def _reach(self, end: int) -> None:
        """Make room for the slots before ``end``."""
        if end > len(self.base):
            more = max(end, 2 * len(self.base)) - len(self.base)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])
        self.size = max(self.size, end)

    def _place(self, turns: np.ndarray) -> int:
        """A base at which the slots of all ``turns`` are free."""
        low, high = int(turns.min()), int(turns.max())
        free = self._from + np.flatnonzero(self.check[self._from : min(self.size, self._from + 16 * TRIES)] < 0)[:TRIES]
        free = free[free + high - low < self.size]
        fits = (self.check[(free - low)[:, None] + turns] < 0).all(1)
        if fits.any():
            self._from = int(free[fits.argmax()])
            return self._from - low
        self._from = self.size
        return self.size - low

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children to childless nodes; the children of a parent stand together."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]) if len(parents) else np.empty(0, np.int64)
        count = np.diff(np.r_[first, len(parents)])
        for a, n in zip(first[count > 1].tolist(), count[count > 1].tolist(), strict=True):
            base = self._place(turns[a : a + n])
            self._reach(base + int(turns[a : a + n].max()) + 1)
            self.base[parents[a]], self.check[base + turns[a : a + n]] = base, parents[a]
        alone = first[count == 1]  # they fill the gaps
        free = np.flatnonzero(self.check[: self.size] < 0)[: len(alone)]
        if (missing := len(alone) - len(free)) > 0:
            free = np.r_[free, self.size + np.arange(missing)]
            self._reach(self.size + missing)
        self.base[parents[alone]], self.check[free] = free - turns[alone], parents[alone]

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by each turn, -1 where there is none."""
        at = self.base[nodes] + turns
        inside = (at > 0) & (at < self.size)
        at = np.where(inside, at, 0)
        return np.where(inside & (self.check[at] == nodes), at, -1)


def turn_ids(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Dense ids from 1 for equal turns, in the order in which a search by levels meets them."""
    order = np.lexsort((turns["low"], turns["high"]))
    high, low = turns["high"][order], turns["low"][order]
    same = np.empty(len(turns), np.int64)
    same[order] = np.cumsum(np.r_[False, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]) if len(turns) else 0
    level = np.argsort(depth, kind="stable")
    out = np.empty(len(turns), np.int64)
    out[level] = pd.factorize(same[level])[0] + 1
    return out


def _common(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths have in common at their beginning; -1 without a second path."""
    if a is None or b is None:
        return -1
    x, y = (np.frombuffer(p, f"V{TURN.itemsize}") for p in (a, b))
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def tree_of(paths: pd.DataFrame, before: bytes | None = None, after: bytes | None = None) -> pd.DataFrame:
    """The nodes of sorted distinct paths (path, n, least, ends).

    ``before`` and ``after`` are the neighbouring shards' nearest paths.  Nodes
    shared with them get a ``key`` and partial counts; children of those get a
    ``parent_key`` instead of the parent's conversation.
    """
    turns = np.frombuffer(b"".join(paths["path"]), TURN)
    lengths = (paths["path"].str.len() // TURN.itemsize).to_numpy(np.int64)
    starts = np.cumsum(lengths) - lengths
    ids = turn_ids(turns, np.arange(len(turns)) - np.repeat(starts, lengths))

    trie, at, alive = DoubleArray(), np.zeros(len(paths), np.int64), np.flatnonzero(lengths)
    for depth in range(int(lengths.max(initial=0))):
        alive = alive[lengths[alive] > depth]
        node, turn = at[alive], ids[starts[alive] + depth]
        new = np.r_[True, (node[1:] != node[:-1]) | (turn[1:] != turn[:-1])]
        trie.add(node[new], turn[new])
        at[alive] = trie.child(node, turn)

    number, least = np.zeros(trie.size, np.int64), np.full(trie.size, np.iinfo(np.int64).max)
    depths, sizes, once = np.zeros(trie.size, np.int64), np.zeros(trie.size, np.int64), np.ones(trie.size, np.int64)
    n, smallest = paths["n"].to_numpy(np.int64), paths["least"].to_numpy(np.int64)
    number[0], least[0] = n.sum(), smallest.min()
    levels, keys = [np.zeros(1, np.int64)], {}
    ends, alive = np.zeros(len(paths), np.int64), np.arange(len(paths))
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        alive = alive[lengths[alive] >= depth]
        place = starts[alive] + depth - 1
        node = ends[alive] = trie.child(ends[alive], ids[place])
        np.add.at(number, node, n[alive])
        np.minimum.at(least, node, smallest[alive])
        depths[node], sizes[node] = depth, turns["size"][place]
        levels.append(node[np.r_[True, node[1:] != node[:-1]]])

    for row, shared in ((0, _common(paths["path"].iloc[0], before)), (-1, _common(paths["path"].iloc[-1], after))):
        node, path, digest = 0, paths["path"].iloc[row], hashlib.sha256()
        for depth in range(shared + 1):
            if depth:
                step = (depth - 1) * TURN.itemsize
                digest.update(path[step : step + TURN.itemsize])
                node = int(trie.child(np.array([node]), ids[starts[row] + depth - 1 : starts[row] + depth])[0])
            keys[node] = digest.copy().digest()
            if row:
                once[node] = 0  # the next shard has it too

    children, leaves, saved = np.zeros(trie.size, np.int64), np.zeros(trie.size, np.int64), (number - once) * sizes
    parent, inner = trie.check, np.zeros(trie.size, bool)
    for level in levels[:0:-1]:
        inner[parent[level]] = True
        leaves[level] += once[level] * ~inner[level]
        for total, own in ((children, once), (leaves, leaves), (saved, saved)):
            np.add.at(total, parent[level], own[level])
    leaves[0] += once[0] * ~inner[0]

    every = np.concatenate(levels)
    digests = np.full(trie.size, None, object)
    digests[ends] = paths["ends"]
    key = [keys.get(node) for node in every.tolist()]
    above = [keys.get(p) if node else None for node, p in zip(every.tolist(), parent[every].tolist(), strict=True)]
    known = (every > 0) & np.array([k is None for k in above])
    return pd.DataFrame({
        "key": key, "parent_key": above, "depth": depths[every], "conv_id": least[every],
        "parent_conv_id": pd.arrays.IntegerArray(least[parent[every]], ~known),
        "n_convs": number[every], "n_children": children[every], "n_leaves": leaves[every], "saved_tokens": saved[every], "ends_sha256": digests[every],
    })


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; arguments as for :func:`prefix_tree`."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    step = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", step.alias("step")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    steps = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["step"])  # nulls are not collected
    path = F.unhex(F.array_join(steps, "")).alias("path")
    return rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(path)


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Each distinct path with its number of conversations, their least id, the digest of their ids and its shard."""
    run = F.shiftright("conv_id", RUN_BITS).alias("run")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    runs = stored(paths.groupBy("path", run).agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), ids), "paths")
    shards = 1 + (runs.agg(F.sum(F.octet_length("path"))).first()[0] or 0) // (SHARD_TURNS * TURN.itemsize)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, last = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for path, n, least, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if last and last["path"] == path:
                    last["n"] += n
                    last["ends"].update(b"," + ids.encode())
                else:
                    last = {"path": path, "n": n, "least": least, "ends": hashlib.sha256(ids.encode()), "shard": shard}
                    out.append(last)
            yield from done(out[:-1])
            out = out[-1:]
        yield from done(out)

    def done(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_pylist([row | {"ends": row["ends"].hexdigest()} for row in rows])

    dealt = runs.repartitionByRange(shards, "path").sortWithinPartitions("path", "run").select("path", "n", "least", "ids")
    return stored(dealt.mapInArrow(merge, "path binary, n long, least long, ends string, shard long"), "distinct-paths")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of ``turns`` (conv_id, turn, role, text), a row per node.

    A conversation's turns are ordered by ``turn``, null first; a null role or
    text counts as empty, and rows without a conv_id are left out.  Turns with
    the same number, repeated rows among them, all stay, in a fixed order.
    ``conversations`` may name more ``conv_id``; those without turns count at the
    root.  The members of a node are the conversations that begin with its turns.

    Returns, per node: ``conv_id``, its smallest member; ``depth``, 0 for the
    root; ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves``,
    the childless nodes below it or itself; ``saved_tokens``, the bytes of text
    that its whole subtree need not repeat; and ``ends_sha256``, the digest of
    the ids, in order and with commas between, of members that end there.
    Without any conversation there is no node.
    """
    paths = _distinct_paths(conversation_paths(turns, conversations))
    order = Window.orderBy("shard")  # one row per shard
    edges = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))

    def nodes_of(group: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        return tree_of(group.sort_values("path", ignore_index=True), edge["before"].iloc[0], edge["after"].iloc[0])

    parts = paths.groupBy("shard").cogroup(edges.groupBy("shard")).applyInPandas(nodes_of, f"key binary, parent_key binary, {NODE}")
    nodes = stored(parts, "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = stored(nodes.where("key IS NOT NULL").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    ), "shared-nodes")
    above = small(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    columns = [c.split()[0] for c in NODE.split(", ")]
    apart = nodes.where("key IS NULL")
    below = apart.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(shared.where("depth > 0")).join(above, "parent_key")
    root = shared.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    out = apart.where("parent_key IS NULL").select(columns).union(below.select(columns)).union(root.select(columns))
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
