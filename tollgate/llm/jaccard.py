"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams.

An exact set join with prefix filtering:

* Each document's shingles are ordered rarest first, by the number of documents
  that have them.  Two sets that are similar enough share a shingle among their
  first few, the *prefix*.  Documents meet only at such shingles.  A shingle that
  no other document has brings nobody together, and of those that the same
  documents have, the first is enough.
* Where they meet, three filters drop pairs that cannot be similar enough: by
  the sets' sizes (length), by what is left behind the shared shingle
  (positional), and by a lower bound on how many shingles differ, from a short
  parity sketch of the sets (suffix).
* What remains is verified on whole sets, once per pair.

The result is the groups of linked documents, so links within a group that is
already known need no check.  Documents with equal sets are one node.  While many
pairs of different groups meet, as in a large group of near copies, the nodes at
a shared shingle meet only a single leader, each node's likeliest link is
verified, and linked nodes form groups; the next round takes other leaders.
Finally all pairs of different groups that still meet are verified.  A group of
n near copies thus takes about n comparisons a round instead of n * n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.exchange import COUNTS, SUMS, add_up, received, send, shorten
from tollgate.llm.wordhash import mix, shingle_sets, slices
from tollgate.llm.work import small, stored
from tollgate.operators.components import connected

#: Bytes of text in a chunk, and the least number of chunks.
CHUNK_BYTES, LEAST_CHUNKS = 1 << 23, 32
SKETCH = 4  # 64-bit words
#: Groups are narrowed down while that halves the pairs that meet across them, until those are at most so many per meeting node.
COMPARISONS = 16
#: A leader's set is compared with so many others in one task.
COMPARED = 500


def _sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    return [found for _, data, offsets in slices(texts) for found in shingle_sets(data, offsets, length)]


def _name(found: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal ones."""
    return int(mix(np.array([mix(found).sum() + np.uint64(len(found))]))[0].astype(np.int64))


def _sketch(found: np.ndarray) -> np.ndarray:
    """For each of 256 parts of all shingles, whether the set holds an odd number of them."""
    odd = np.bincount((mix(found) >> np.uint64(56)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, kind), *parts]).astype(kind))


def shingle_nodes(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``node`` (the set's name), its ``sketch`` and its prefix.

    Of the prefix only shingles that several documents have are kept, as
    ``tokens`` with their ``places`` in the whole order.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))

    def texts_of(docs: pa.Table) -> pa.Array:
        return docs["text"].cast(pa.large_string()).combine_chunks()

    def count(docs: pa.Table) -> pa.Table:
        every = np.concatenate(_sets(texts_of(docs), length))
        hashes, counts = np.unique(shorten(every), return_counts=True)
        return send(docs["chunk"][0].as_py(), hashes, counts[None], chunks)

    def describe(docs: pa.Table, sums: pa.Table) -> pa.Table:
        sets, counts = _sets(texts_of(docs), length), received(sums)[0]
        hashes = np.unique(shorten(np.concatenate([np.empty(0, np.uint64), *sets])))
        tokens, places = [], []
        for found in sets:
            common = counts[np.searchsorted(hashes, shorten(found))]
            order = np.argsort(common, kind="stable")[: len(found) + (-percent * len(found) // 100) + 1]
            place = np.flatnonzero(common[order] > 1)
            tokens.append(found[order[place]].view(np.int64))
            places.append(place)
        return pa.table({
            "doc_id": docs["doc_id"], "n": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array([*map(_name, sets)], pa.int64()),
            "sketch": _lists([*map(_sketch, sets)], np.int64), "tokens": _lists(tokens, np.int64), "places": _lists(places, np.int32),
        })

    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk")
    dealt = docs.select("doc_id", F.col("text").cast("string").alias("text")).select("*", chunk).groupBy("chunk")
    sums = dealt.applyInArrow(count, COUNTS).groupBy("range").applyInArrow(add_up, SUMS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, node long, sketch array<long>, tokens array<long>, places array<int>"
    return dealt.cogroup(sums.groupBy("chunk")).applyInArrow(describe, schema)


def _differing(a: str, b: str) -> Column:
    """At least how many shingles are in only one of two sets."""
    return sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)), F.lit(0))


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two nodes that meet at a shingle can be similar enough, by the length, positional and suffix filters."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))  # the shared shingle and all behind it
    both = n + m
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & (left * (100 + percent) >= both * percent)
        & (_differing(a, b) * (100 + percent) <= both * (100 - percent))
    )


def _verify(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are similar enough.

    The sets of all ``a`` travel to their ``b``, whose own set goes ahead of them.
    A node with very many partners is spread over several tasks.
    """
    spread = pairs.groupBy("b").agg((1 + F.floor(F.count("*") / COMPARED)).alias("tasks"))
    dealt = pairs.join(small(stored(spread, "spread")), "b").select("b", F.pmod(F.xxhash64("a"), "tasks").alias("task"), "a")
    sent = dealt.select("b", "task", F.col("a").alias("node"), F.lit(1).alias("turn")).union(
        dealt.select("b", "task", F.col("b").alias("node"), F.lit(0)).distinct())
    sent = stored(sent, "sent")
    wanted = stored(sent.select("node").distinct(), "wanted")
    sources = stored(nodes.select("node", "doc_id").join(small(wanted), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "sources")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _sets(batch.column(0), length)
            yield pa.RecordBatch.from_arrays([pa.array([*map(_name, found)], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "set"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            linked = []
            for b, node, turn, data in zip(*(batch.column(i) for i in range(4)), strict=True):
                found = np.frombuffer(data.as_buffer(), np.uint64)
                if turn.as_py() == 0:
                    first = found.copy()
                    continue
                at = np.minimum(np.searchsorted(first, found), len(first) - 1)
                shared = int((first[at] == found).sum())
                if 100 * shared >= percent * (len(first) + len(found) - shared):
                    linked.append((node.as_py(), b.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], names=["a", "b"])

    texts = docs.select("doc_id", "text").join(small(sources.select("doc_id")), "doc_id").select("text")
    whole = texts.mapInArrow(sets, "node long, set binary").join(small(sent), "node")
    met = whole.repartition("b", "task").sortWithinPartitions("b", "task", "turn").select("b", "node", "turn", "set")
    return met.mapInArrow(similar, "a long, b long")


def link_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are near duplicates.

    Texts are lower-cased (A-Z) and split at white space.  A text's set holds its
    distinct runs of ``length`` words; a shorter text is one run.  Two rows link
    if their sets share at least ``percent`` % of their union.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    over links.  Null, empty and blank texts have no shingles and link with
    nothing.  Repeated rows stay and link with each other.
    """
    nodes = stored(shingle_nodes(docs, length, percent), "shingle-sets")
    distinct = nodes.where("n > 0 AND size(tokens) > 0").dropDuplicates(["node"])
    places = stored(distinct.select("node", "n", "sketch", F.inline(F.arrays_zip(F.col("tokens").alias("token"), F.col("places").alias("place")))), "places")
    # Copies share whole passages.  Of shingles that the same nodes have, the first in the order brings the same pairs together as all do.
    who = places.groupBy("token").agg(
        F.count("*").alias("nodes"), F.bit_xor("node").alias("x"), F.bit_xor(F.xxhash64("node")).alias("y"), F.min("place").alias("first")
    )
    shared = stored(who.where("nodes > 1").groupBy("nodes", "x", "y").agg(F.min_by("token", "first").alias("token")).select("token"), "shared-shingles")
    meetings = stored(places.join(small(shared), "token"), "meetings")

    room = COMPARISONS * meetings.count()
    links, roots, tried, turn, before = None, None, None, 0, float("inf")

    def untried(met: DataFrame) -> DataFrame:
        """Without pairs that were verified in an earlier round."""
        return met if tried is None else met.join(small(tried), ["a", "b"], "left_anti")

    while True:
        turn += 1
        grouped = meetings.withColumn("root", F.col("node"))
        if roots is not None:
            grouped = stored(meetings.join(small(roots), "node", "left").withColumn("root", F.coalesce("root", "node")), "grouped")
        # Who still meets across groups: at each shingle, the nodes outside its largest group meet everyone.
        sizes = grouped.groupBy("token", "root").count().groupBy("token").agg(
            F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("most"), F.sum("count").alias("all")
        )
        sizes = stored(sizes.where("most < all"), "open-shingles")
        comparisons = sizes.agg(F.sum((F.col("all") - F.col("most")).cast("double") * F.col("all"))).first()[0] or 0
        if comparisons <= room or comparisons > before / 2:
            break
        before = comparisons
        # The other shingles stay within one group.
        grouped = stored(grouped.join(small(sizes.select("token")), "token", "left_semi"), "open-meetings")
        meetings = grouped.drop("root")
        # Copies with few changes have few rare shingles of their own before the shared ones: they lead first.
        row, rank = F.struct("node", "n", "sketch", "place", "root"), F.xxhash64("node", F.lit(turn))
        rank = F.struct("place", rank) if turn == 1 else rank
        leaders = grouped.groupBy("token").agg(F.min_by(row, rank).alias("l"))
        meet = (F.col("m.token") == F.col("l.token")) & (F.col("m.root") != F.col("l.root")) & _possible("m", "l", percent)
        met = grouped.alias("m").join(leaders.select("token", "l.*").alias("l"), meet)
        met = untried(met.select(F.col("m.node").alias("a"), F.col("l.node").alias("b"), _differing("m", "l").alias("differing")))
        likeliest = met.groupBy("a").agg(F.min_by("b", F.struct("differing", "b")).alias("b"))
        # Two nodes may choose each other.
        once = likeliest.groupBy(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).agg(F.min("a").alias("a"), F.max_by("b", -F.col("a")).alias("b"))
        pairs = stored(once.select("a", "b"), "pairs")
        found = stored(_verify(pairs, docs, nodes, length, percent), "links")
        both = pairs.union(pairs.select("b", "a"))
        tried = stored(both if tried is None else tried.union(both), "tried")
        links = found if links is None else links.union(found)
        roots = connected(links)

    rest = grouped.join(small(sizes.select("token", "main")), "token")
    meet = (F.col("m.token") == F.col("o.token")) & (F.col("m.root") != F.col("o.root")) & _possible("m", "o", percent)
    across = rest.where("root <> main").alias("m").join(rest.alias("o"), meet)
    across = across.select(F.least("m.node", "o.node").alias("a"), F.greatest("m.node", "o.node").alias("b")).distinct()
    pairs = stored(untried(across), "pairs")
    found = stored(_verify(pairs, docs, nodes, length, percent), "links")
    roots = connected(found if links is None else links.union(found))

    # Only sets that several documents have, or that are linked, need a look-up.
    smallest = nodes.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    linked = smallest.join(small(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    component = linked.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("copies").alias("documents"))
    named = stored(linked.join(component.where("documents > 1"), "root").select("node", "component_id"), "components")
    out = nodes.select("doc_id", F.col("n").alias("n_shingles"), "node").join(small(named), "node", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
