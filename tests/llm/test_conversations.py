"""The prefix tree against nodes built one conversation at a time."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm import conversations
from tollgate.llm.conversations import DoubleArray, prefix_tree


def _nodes(turns, more=()):
    """Every node, from plain lists."""
    by_id = {c: [] for c in more}
    for conv, turn, role, text in turns:
        if conv is not None:
            by_id.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv, rows in by_id.items():
        path = tuple(r[2:] for r in sorted(rows))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv, len(path) == depth))
    out = []
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaf = lambda p: not any(q[:-1] == p for q in members if q)
        ends = ",".join(str(c) for c, last in sorted(found) if last)
        out.append((
            min(found)[0], len(path), min(members[path[:-1]])[0] if path else None, len(found), len(children), sum(map(leaf, below)),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [400_000, 40, 1])
def test_prefix_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversations, "RUN_BITS", 3)
    pick = random.Random(shard_turns)
    # Made-up turns; few distinct ones, so that many conversations share a beginning.
    turns = [
        (conv - 5, n or None, pick.choice(["user", None, ""]), pick.choice(["é", "no", "yes please", None, "\x00", f"turn {pick.random()}"]))
        for conv in range(60) for n in range(pick.choice([1, 2, 3, 9]))
    ]
    turns += [(conv, n, "user", "the same") for conv in range(100, 140) for n in range(4)] + [(None, 1, "user", "nobody's")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS path", "2 AS n", "3 AS key")
    more = [3, 500, 501]
    got = prefix_tree(frame, spark.createDataFrame([(c,) for c in more], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == _nodes(turns, more)


def test_repeated_turns_and_empty_tables(spark, odd):
    turns = spark.read.parquet(os.path.join(odd, "conversations.parquet"))
    got = prefix_tree(turns)
    root = got.where("depth = 0").first()
    assert root.n_convs == turns.select("conv_id").distinct().count()
    assert got.agg(F.max("depth")).first()[0] == turns.groupBy("conv_id").count().agg(F.max("count")).first()[0]
    assert prefix_tree(turns.limit(0)).count() == 0


def test_double_array_finds_children_and_only_those():
    pick, trie, known, nodes = np.random.default_rng(2), DoubleArray(), {}, np.zeros(1, np.int64)
    for _ in range(5):
        edges = [(n, t) for n in nodes.tolist() for t in pick.choice(np.arange(1, 900), pick.choice([1, 1, 2, 30]), replace=False).tolist()]
        parents, turns = np.array(edges).T
        trie.add(parents, turns)
        found = trie.child(parents, turns)
        known |= dict(zip(edges, found.tolist(), strict=True))
        nodes = pick.choice(found, min(len(found), 60), replace=False)
    assert len({*known.values()}) == len(known) and min(known.values()) > 0
    every = np.array([(n, t) for n in {n for n, _ in known} for t in range(1, 900)])
    assert trie.child(*every.T).tolist() == [known.get((n, t), -1) for n, t in every.tolist()]
