"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.sources.files import stored


#: So few edges are quicker merged in one task than dealt out.
FEW_EDGES = 500_000


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes and roots of all edges of one task."""
    into: dict = {}

    def root(node):
        while into[node] != node:
            into[node] = node = into[into[node]]
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            into.setdefault(a, a)
            into.setdefault(b, b)
            into[root(a)] = root(b)
        kind = batch.schema.types[0]
    if into:
        yield pa.RecordBatch.from_arrays([pa.array([*into], kind), pa.array([*map(root, [*into])], kind)], names=["node", "root"])


def connected(edges: DataFrame, few: int = FEW_EDGES) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``); connected nodes share a root.

    In each round every node merges into its first neighbour in an order that is
    new each time, unless it comes first itself, and the edges follow.  The
    number of rounds grows with the logarithm of the nodes, whatever the shape,
    and a node with very many neighbours only costs partial minimums.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    if edges.limit(few + 1).count() <= few:
        kind = edges.schema["a"].dataType.simpleString()
        return stored(edges.coalesce(1).mapInArrow(_merge, f"node {kind}, root {kind}"), "roots")
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        place = lambda node, turn=turn: F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("other"))
        into = stored(first.select("a", F.least("other", place("a")).getField("node").alias("into")), "merges")
        roots = stored(
            roots.join(into, roots["root"] == into["a"], "left").select("node", F.coalesce("into", "root").alias("root")), "roots"
        )
        moved = edges.join(into.withColumnRenamed("into", "x"), "a").join(into.select(F.col("a").alias("b"), F.col("into").alias("y")), "b")
        edges = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct(), "edges")
    return roots
