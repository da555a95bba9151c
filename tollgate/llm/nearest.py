"""Nearest neighbours by inner product, with a vantage-point tree per shard.

The distinct vectors are dealt to shards, and each shard gets one tree.  Query
vectors travel in blocks to every shard, and the best of all shards are ranked
at the end.

A vantage-point tree needs a metric, which the inner product is not.  One more
coordinate gives every indexed vector the length of the longest; among those,
the nearest to a query has the largest inner product with it.

A branch is left out when its least possible distance exceeds ``factor`` times
the distance of the worst neighbour held so far.  Factor 1 is exact search; less
is quicker and may miss some neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.work import stored

LEAF = 128
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 1_000


class Tree:
    """A vantage-point tree over rows of a matrix, searched for many queries at once.

    ``order`` lists the rows in tree order: a range's first row is its vantage
    point, the nearer half of the others comes next, then the farther half.
    ``bounds`` holds, by range start, the least and largest distance from the
    vantage point to either half.
    """

    def __init__(self, vectors: np.ndarray, longest: float, order: np.ndarray | None = None, bounds: np.ndarray | None = None):
        vectors = vectors.astype(np.float64)
        self._longest = longest
        extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self._points, self.bounds = np.hstack([vectors, extra[:, None]]), bounds
        self.order = np.arange(len(vectors)) if order is None else order
        if bounds is None:
            self.bounds = np.zeros((len(vectors), 4))
            self._build(0, len(vectors))
        self._points = self._points[self.order]

    def _build(self, a: int, b: int) -> None:
        if b - a <= LEAF:
            return
        rows = self.order[a + 1 : b]
        distance = np.sqrt(((self._points[rows] - self._points[self.order[a]]) ** 2).sum(1))
        near = np.argsort(distance, kind="stable")
        self.order[a + 1 : b], distance = rows[near], distance[near]
        middle = (a + 1 + b) // 2
        half = middle - a - 1
        self.bounds[a] = distance[0], distance[half - 1], distance[half], distance[-1]
        self._build(a + 1, middle)
        self._build(middle, b)

    def search(self, queries: np.ndarray, k: int, factor: float, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` nearest of each query, and which of them are filled in.

        Among equally near rows those with the smallest of ``ids`` are taken.
        Each query first looks into the one leaf where it would stand itself.
        The k-th distance there bounds its search through the whole tree, which
        all queries then walk together.
        """
        queries = np.hstack([queries.astype(np.float64), np.zeros((len(queries), 1))])
        self._queries, self._factor, self._ids = queries, factor, ids[self.order]
        self._square = (queries**2).sum(1)
        self._score, self._row = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        self._far = np.full(len(queries), np.inf)
        self._limit = np.full(len(queries), np.inf)
        everyone = np.arange(len(queries))
        self._visit(0, len(self.order), everyone, True)
        self._visit(0, len(self.order), everyone, False)
        return self.order[self._row], self._row >= 0

    def _distance(self, who: np.ndarray, score: np.ndarray) -> np.ndarray:
        """The distance that belongs to an inner product; all points are equally long."""
        return np.sqrt(np.maximum(self._square[who] + self._longest**2 - 2 * score.T, 0)).T

    def _keep(self, who: np.ndarray, a: int, score: np.ndarray) -> None:
        better = (score >= self._score[who, -1:]).any(1)
        who, score = who[better], score[better]
        k = self._score.shape[1]
        score = np.hstack([self._score[who], score])
        row = np.hstack([self._row[who], np.broadcast_to(np.arange(a, a + score.shape[1] - k), (len(who), score.shape[1] - k))])
        best = np.lexsort((self._ids[row], -score))[:, :k]
        self._score[who], self._row[who] = np.take_along_axis(score, best, 1), np.take_along_axis(row, best, 1)
        self._far[who] = self._distance(who, self._score[who, -1])

    def _visit(self, a: int, b: int, who: np.ndarray, first_look: bool) -> None:
        if not len(who) or a == b:
            return
        k = self._score.shape[1]
        # Summed in the same way for every pair, so that equal vectors' products are equal wherever they stand.
        score = np.einsum("qd,pd->qp", self._queries[who], self._points[a : b if b - a <= LEAF else a + 1])
        if not first_look:
            self._keep(who, a, score)
        if b - a <= LEAF:
            if first_look and b - a >= k:
                self._limit[who] = self._distance(who, np.partition(score, -k, 1)[:, -k])
            return
        distance, middle = self._distance(who, score[:, 0]), (a + 1 + b) // 2
        low, high, far_low, far_high = self.bounds[a]
        gaps = np.maximum(low - distance, distance - high), np.maximum(far_low - distance, distance - far_high)
        for half, gap, other in (((a + 1, middle), *gaps), ((middle, b), *gaps[::-1])):
            if first_look:
                go = gap < other if half[0] == middle else gap <= other
            else:
                # A tiny margin keeps rounding from leaving out a neighbour on the edge, or one that ties with it.
                go = gap <= self._factor * np.minimum(self._far[who], self._limit[who]) + 1e-7 * self._longest
            self._visit(*half, who[go], first_look)


def usable(vector: Column) -> Column:
    """True for vectors with some non-zero component and no null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; a row is no neighbour of its own
    vec_id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller vec_id.  Vectors
    that are null, zero or hold null or non-finite components take no part, and
    vectors meet only those of their own length.  Rows with equal vectors are
    indexed as one, with as many of their ids as a result can need.
    """
    vector = F.col("embedding").cast("array<double>").alias("embedding")
    points = vectors.select("vec_id", vector).where(usable(F.col("embedding"))).where("vec_id IS NOT NULL").distinct()
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = points.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    points = stored(points.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = points.agg(F.count("*"), F.max(length)).first()
    shards = max(1, -(-count // SHARD_VECTORS))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(group["embedding"].to_numpy())
        tree = Tree(matrix, longest)
        ids = np.concatenate(group["ids"].to_numpy()).astype(np.int64)
        parts = {"vectors": matrix, "ids": ids, "copies": group["ids"].str.len().to_numpy(np.int64), "tree_order": tree.order, "bounds": tree.bounds}
        key = {"size": matrix.shape[1], "shard": int(group["shard"].iloc[0])}
        return pd.DataFrame([key | {name: part.tobytes() for name, part in parts.items()}])

    placed = points.withColumn("size", F.size("embedding")).withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
    index = "size int, shard int, vectors binary, ids binary, copies binary, tree_order binary, bounds binary"
    trees = stored(placed.groupBy("size", "shard").applyInPandas(build, index), "trees")

    asked = queries.select("vec_id", vector).where(usable(F.col("embedding"))).where("vec_id IS NOT NULL").distinct()
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = asked.withColumn("size", F.size("embedding")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    packed = asked.groupBy("size", "block").agg(F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("embedding")).alias("queries"))
    packed = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            matrix = np.frombuffer(row.vectors).reshape(-1, row.size)
            tree = Tree(matrix, longest, np.frombuffer(row.tree_order, np.int64), np.frombuffer(row.bounds).reshape(-1, 4))
            copies, ids = np.frombuffer(row.copies, np.int64), np.frombuffer(row.ids, np.int64)
            own, asked = np.asarray(row.query_ids), np.asarray(row.queries).reshape(-1, row.size)
            # One more than asked for, as a query may find itself.
            found, filled = tree.search(asked, k + 1, factor, ids[np.cumsum(copies) - copies])
            query, place = np.nonzero(filled)
            point = found[query, place]
            score = (asked[query] * matrix[point]).sum(1)
            many = copies[point]
            first = np.repeat((np.cumsum(copies) - copies)[point] - np.cumsum(many) + many, many)
            out = pd.DataFrame({"query_id": np.repeat(own[query], many), "vec_id": ids[first + np.arange(many.sum())], "score": np.repeat(score, many)})
            out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            yield out.groupby("query_id").head(k)

    found = trees.join(packed, ["size", "shard"]).mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
