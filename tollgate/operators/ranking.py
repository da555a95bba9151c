"""Distributed row numbering.

A window ordered over a whole table (or over one very large group) runs in a
single task.  Here rows are first cut into ranges of a numeric bucket key that
follows the leading sort key (range bounds come from a one-row approximate
quantile aggregate).  Each (group, bucket) is numbered on its own, and the
offset of a bucket is the running count of the buckets before it.  Any
monotone cut gives the same numbers, so the approximate bounds only affect
balance, never the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_BUCKETS = 64
MAX_BUCKETS = 16384


def default_buckets(spark) -> int:
    """Twice the shuffle partition count, as a power of two in [64, 16384]."""
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        n = 200
    b = MIN_BUCKETS
    while b < 2 * n and b < MAX_BUCKETS:
        b *= 2
    return b


def _with_bucket(d: DataFrame, key: str, bounds: str, out: str, buckets: int) -> DataFrame:
    """Add ``out`` = number of ``bounds`` (sorted, ``buckets - 1`` of them)
    strictly below ``key``, by binary search: one projection per halving
    step, log2(buckets) array lookups per row."""
    d = d.withColumn(out, F.lit(0))
    step = buckets // 2
    while step >= 1:
        probe = F.element_at(F.col(bounds), F.col(out) + F.lit(step))
        d = d.withColumn(out, F.when(probe < F.col(key), F.col(out) + F.lit(step)).otherwise(F.col(out)))
        step //= 2
    return d


def cut_ranges(df: DataFrame, bucket_key: Column, buckets: int) -> DataFrame:
    """Add ``__bk``, the number of the range of ``bucket_key`` that a row is in:
    ``buckets`` ranges of about equal size, then one for NULL."""
    d = df.withColumn("__k", bucket_key.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = d.agg(F.percentile_approx("__k", probs, max(10000, 4 * buckets)).alias("__b"))
    d = _with_bucket(d.crossJoin(F.broadcast(bounds)), "__k", "__b", "__bi", buckets)
    bucket = F.when(F.col("__k").isNull(), F.lit(buckets)).otherwise(F.coalesce(F.col("__bi"), F.lit(0)))
    return d.withColumn("__bk", bucket.cast("int")).drop("__b", "__k", "__bi")


def rank_rows(df: DataFrame, order: list[Column], bucket_key: Column, out: str = "position",
              partition_by: list[str] | tuple = (), buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based row number in ``order`` (within ``partition_by``).

    ``bucket_key`` is numeric, ascending in the same direction as ``order``'s
    leading key, and NULL exactly where that key sorts last.  ``order`` must
    be a total order (end it with a unique key).  ``buckets`` (a power of
    two) defaults to twice the shuffle partition count.
    """
    if buckets is None:
        buckets = default_buckets(df.sparkSession)
    if buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    pcols = list(partition_by)
    d = cut_ranges(df, bucket_key, buckets)
    counts = d.groupBy(*pcols, "__bk").agg(F.count(F.lit(1)).alias("__n"))
    run = Window.partitionBy(*pcols).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select(*[F.col(c).alias(f"__o_{c}") for c in pcols], F.col("__bk").alias("__o_bk"),
                         F.coalesce(F.sum("__n").over(run), F.lit(0)).alias("__off"))
    numbered = d.withColumn("__w", F.row_number().over(Window.partitionBy(*pcols, "__bk").orderBy(*order)))
    conds = [F.col("__bk") == F.col("__o_bk")] + [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in pcols]
    if not pcols:
        offs = F.broadcast(offs)
    joined = numbered.join(offs, reduce(lambda a, b: a & b, conds), "inner")
    drop = ["__bk", "__w", "__off", "__o_bk"] + [f"__o_{c}" for c in pcols]
    return joined.withColumn(out, (F.col("__off") + F.col("__w")).cast("long")).drop(*drop)


def ts_key(c: Column) -> Column:
    """Numeric bucket key of a zone-less timestamp: microseconds since epoch."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
