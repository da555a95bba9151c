"""Scans, filters and ordered picks over whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators.ranking import rank_rows


def _cols(items) -> list:
    if items is None:
        return []
    if isinstance(items, (str, Column)):
        return [items]
    return list(items)


def scan_table(df: DataFrame, cols=None, where: Column | str | None = None, order=None) -> DataFrame:
    """Optional filter, sort and projection.  Filters and projections reach
    the Parquet scan (pushed filters, pruned read schema)."""
    if where is not None:
        df = df.where(where)
    if order:
        df = df.orderBy(*_cols(order))
    if cols:
        df = df.select(*_cols(cols))
    return df


def sql_query(spark: SparkSession, sql: str, args: dict | None = None, fetch_all: bool = True) -> DataFrame:
    """Bound Spark SQL over registered views; ``fetch_all=False`` keeps the
    first row only (the SQL must order its rows for that to be defined)."""
    df = spark.sql(sql, args=args or None)
    return df if fetch_all else df.limit(1)


def count_rows(df: DataFrame, cond: Column | str | None = None) -> DataFrame:
    """One row, ``row_count``: rows where ``cond`` is true (NULL is false)."""
    if cond is not None:
        c = F.expr(cond) if isinstance(cond, str) else cond
        df = df.where(F.coalesce(c, F.lit(False)))
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_on(df: DataFrame, keys, order, tiebreak=None) -> DataFrame:
    """One whole row per distinct key (NULL is one key): the first in ``order``.

    Planned as a ranked window filtered to rank 1, which Spark turns into a
    per-partition group limit before the shuffle, so a hot key sends one row
    per map partition rather than all of its rows.
    """
    ordering = _cols(order) + _cols(tiebreak)
    w = Window.partitionBy(*_cols(keys)).orderBy(*ordering)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def first_row(df: DataFrame, cond, order: Sequence) -> DataFrame:
    """The first row of the filtered table in ``order`` (a top-1, not a sort)."""
    if cond is not None:
        df = df.where(F.coalesce(F.expr(cond) if isinstance(cond, str) else cond, F.lit(False)))
    return df.orderBy(*order).limit(1)


def last_row(df: DataFrame, cond, order: Sequence, last_key_desc: Column, tiebreak: Sequence = ()) -> DataFrame:
    """Like :func:`first_row`, with only the final key reversed.

    ``order`` holds the leading keys, ``last_key_desc`` the reversed final key
    and ``tiebreak`` the keys that make the pick unique.
    """
    if cond is not None:
        df = df.where(F.coalesce(F.expr(cond) if isinstance(cond, str) else cond, F.lit(False)))
    return df.orderBy(*order, last_key_desc, *tiebreak).limit(1)


def page_rows(df: DataFrame, start: int, end: int, order: Sequence[Column], bucket_key: Column) -> DataFrame:
    """A 1-based inclusive page of ``df`` in ``order`` with ``position``,
    ``total_count`` and ``is_last`` (the page's highest position).

    ``order`` and ``bucket_key`` are those of :func:`rank_rows`.  Rows are
    numbered range by range, so no task holds all rows before a deep page.
    """
    if start < 1 or end < start:
        raise ValueError("page bounds must satisfy 1 <= start <= end")
    total = df.agg(F.count(F.lit(1)).alias("total_count"))
    page = rank_rows(df, [*order], bucket_key, "position").where(F.col("position").between(start, end))
    last = F.col("position") == F.least(F.lit(end).cast("long"), F.col("total_count"))
    return page.crossJoin(F.broadcast(total)).withColumn("is_last", last)


def lookup_by_id(table: DataFrame, ids: DataFrame, key: str = "id", id_col: str = "id"):
    """Split requested ids into hits (with the table's row) and misses."""
    req = ids.select(F.col(id_col).alias(key)).where(F.col(key).isNotNull()).distinct()
    hits = table.join(req, key, "left_semi")
    misses = req.join(table.select(key), key, "left_anti")
    return hits, misses
