"""Repeatable id assignment.

"Latest" means highest id, so new ids must follow arrival order (``seq``) and
exceed every existing id.  Ranks come from :func:`rank_rows`, which numbers
contiguous ranges of the order key separately, so no single task sees all
rows, and the result is the same on every recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.ranking import rank_rows


def current_max(df: DataFrame, key: str = "id", id_floor: int = 0) -> DataFrame:
    """One row, ``base``: the larger of the table's maximum id and ``id_floor``."""
    return df.agg(F.greatest(F.coalesce(F.max(key), F.lit(0)), F.lit(id_floor)).cast("long").alias("base"))


def dense_rank_by(df: DataFrame, order_col: str, out: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row by ``order_col`` (unique, not NULL)."""
    return rank_rows(df, [F.col(order_col).asc()], F.col(order_col), out, buckets=buckets)


def assign_ids(rows: DataFrame, existing: DataFrame, order_col: str = "seq", key: str = "id",
               existing_key: str = "id", id_floor: int = 0, buckets: int | None = None,
               order: list[Column] | None = None) -> DataFrame:
    """Give each row ``key`` = max(existing ids, id_floor) + rank by
    ``order_col`` (or by ``order``, whose leading key is ``order_col``)."""
    base = current_max(existing, existing_key, id_floor)
    if order is None:
        ranked = dense_rank_by(rows, order_col, "__rank", buckets)
    else:
        ranked = rank_rows(rows, order, F.col(order_col), "__rank", buckets=buckets)
    ranked = ranked.crossJoin(F.broadcast(base))
    return ranked.withColumn(key, (F.col("base") + F.col("__rank")).cast("long")).drop("base", "__rank")



def ids_by_order(rows: DataFrame, base: DataFrame, key: str, order_col: str = "seq") -> DataFrame:
    """Give each row ``key`` = ``base`` + ``order_col``.

    For ids that must only be fresh (above ``base``), unique and rising with
    a unique, positive arrival number: a plain projection, with no ranking
    pass, so it costs nothing at any scale.  Ids are not dense.
    """
    b = F.broadcast(base.select("base"))
    return rows.crossJoin(b).withColumn(key, (F.col("base") + F.col(order_col)).cast("long")).drop("base")
