"""Running totals, maxima and last known values over groups of any size.

A window that runs through a group in order keeps the group in one task.  Here
the order is cut into ranges, as for row numbers.  Each range of a group is
worked through on its own, and what the ranges before it amount to is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators.ranking import cut_ranges, default_buckets, ts_key


def running(df: DataFrame, keys: list[str], order: list[str], before: bool = False, buckets: int | None = None,
            total: dict[str, str] | None = None, highest: dict[str, str] | None = None,
            latest: dict[str, str] | None = None) -> DataFrame:
    """Add columns that sum up each row's predecessors and, unless ``before``, the row itself.

    ``total``, ``highest`` and ``latest`` map new columns to the columns whose
    sum, maximum or last value that is not NULL they hold.  Rows are taken per
    ``keys`` by ``order``, ascending; no key or order column is NULL, and the
    order is unique within a group.  ``df`` is read several times: pass a stored
    or cheap table.
    """
    parts: dict[str, tuple[Column, Column, str]] = {}
    for out, column in (total or {}).items():
        parts[out] = F.sum(column), F.sum(column), "total"
    for out, column in (highest or {}).items():
        parts[out] = F.max(column), F.max(column), "highest"
    for out, column in (latest or {}).items():
        at = F.when(F.col(column).isNotNull(), F.struct(*order))
        parts[out] = F.last(column, ignorenulls=True), F.max_by(column, at), "latest"
    lead = F.col(order[0])
    lead = ts_key(lead) if df.schema[order[0]].dataType.typeName() == "timestamp_ntz" else lead
    cut = cut_ranges(df, lead, buckets or default_buckets(df.sparkSession))
    sums = cut.groupBy(*keys, "__bk").agg(*[of_range.alias(f"__{out}") for out, (_, of_range, _) in parts.items()])
    earlier = Window.partitionBy(*keys).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    merge = {"total": F.sum, "highest": F.max, "latest": lambda c: F.last(c, ignorenulls=True)}
    sums = sums.select(*keys, "__bk", *[merge[kind](f"__{out}").over(earlier).alias(f"__{out}") for out, (_, _, kind) in parts.items()])
    within = Window.partitionBy(*keys, "__bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    x = cut.select("*", *[value.over(within).alias(out) for out, (value, _, _) in parts.items()]).join(sums, [*keys, "__bk"])
    zero = F.lit(0)
    join = {
        "total": lambda own, past: F.coalesce(own, zero) + F.coalesce(past, zero), "highest": F.greatest, "latest": F.coalesce,
    }
    return x.select(*df.columns, *[join[kind](F.col(out), F.col(f"__{out}")).alias(out) for out, (_, _, kind) in parts.items()])
