"""Versions of table rows: rebuilt from a change log, and compared between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.plans.catalog import SUBSCRIPTION_STATUSES

#: Rows that share a digest when two tables are compared.
ROWS_A_RANGE = 1000


def replay_changes(log: DataFrame) -> DataFrame:
    """Apply a mixed log of subscription changes in order and judge each of them.

    ``log``: id, seq, changed_at, operation ('create', 'patch', 'status' or
    'delete'), device_count, price and status; seq is unique.  A create writes
    all three values.  A patch keeps what is NULL, and an empty device count,
    but writes a price of 0.  A status change writes a status.

    Returns the log with ``refused`` (NULL if the change was applied, else
    'exists', 'not_found' or 'invalid_status'), the row's values after the change
    and ``valid_to``, when the next applied change of the same id came.

    Whether an id exists only depends on whether a create or a delete came last,
    refused or not, so one sort by id and seq is enough and nothing is replayed
    row by row.
    """
    by_id = Window.partitionBy("id").orderBy("seq")
    before = by_id.rowsBetween(Window.unboundedPreceding, -1)
    operation = F.col("operation")
    create, life = operation == "create", F.when(operation.isin("create", "delete"), operation)
    exists = F.coalesce(F.last(life, ignorenulls=True).over(before) == "create", F.lit(False))
    allowed = (operation != "status") | F.coalesce(F.col("status").isin([*SUBSCRIPTION_STATUSES]), F.lit(False))
    refused = F.when(create & F.col("exists"), "exists").when(~create & ~F.col("exists"), "not_found").when(~allowed, "invalid_status")
    x = log.withColumn("exists", exists).withColumn("refused", refused)

    applied = F.col("refused").isNull()
    writes = {
        "device_count": (operation == "patch") & (F.col("device_count") != 0),
        "price": (operation == "patch") & F.col("price").isNotNull(),
        "status": operation == "status",
    }
    # A written value is wrapped, so that a create can write NULL.
    value = {c: F.last(F.when(applied & (create | w), F.struct(c)), ignorenulls=True).over(by_id)[c] for c, w in writes.items()}
    after = by_id.rowsBetween(1, Window.unboundedFollowing)
    until = F.first(F.when(applied, F.col("changed_at")), ignorenulls=True).over(after)
    return x.select("id", "seq", "operation", "changed_at", "refused", *[v.alias(c) for c, v in value.items()], until.alias("valid_to"))


def versions(replayed: DataFrame) -> DataFrame:
    """The versions that :func:`replay_changes` found, numbered per id, with the time each was valid."""
    number = F.row_number().over(Window.partitionBy("id").orderBy("seq"))
    return replayed.where("refused IS NULL AND operation <> 'delete'").select(
        "id", number.alias("version"), "operation", F.col("changed_at").alias("valid_from"), "valid_to", "device_count", "price", "status")


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """What differs between two versions of a table with the same columns and a unique ``key``.

    Rows are dealt to small groups by key, and each group gets a digest of its
    rows.  Only groups whose digests differ are compared row by row, so rows
    that did not change are read but hardly ever shuffled.

    Returns ``key``, ``change`` ('inserted', 'deleted' or 'changed') and
    ``changed_columns`` in the order of the columns, NULL unless 'changed'.  Two
    NULLs are equal; NULL differs from every value.
    """
    columns = old.columns
    groups = 1 + old.count() // ROWS_A_RANGE
    dealt = [df.select(columns).withColumn("__group", F.pmod(F.xxhash64(key), F.lit(groups))) for df in (old, new)]

    def digests(df: DataFrame) -> DataFrame:
        # A hash skips NULLs, so the places of NULLs are hashed with the values.
        nulls = F.array(*[F.col(c).isNull() for c in columns])
        sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)")) for seed in (1, 2)]
        return df.groupBy("__group").agg(F.struct(F.count("*"), *sums).alias("digest"))

    was, now = digests(dealt[0]), digests(dealt[1]).withColumnRenamed("digest", "other")
    differing = was.join(now, "__group", "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("__group")
    rows = [df.join(differing, "__group", "left_semi").select(F.col(key), F.struct(*columns).alias(name))
            for df, name in zip(dealt, ("a", "b"), strict=True)]
    both = rows[0].join(rows[1], key, "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("a").isNull(), "inserted").when(F.col("b").isNull(), "deleted").when(F.size("columns") > 0, "changed")
    return both.withColumn("columns", changed).select(
        key, change.alias("change"), F.when(change == "changed", F.col("columns")).alias("changed_columns")).where("change IS NOT NULL")
