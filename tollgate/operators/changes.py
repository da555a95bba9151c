"""Change primitives on immutable tables.

Parquet tables are not updated in place: each operator returns the next
version of the table (and the affected rows), which the caller writes to a
new location.  Conditions see the old values, and a NULL condition never
matches.  Change requests are DataFrames with a unique ``seq`` giving their
arrival order; several changes to one key are folded by ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tollgate import DEFAULT_AS_OF
from tollgate.functions import as_of_lit
from tollgate.operators.ids import assign_ids

OUTCOMES = ("accepted", "invalid", "not_found", "conflict")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(df: DataFrame, name: str) -> Column:
    """Empty in the sense of change requests: NULL, '' for text, 0 for numbers,
    an empty array for lists."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c.isNull() | (c == "")
    if isinstance(dtype, NumericType):
        return c.isNull() | (c == 0)
    if dtype.typeName() == "array":
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def validate_required(changes: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``missing_field`` (the first rule whose condition holds, in order)
    and ``valid``.  ``rules`` pairs a field label with a "missing" condition."""
    first = F.lit(None).cast("string")
    for label, cond in reversed(rules):
        first = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(first)
    return changes.withColumn("missing_field", first).withColumn("valid", F.col("missing_field").isNull())


def validate_status(changes: DataFrame, col: str, allowed) -> DataFrame:
    """Add ``valid``: the value is in ``allowed`` exactly (case-sensitive; NULL is invalid)."""
    return changes.withColumn("valid", F.coalesce(F.col(col).isin(list(allowed)), F.lit(False)))


def derive_terms(changes: DataFrame, start="start_date", end="end_date", duration="duration_days") -> DataFrame:
    """Complete a term: end = start + duration when end is empty; duration =
    end - start (possibly negative) when duration is empty; otherwise as given."""
    s, e, d = F.col(start), F.col(end), F.col(duration)
    d_given = d.isNotNull() & (d != 0)
    new_end = F.when(e.isNull() & s.isNotNull() & d_given, F.date_add(s, d.cast("int"))).otherwise(e)
    new_dur = F.when(~d_given & s.isNotNull() & e.isNotNull(), F.datediff(e, s)).otherwise(d).cast("int")
    return changes.withColumn(end, new_end).withColumn(duration, new_dur)


@dataclass
class Appended:
    table: DataFrame      # the next table
    rows: DataFrame       # the inserted rows, with their new ids and ``seq``


def append_rows(table: DataFrame, rows: DataFrame, key: str = "id", order_col: str = "seq",
                id_floor: int = 0, defaults: dict | None = None, order: list[Column] | None = None) -> Appended:
    """Insert ``rows``: ids continue above the table's maximum (or
    ``id_floor``) in ``order_col`` order; missing columns are NULL or the
    given defaults."""
    r = assign_ids(rows, table, order_col, key=key, existing_key=key, id_floor=id_floor, order=order)
    for name, value in (defaults or {}).items():
        val = value if isinstance(value, Column) else F.lit(value)
        r = r.withColumn(name, F.coalesce(F.col(name), val) if name in r.columns else val)
    extra = [c for c in r.columns if c not in table.columns]
    shaped = r.select(*[(F.col(f.name) if f.name in r.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in table.schema.fields], *extra)
    return Appended(table.unionByName(shaped.select(*table.columns)), shaped)


def update_where(table: DataFrame, values: dict, cond: Column | str):
    """Set ``values`` (column -> expression over old values) where ``cond``
    is true.  Returns (next_table, changed_rows)."""
    c = F.coalesce(F.expr(cond) if isinstance(cond, str) else cond, F.lit(False))
    x = table.withColumn("__hit", c)
    nxt = x.select(*[F.when(F.col("__hit"), _c(values[n])).otherwise(F.col(n)).alias(n) if n in values
                     else F.col(n) for n in table.columns], "__hit")
    return nxt.drop("__hit"), nxt.where(F.col("__hit")).drop("__hit")


def delete_where(table: DataFrame, cond: Column | str):
    """Remove rows where ``cond`` is true (NULL keeps the row).  Returns
    (kept_rows, one-row frame ``deleted_count``)."""
    c = F.coalesce(F.expr(cond) if isinstance(cond, str) else cond, F.lit(False))
    x = table.withColumn("__hit", c)
    kept = x.where(~F.col("__hit")).drop("__hit")
    count = x.agg(F.count(F.when(F.col("__hit"), 1)).cast("long").alias("deleted_count"))
    return kept, count


def archive_rows(table: DataFrame, backup: DataFrame, cond: Column | str):
    """Move rows where ``cond`` is true into ``backup``.  Returns
    (remaining, next_backup, moved).  remaining + moved = table."""
    c = F.coalesce(F.expr(cond) if isinstance(cond, str) else cond, F.lit(False))
    x = table.withColumn("__hit", c)
    moved = x.where(F.col("__hit")).drop("__hit")
    return x.where(~F.col("__hit")).drop("__hit"), backup.unionByName(moved), moved


def delete_by_key(table: DataFrame, ids: DataFrame, key: str = "id", id_col: str | None = None):
    """Hard-delete by key.  Returns (next_table, per requested id: ``deleted``)."""
    req = ids.select(F.col(id_col or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    hits = table.select(key).distinct().withColumn("__hit", F.lit(True))
    report = req.join(hits, key, "left").select(key, F.coalesce(F.col("__hit"), F.lit(False)).alias("deleted"))
    return table.join(req, key, "left_anti"), report


def fold_patches(changes: DataFrame, key: str, fields: list[str], order_col: str = "seq") -> DataFrame:
    """Per key, the last non-NULL value of each field by ``order_col``."""
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(order_col))).alias(f) for f in fields]
    return changes.groupBy(key).agg(*aggs, F.max(order_col).alias("__last_seq"))


def patch_table(table: DataFrame, folded: DataFrame, key: str, fields: list[str], stamp: dict | None = None):
    """Apply folded patches: a NULL keeps the old value.  Returns
    (next_table, patched_rows)."""
    f = folded.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__new_{c}") for c in fields],
                      F.lit(True).alias("__hit"))
    x = table.join(f, F.col(key) == F.col("__k"), "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    cols = []
    for n in table.columns:
        if n in fields:
            cols.append(F.coalesce(F.col(f"__new_{n}"), F.col(n)).alias(n))
        elif stamp and n in stamp:
            cols.append(F.when(hit, stamp[n]).otherwise(F.col(n)).alias(n))
        else:
            cols.append(F.col(n))
    nxt = x.select(*cols, hit.alias("__patched"))
    return nxt.drop("__patched"), nxt.where(F.col("__patched")).drop("__patched")


def outcome_column(valid: Column, found: Column | None = None, conflict: Column | None = None) -> Column:
    """'invalid', then 'not_found', then 'conflict', else 'accepted'."""
    o = F.when(~F.coalesce(valid, F.lit(False)), F.lit("invalid"))
    if found is not None:
        o = o.when(~F.coalesce(found, F.lit(False)), F.lit("not_found"))
    if conflict is not None:
        o = o.when(F.coalesce(conflict, F.lit(False)), F.lit("conflict"))
    return o.otherwise(F.lit("accepted"))


def stamp_now(as_of=DEFAULT_AS_OF) -> Column:
    return as_of_lit(as_of)


def first_per_key(df: DataFrame, key: str, order_col: str = "seq") -> DataFrame:
    """Rows that are the lowest ``order_col`` of their key (one aggregate and
    a semi-join on the unique order column, safe for very hot keys)."""
    first = df.groupBy(key).agg(F.min(order_col).alias(order_col)).select(order_col)
    return df.join(first, order_col, "left_semi")


__all__ = [
    "OUTCOMES", "missing", "validate_required", "validate_status", "derive_terms", "append_rows",
    "update_where", "delete_where", "archive_rows", "delete_by_key", "fold_patches", "patch_table",
    "outcome_column", "stamp_now", "first_per_key",
]
