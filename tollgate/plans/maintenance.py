"""Table maintenance and ad-hoc access jobs built on the generic operators:
scans, SQL over the domain views, counts, ordered picks, paging, conditional
updates and deletes, archiving, one-row-per-key, and JSON export of plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import DEFAULT_AS_OF
from tollgate.functions import as_of_lit
from tollgate.operators import changes as ops
from tollgate.operators import relational as rel
from tollgate.plans.views import plans_grouped
from tollgate.sources import Tables, register_views
from tollgate.sources.sinks import export_json


def _t(spark, root):
    return Tables(spark, root)


def _write(spark, label, **frames):
    from tollgate.session import new_run_dir
    from tollgate.sources.sinks import write_table

    out = new_run_dir(spark, label)
    for name, df in frames.items():
        write_table(df, f"{out}/{name}")
    return out


def scan_table_job(spark: SparkSession, root: str, table: str = "payments",
                   cols=("id", "subscription_id", "status", "amount", "created_at"),
                   where: str | None = "status = 'paid'", order=("id",)) -> DataFrame:
    """Scan with projection, filter and sort; the filter and the projection
    reach the Parquet reader."""
    return rel.scan_table(_t(spark, root)[table], list(cols), where, list(order))


PAID_BY_CLIENT_SQL = """
SELECT p.client_id, c.company_name, count(*) AS paid_attempts, sum(p.amount) AS paid_amount
FROM payments p LEFT JOIN client_info c ON c.id = p.client_id
WHERE p.status = :status
GROUP BY p.client_id, c.company_name
"""


def sql_query_job(spark: SparkSession, root: str, sql: str = PAID_BY_CLIENT_SQL,
                  args: dict | None = None, fetch_all: bool = True) -> DataFrame:
    """Bound Spark SQL over views of the domain tables."""
    register_views(spark, root, ["client_info", "subscriptions", "payments"])
    return rel.sql_query(spark, sql, args if args is not None else {"status": "paid"}, fetch_all)


def count_rows_job(spark: SparkSession, root: str, table: str = "payments", condition: str | None = None):
    return rel.count_rows(_t(spark, root)[table], condition)


def distinct_on_job(spark: SparkSession, root: str, keys=("device_id",), order=("device_plan_id",)):
    """Each device's lowest plan row (the row entitlement uses for tier 2)."""
    p = _t(spark, root).device_plan_devices
    out = rel.distinct_on(p, list(keys), [F.col(c).asc() for c in order], [F.col("device_plan_id").asc()])
    return out.select("device_id", "device_plan_id", "plan_name", "plan_description", "subscription_duration_days")


def first_row_job(spark: SparkSession, root: str) -> DataFrame:
    """The paid payment first by client then payment time (NULL as largest)."""
    p = _t(spark, root).payments.select("id", "client_id", "paid_at", "status")
    order = [F.col("client_id").asc_nulls_last(), F.col("paid_at").asc_nulls_last(), F.col("id").asc()]
    return rel.first_row(p, F.col("status") == "paid", order).select("id", "client_id", "paid_at")


def last_row_job(spark: SparkSession, root: str) -> DataFrame:
    """Same order with only the final key reversed (NULL first)."""
    p = _t(spark, root).payments.select("id", "client_id", "paid_at", "status")
    out = rel.last_row(p, F.col("status") == "paid", [F.col("client_id").asc_nulls_last()],
                       F.col("paid_at").desc_nulls_first(), [F.col("id").asc()])
    return out.select("id", "client_id", "paid_at")


def page_rows_job(spark: SparkSession, root: str, start: int = 1001, end: int = 2000) -> DataFrame:
    p = _t(spark, root).payments.select("id")
    return rel.page_rows(p, start, end, [F.col("id").asc()], F.col("id")).select("id", "position", "total_count", "is_last")


def update_where_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expire active terms that ended before today; write the next table."""
    s = _t(spark, root).subscriptions
    today = F.to_date(as_of_lit(as_of))
    nxt, changed = ops.update_where(s, {"status": F.lit("expired"), "updated_at": as_of_lit(as_of)},
                                    (F.col("status") == "active") & (F.col("end_date") < today))
    _write(spark, "update-where", subscriptions=nxt)
    return changed.select("id", "status", "end_date", "updated_at")


def delete_where_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Drop failed attempts whose link expired before ``as_of``."""
    p = _t(spark, root).payments
    kept, count = ops.delete_where(p, (F.col("status") == "failed") & (F.col("expiry_date") < as_of_lit(as_of)))
    _write(spark, "delete-where", payments=kept)
    return kept.select("id", "status", "expiry_date").crossJoin(F.broadcast(count))


def archive_rows_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Move closed attempts older than a year to a backup table."""
    p = _t(spark, root).payments
    backup = spark.createDataFrame([], p.schema)
    cond = F.col("status").isin("expired", "failed") & (
        F.col("created_at") < as_of_lit(as_of) - F.expr("INTERVAL 365 DAYS"))
    remaining, nxt_backup, moved = ops.archive_rows(p, backup, cond)
    out = _write(spark, "archive-rows", payments=remaining, payments_backup=nxt_backup)
    kept = spark.read.parquet(f"{out}/payments").select("id", F.lit("kept").alias("location"))
    archived = spark.read.parquet(f"{out}/payments_backup").select("id", F.lit("archived").alias("location"))
    return kept.unionByName(archived)


EXPORT_SCHEMA = ("plan_name string, plan_description string, subscription_duration_days int, device_rows bigint, "
                 "devices array<struct<device_plan_id:bigint,device_id:bigint,device_uid:string,"
                 "device_name:string,created_at:timestamp_ntz>>")


def export_json_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write grouped plans as JSON lines with explicit nulls and read them back."""
    from tollgate.session import new_run_dir

    t = _t(spark, root)
    out = out_dir or new_run_dir(spark, "plans-json")
    export_json(plans_grouped(t.device_plan_devices, t.devices_table), out)
    back = spark.read.schema(EXPORT_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(out)
    return back.select("plan_name", "plan_description", "subscription_duration_days", "device_rows")


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM payments"

DISTINCT_ON_SQL = """
SELECT device_id, device_plan_id, plan_name, plan_description, subscription_duration_days
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY device_plan_id) AS rn FROM device_plan_devices)
WHERE rn = 1
"""

FIRST_ROW_SQL = """
SELECT id, client_id, paid_at FROM payments WHERE status = 'paid'
ORDER BY client_id ASC NULLS LAST, paid_at ASC NULLS LAST, id LIMIT 1
"""

LAST_ROW_SQL = """
SELECT id, client_id, paid_at FROM payments WHERE status = 'paid'
ORDER BY client_id ASC NULLS LAST, paid_at DESC NULLS FIRST, id LIMIT 1
"""

PAGE_ROWS_SQL = """
SELECT id, position, total_count, position = max(position) OVER () AS is_last
FROM (SELECT id, row_number() OVER (ORDER BY id) AS position, count(*) OVER () AS total_count FROM payments)
WHERE position BETWEEN 1001 AND 2000
"""

UPDATE_WHERE_SQL = """
SELECT id, 'expired' AS status, end_date, TIMESTAMP '2026-06-15 00:00:00' AS updated_at
FROM subscriptions WHERE status = 'active' AND end_date < DATE '2026-06-15'
"""

DELETE_WHERE_SQL = """
SELECT id, status, expiry_date,
       (SELECT count(*) FROM payments WHERE status = 'failed' AND expiry_date < TIMESTAMP '2026-06-15 00:00:00')
         AS deleted_count
FROM payments WHERE NOT coalesce(status = 'failed' AND expiry_date < TIMESTAMP '2026-06-15 00:00:00', false)
"""

ARCHIVE_ROWS_SQL = """
SELECT id, CASE WHEN coalesce(status IN ('expired', 'failed')
                 AND created_at < TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 365 DAY, false)
           THEN 'archived' ELSE 'kept' END AS location
FROM payments
"""

EXPORT_JSON_SQL = """
SELECT plan_name, plan_description, subscription_duration_days, count(*) AS device_rows
FROM device_plan_devices GROUP BY plan_name, plan_description, subscription_duration_days
"""
