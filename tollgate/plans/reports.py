"""Reports over the settled data: monthly revenue per client, the access
state of each client's fleet, the daily payment funnel, licence usage, the use
of each device and how many terms are renewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate import DEFAULT_AS_OF
from tollgate.functions import as_of_lit
from tollgate.operators.ranking import rank_rows
from tollgate.plans.entitlement import access_request_verdicts, device_entitlement, governing_subscriptions
from tollgate.sources.files import stored

EXPIRING_DAYS = 7


def revenue_by_month(txns: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client and calendar month of ``paid_at``: number of settled
    transactions and their total amount (partial aggregation before the
    shuffle; the client name is joined to the small aggregate afterwards)."""
    t = txns.where(F.col("paid_at").isNotNull()).select(
        "client_id", F.trunc(F.to_date("paid_at"), "month").alias("month"), "amount")
    g = t.groupBy("client_id", "month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"))
    c = clients.select(F.col("id").alias("__cid"), "company_name")
    return g.join(c, g.client_id == F.col("__cid"), "left").select(
        "client_id", "company_name", "month", "transactions", "amount")


def fleet_access_summary(devices, assignments, plans, subs, as_of=DEFAULT_AS_OF,
                         expiring_days: int = EXPIRING_DAYS) -> DataFrame:
    """Per client governing its devices (NULL for devices with no subscription):
    devices, devices granted access today, granted but expiring within
    ``expiring_days``, denied, and granted on a term that is not 'active'."""
    today = F.to_date(as_of_lit(as_of))
    g = governing_subscriptions(devices, assignments, plans, subs)
    granted = F.coalesce(F.col("end_date") >= today, F.lit(False))
    days = F.datediff(F.col("end_date"), today)
    return g.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count(F.when(granted, 1)).alias("granted"),
        F.count(F.when(granted & (days <= expiring_days), 1)).alias("expiring_soon"),
        F.count(F.when(~granted, 1)).alias("denied"),
        F.count(F.when(granted & ~F.coalesce(F.col("status_active"), F.lit(False)), 1)).alias("granted_not_active"),
    )


def payment_funnel(payments: DataFrame) -> DataFrame:
    """Per day of ``created_at``: attempts created that day and how many are
    now paid, expired, failed or still open, with the paid amount."""
    p = payments.where(F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("day"), "status", "amount")
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid"),
        F.count(F.when(F.col("status") == "expired", 1)).alias("expired"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "created", 1)).alias("open"),
        F.sum(F.when(F.col("status") == "paid", F.col("amount"))).cast("decimal(18,2)").alias("paid_amount"))


def licence_usage(assignments: DataFrame, subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per client: devices with an active assignment there, devices licensed
    by its in-date active terms (device count, 1 when missing or zero), and
    whether more devices run than are licensed."""
    today = F.to_date(as_of_lit(as_of))
    running = (assignments.where(F.col("is_active") & F.col("client_id").isNotNull() & F.col("device_id").isNotNull())
               .groupBy("client_id").agg(F.countDistinct("device_id").alias("active_devices")))
    licensed = (subs.where((F.col("status") == "active") & (F.col("end_date") >= today) & F.col("client_id").isNotNull())
                .groupBy("client_id").agg(
                    F.sum(F.coalesce(F.when(F.col("device_count") != 0, F.col("device_count")), F.lit(1)))
                    .cast("long").alias("licensed_devices")))
    x = running.join(licensed, "client_id", "full")
    active = F.coalesce(F.col("active_devices"), F.lit(0)).cast("long")
    lic = F.coalesce(F.col("licensed_devices"), F.lit(0)).cast("long")
    return x.select("client_id", active.alias("active_devices"), lic.alias("licensed_devices"),
                    (active > lic).alias("over_limit"))


def device_usage(requests: DataFrame, devices, assignments, plans, subs, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per device: whether it is in use, idle, locked out or dormant, and since when.

    All of a device's requests are judged by one term, which grants those up to
    its end date and denies those after it.  So the unbroken run of denials up
    to the last request starts at the first denial, and one aggregate finds it.
    """
    verdicts = access_request_verdicts(requests, devices, assignments, plans, subs).select("seq", "device_id", "outcome")
    denied = F.col("outcome") == "denied"
    seen = verdicts.where("device_id IS NOT NULL").join(requests.select("seq", "received_at"), "seq")
    seen = seen.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(denied, 1)).alias("denied"),
        F.max("received_at").alias("last_seen"), F.min(F.when(denied, F.col("received_at"))).alias("locked_out_since"))
    now = device_entitlement(devices, assignments, plans, subs, as_of)
    used, granted = F.col("requests").isNotNull(), F.col("access_granted")
    usage = (F.when(used & granted, F.lit("in_use")).when(used, F.lit("locked_out"))
             .when(granted, F.lit("idle")).otherwise(F.lit("dormant")))
    return now.join(seen, "device_id", "left").select(
        "device_id", "client_id", "subscription_id", "access_granted",
        F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("denied", F.lit(0)).alias("denied"),
        "last_seen", "locked_out_since", usage.alias("usage"))


def renewal_retention(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per application and month of term end: terms renewed on time, renewed
    late and lost, with the value of all and of those kept.

    A term's successor is the next one of the same client, application and plan
    row.  Terms are numbered within these and joined with the number after
    theirs, so a client with very many terms spreads over all tasks.
    """
    kind = ["client_id", "application_id", "device_plan_id"]
    terms = subs.select("id", *kind, "start_date", "end_date", "price")
    terms = stored(rank_rows(terms, [F.col("id").asc()], F.col("id"), "place", kind), "numbered-terms")
    following = terms.select(*[F.col(c).alias(f"next_{c}") for c in kind], (F.col("place") - 1).alias("next_place"),
                             F.col("start_date").alias("next_start"))
    same = F.col("place") == F.col("next_place")
    for c in kind:
        same &= F.col(c).eqNullSafe(F.col(f"next_{c}"))
    ended = terms.where(F.col("end_date") <= F.to_date(as_of_lit(as_of))).join(following, same, "left")
    kept = F.col("next_place").isNotNull()
    on_time = F.coalesce(F.col("next_start") <= F.col("end_date"), F.lit(False))
    price = F.coalesce("price", F.lit(0))
    return ended.groupBy("application_id", F.trunc("end_date", "month").alias("end_month")).agg(
        F.count(F.lit(1)).alias("ended"), F.count(F.when(on_time, 1)).alias("on_time"),
        F.count(F.when(kept & ~on_time, 1)).alias("late"), F.count(F.when(~kept, 1)).alias("lost"),
        F.sum(price).cast("decimal(18,2)").alias("ended_value"),
        F.sum(F.when(kept, price).otherwise(0)).cast("decimal(18,2)").alias("kept_value"))


RENEWAL_RETENTION_SQL = """
WITH t AS (
  SELECT *, lead(id) OVER w AS next_id, lead(start_date) OVER w AS next_start FROM subscriptions
  WINDOW w AS (PARTITION BY client_id, application_id, device_plan_id ORDER BY id)
)
SELECT application_id, CAST(date_trunc('month', end_date) AS DATE) AS end_month, count(*) AS ended,
       count(*) FILTER (WHERE next_start <= end_date) AS on_time,
       count(*) FILTER (WHERE next_id IS NOT NULL AND (next_start IS NULL OR next_start > end_date)) AS late,
       count(*) FILTER (WHERE next_id IS NULL) AS lost,
       CAST(sum(coalesce(price, 0)) AS DECIMAL(18,2)) AS ended_value,
       CAST(coalesce(sum(price) FILTER (WHERE next_id IS NOT NULL), 0) AS DECIMAL(18,2)) AS kept_value
FROM t WHERE end_date <= DATE '2026-06-15' GROUP BY ALL
"""

PAYMENT_FUNNEL_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'paid') AS paid, count(*) FILTER (WHERE status = 'expired') AS expired,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'created') AS open,
       CAST(sum(amount) FILTER (WHERE status = 'paid') AS DECIMAL(18,2)) AS paid_amount
FROM payments WHERE created_at IS NOT NULL GROUP BY CAST(created_at AS DATE)
"""

LICENCE_USAGE_SQL = """
WITH r AS (
  SELECT client_id, count(DISTINCT device_id) AS active_devices FROM device_assignment
  WHERE is_active AND client_id IS NOT NULL AND device_id IS NOT NULL GROUP BY client_id
), l AS (
  SELECT client_id, CAST(sum(coalesce(nullif(device_count, 0), 1)) AS BIGINT) AS licensed_devices
  FROM subscriptions WHERE status = 'active' AND end_date >= DATE '2026-06-15' AND client_id IS NOT NULL
  GROUP BY client_id
)
SELECT coalesce(r.client_id, l.client_id) AS client_id, CAST(coalesce(active_devices, 0) AS BIGINT) AS active_devices,
       coalesce(licensed_devices, 0) AS licensed_devices,
       coalesce(active_devices, 0) > coalesce(licensed_devices, 0) AS over_limit
FROM r FULL JOIN l ON r.client_id = l.client_id
"""

REVENUE_BY_MONTH_SQL = """
SELECT t.client_id, c.company_name, CAST(date_trunc('month', t.paid_at) AS DATE) AS month,
       count(*) AS transactions, CAST(sum(t.amount) AS DECIMAL(18,2)) AS amount
FROM payment_transactions t LEFT JOIN client_info c ON c.id = t.client_id
WHERE t.paid_at IS NOT NULL
GROUP BY t.client_id, c.company_name, CAST(date_trunc('month', t.paid_at) AS DATE)
"""


def fleet_access_summary_sql(entitlement_sql: str) -> str:
    return f"""
WITH e AS ({entitlement_sql})
SELECT client_id, count(*) AS devices, count(*) FILTER (WHERE access_granted) AS granted,
       count(*) FILTER (WHERE access_granted AND days_remaining <= {EXPIRING_DAYS}) AS expiring_soon,
       count(*) FILTER (WHERE NOT access_granted) AS denied,
       count(*) FILTER (WHERE access_granted AND NOT is_valid) AS granted_not_active
FROM e GROUP BY client_id
"""


def _fleet_sql() -> str:
    from tollgate.plans.entitlement import DEVICE_ENTITLEMENT_SQL

    return fleet_access_summary_sql(DEVICE_ENTITLEMENT_SQL)


FLEET_ACCESS_SUMMARY_SQL = _fleet_sql()


def revenue_by_month_job(spark, root):
    from tollgate.sources import Tables

    t = Tables(spark, root)
    return revenue_by_month(t.payment_transactions, t.client_info)


def fleet_access_summary_job(spark, root, as_of=DEFAULT_AS_OF):
    from tollgate.sources import Tables

    t = Tables(spark, root)
    return fleet_access_summary(t.devices_table, t.device_assignment, t.device_plan_devices, t.subscriptions, as_of)


def payment_funnel_job(spark, root):
    from tollgate.sources import Tables

    return payment_funnel(Tables(spark, root).payments)


def licence_usage_job(spark, root, as_of=DEFAULT_AS_OF):
    from tollgate.sources import Tables

    t = Tables(spark, root)
    return licence_usage(t.device_assignment, t.subscriptions, as_of)


def device_usage_job(spark, root, as_of=DEFAULT_AS_OF):
    from tollgate.sources import Tables

    t = Tables(spark, root)
    return device_usage(t.access_requests, t.devices_table, t.device_assignment, t.device_plan_devices, t.subscriptions, as_of)


def renewal_retention_job(spark, root, as_of=DEFAULT_AS_OF):
    from tollgate.sources import Tables

    return renewal_retention(Tables(spark, root).subscriptions, as_of)
