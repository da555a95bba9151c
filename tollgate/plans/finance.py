"""Books against the gateway, and revenue earned over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.plans.checkout import DEFAULT_CHECKOUT_SECRET, verify_checkouts
from tollgate.plans.webhooks import DEFAULT_WEBHOOK_SECRET, route_webhooks, verify_webhooks
from tollgate.session import new_run_dir
from tollgate.sources.files import stored
from tollgate.sources.sinks import write_table


def payment_reconciliation(paid_events: DataFrame, confirmations: DataFrame, payments: DataFrame, txns: DataFrame) -> DataFrame:
    """One finding per payment id that the gateway or the books know.

    ``paid_events`` are routed paid webhooks, ``confirmations`` valid checkout
    confirmations.  All four sources are reduced together by payment id; only
    transactions whose payment row lacks that id look it up by order id.
    """
    w = paid_events.select("payment_id", F.struct("seq", "amount_paise").alias("event"))
    c = confirmations.select(F.col("razorpay_payment_id").alias("payment_id"), F.lit(True).alias("confirmed"))
    p = payments.select(F.col("razorpay_payment_id").alias("payment_id"), F.struct("id", "status", "amount").alias("payment"))
    t = txns.select(F.col("transaction_id").alias("payment_id"), F.struct("id", "amount", "order_id").alias("txn"))
    every = w.unionByName(c, True).unionByName(p, True).unionByName(t, True).where("payment_id <> ''")
    every = stored(every.groupBy("payment_id").agg(
        F.min_by("event", "event.seq").alias("event"), F.max("confirmed").alias("confirmed"),
        F.min_by("payment", "payment.id").alias("payment"), F.min_by("txn", "txn.id").alias("txn")), "payment-ids")
    open_orders = every.where("payment IS NULL AND txn.order_id IS NOT NULL").select("payment_id", F.col("txn.order_id").alias("order_id"))
    by_order = payments.withColumnRenamed("razorpay_payment_link_id", "order_id").join(open_orders, "order_id", "left_semi")
    by_order = by_order.groupBy("order_id").agg(F.min_by(F.struct("id", "status", "amount"), "id").alias("order_payment"))
    x = every.join(open_orders.join(by_order, "order_id").drop("order_id"), "payment_id", "left")
    x = x.select(
        "payment_id", (F.col("event").isNotNull() | F.col("confirmed").isNotNull()).alias("gateway_confirmed"),
        (F.col("event.amount_paise").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("gateway_amount"),
        F.col("txn.amount").alias("recorded_amount"), F.col("txn").isNotNull().alias("recorded"),
        F.coalesce("payment", "order_payment").alias("row"))
    is_paid = F.coalesce(F.col("row.status") == "paid", F.lit(False))
    finding = (F.when(~F.col("recorded"), F.when(F.col("gateway_confirmed"), "not_recorded")
                      .when(is_paid, "paid_without_transaction").otherwise("closed_attempt"))
               .when(F.col("row").isNull(), "no_payment").when(~is_paid, "not_marked_paid")
               .when(F.col("recorded_amount") != F.coalesce("gateway_amount", "row.amount"), "amount_differs")
               .otherwise("settled"))
    return x.select("payment_id", "gateway_confirmed", "gateway_amount", "recorded_amount",
                    F.col("row.id").alias("payment_row_id"), finding.alias("finding"))


def received_at():
    return F.coalesce("paid_at", "created_at")


def unrecognisable(txns: DataFrame) -> DataFrame:
    """Transactions that no month can take, with the ``reason``."""
    reason = F.when(received_at().isNull(), F.lit("no_date")).when(F.col("amount").isNull(), F.lit("no_amount"))
    return txns.withColumn("reason", reason).where("reason IS NOT NULL")


def recognised_revenue(txns: DataFrame, subs: DataFrame) -> DataFrame:
    """Per client and month: received, earned as paid terms run, and still owed.

    A payment is earned evenly over the days of its term, in whole paise; one
    without a proper term when it is received.  Balances run over the months of
    a client, of which there are few however many payments it makes.
    """
    t = txns.where(received_at().isNotNull() & F.col("amount").isNotNull()).select(
        "client_id", "subscription_id", (F.col("amount") * 100).cast("long").alias("paise"), F.trunc(received_at(), "month").alias("month"))
    terms = subs.where("end_date > start_date").select(F.col("id").alias("subscription_id"), "start_date", "end_date")
    months = F.expr("sequence(trunc(start_date, 'month'), trunc(date_sub(end_date, 1), 'month'), interval 1 month)")
    spread = t.join(terms, "subscription_id", "left").withColumn("days", F.datediff("end_date", "start_date"))
    spread = spread.withColumn("month", F.explode(F.when(F.col("days").isNotNull(), months).otherwise(F.array("month"))))
    spread = spread.withColumn("before", F.greatest(F.datediff("month", "start_date"), F.lit(0)))
    spread = spread.withColumn("after", F.datediff(F.least(F.add_months("month", 1), "end_date"), "start_date"))
    earned = F.coalesce(F.expr("paise * after div days - paise * before div days"), "paise")
    none = F.lit(0).cast("long")
    flows = t.select("client_id", "month", F.col("paise").alias("received"), none.alias("earned")).union(
        spread.select("client_id", "month", none, earned))
    monthly = flows.groupBy("client_id", "month").agg(F.sum("received").alias("received"), F.sum("earned").alias("earned"))
    so_far = Window.partitionBy("client_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    monthly = monthly.withColumn("deferred", F.sum(F.col("received") - F.col("earned")).over(so_far))
    return monthly.select("client_id", "month", *[
        (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(c) for c in ("received", "earned", "deferred")])


RECOGNISED_REVENUE_SQL = """
WITH t AS (
  SELECT t.client_id, CAST(t.amount * 100 AS BIGINT) AS p, CAST(date_trunc('month', coalesce(t.paid_at, t.created_at)) AS DATE) AS m,
         s.start_date AS a, s.end_date AS b
  FROM payment_transactions t LEFT JOIN subscriptions s ON s.id = t.subscription_id AND s.end_date > s.start_date
  WHERE t.amount IS NOT NULL AND coalesce(t.paid_at, t.created_at) IS NOT NULL
), days AS (
  SELECT client_id, p, a, b, CAST(unnest(generate_series(a, b - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM t WHERE a IS NOT NULL
), flows AS (
  SELECT client_id, m, p AS received, CASE WHEN a IS NULL THEN p ELSE 0 END AS earned FROM t
  UNION ALL
  SELECT client_id, CAST(date_trunc('month', d) AS DATE), 0, (p * (d - a + 1)) // (b - a) - (p * (d - a)) // (b - a) FROM days
), g AS (SELECT client_id, m, sum(received) AS r, sum(earned) AS e FROM flows GROUP BY ALL)
SELECT client_id, m AS month, CAST(r / 100.0 AS DECIMAL(18,2)) AS received, CAST(e / 100.0 AS DECIMAL(18,2)) AS earned,
       CAST(sum(r - e) OVER (PARTITION BY client_id ORDER BY m) / 100.0 AS DECIMAL(18,2)) AS deferred
FROM g
"""


def payment_reconciliation_job(spark, root, webhook_secret: str | None = DEFAULT_WEBHOOK_SECRET,
                               checkout_secret: str | None = DEFAULT_CHECKOUT_SECRET):
    from tollgate.sources import Tables

    t = Tables(spark, root)
    events = route_webhooks(verify_webhooks(t.webhook_events, webhook_secret).where("verdict = 'valid'")).where("route = 'paid'")
    confirmations = verify_checkouts(t.checkout_confirmations, checkout_secret).where("valid")
    return payment_reconciliation(events, confirmations, t.payments, t.payment_transactions)


def recognised_revenue_job(spark, root, out_dir: str | None = None):
    """Write transactions without date or amount to ``<out_dir>/rejected``
    (default: a new folder) and return the months."""
    from tollgate.sources import Tables

    t = Tables(spark, root)
    write_table(unrecognisable(t.payment_transactions), f"{out_dir or new_run_dir(spark, 'recognised-revenue')}/rejected")
    return recognised_revenue(t.payment_transactions, t.subscriptions)
