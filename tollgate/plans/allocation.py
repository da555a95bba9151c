"""Which receipt paid for which term, and which attempt a stray payment most likely settles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.scans import running
from tollgate.plans import webhooks as W
from tollgate.plans.views import unsettled_payments
from tollgate.sources import Tables
from tollgate.sources.files import stored

MONEY = "decimal(38,2)"
#: Beyond any sum of money.
BEYOND = "99999999999999999999"
#: Sorts behind all stored times and dates.
LATEST = "9999-12-31"


def _laid_out(rows: DataFrame, order: str, label: str) -> DataFrame:
    """Lay the amounts of each client end to end: ``upto`` is where a row's money ends, ``start`` where it begins.

    A last row without id stands for all money beyond."""
    rows = stored(rows.where("client_id IS NOT NULL"), label)
    placed = running(rows, ["client_id"], [order, "id"], total={"upto": "amount"})
    placed = placed.select("client_id", F.col("upto").cast(MONEY).alias("upto"), "id", (F.col("upto") - F.col("amount")).cast(MONEY).alias("start"))
    beyond = rows.groupBy("client_id").agg(F.sum("amount").cast(MONEY).alias("start")).select(
        "client_id", F.lit(BEYOND).cast(MONEY).alias("upto"), F.lit(None).cast("long").alias("id"), "start")
    return placed.union(beyond)


def payment_allocation(txns: DataFrame, subs: DataFrame) -> DataFrame:
    """Spend each client's receipts on its terms, oldest first.

    Receipts and terms are laid out along the same line of money.  Wherever
    either ends, a stretch ends that one receipt and one term share: the next of
    each kind to end.  So there are no more stretches than rows, and no receipt
    is compared with terms it does not pay for.
    """
    last = F.lit(LATEST)
    receipts = txns.where("amount > 0").select(
        "client_id", "id", F.coalesce("paid_at", "created_at", last.cast("timestamp_ntz")).alias("at"), "amount")
    terms = subs.where("price > 0").select("client_id", "id", F.coalesce("start_date", last.cast("date")).cast("timestamp_ntz").alias("at"),
                                           F.col("price").alias("amount"))
    # A client with rows of one kind only has nothing but money beyond of the other.
    clients = receipts.select("client_id").union(terms.select("client_id")).where("client_id IS NOT NULL").distinct()

    def ends(rows: DataFrame, name: str, label: str) -> DataFrame:
        placed = _laid_out(rows, "at", label)
        none = clients.join(placed.select("client_id"), "client_id", "left_anti").select(
            "client_id", F.lit(BEYOND).cast(MONEY).alias("upto"), F.lit(None).cast("long").alias("id"), F.lit(0).cast(MONEY).alias("start"))
        return placed.union(none).select("client_id", (-F.col("upto")).alias("back"), F.struct("id", "start").alias(name))

    paid, due = ends(receipts, "receipt", "receipts"), ends(terms, "term", "terms")
    cuts = paid.withColumn("kind", F.lit(0)).unionByName(due.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    stretches = running(stored(cuts, "money-cuts"), ["client_id"], ["back", "kind"], latest={"r": "receipt", "t": "term"})
    amount = -F.col("back") - F.greatest("r.start", "t.start")
    found = stretches.where("r.id IS NOT NULL OR t.id IS NOT NULL").select(
        "client_id", F.col("r.id").alias("transaction_row_id"), F.col("t.id").alias("subscription_id"), amount.alias("amount")).where("amount > 0")
    nobody = receipts.selectExpr("client_id", "id AS transaction_row_id", "CAST(NULL AS BIGINT) AS subscription_id", "amount").union(
        terms.selectExpr("client_id", "CAST(NULL AS BIGINT)", "id", "amount")).where("client_id IS NULL")
    return found.union(nobody).withColumn("amount", F.col("amount").cast("decimal(12,2)"))


def likely_payments(events: DataFrame, payments: DataFrame, txns: DataFrame, window_hours: int = 72) -> DataFrame:
    """The open attempt that each unmatched paid event most likely settles.

    ``events``: seq, received_at, payment_id and amount_paise of paid deliveries
    whose link no payment knows.  Attempts and events of one amount are put in
    order of time, and each event takes the last attempt before it.
    """
    new = events.join(txns.select(F.col("transaction_id").alias("payment_id")), "payment_id", "left_anti")
    first = new.groupBy("payment_id").agg(F.min_by(F.struct("seq", "received_at", "amount_paise"), "seq").alias("e")).select("payment_id", "e.*")
    first = stored(first.withColumn("amount", (F.col("amount_paise").cast("decimal(20,0)") / 100).cast("decimal(20,2)")), "stray-payments")
    known = first.where("amount IS NOT NULL")
    attempts = unsettled_payments(payments, txns).where("created_at IS NOT NULL")
    attempts = attempts.withColumn("amount", F.col("amount").cast("decimal(20,2)")).join(known.select("amount").distinct(), "amount", "left_semi")
    attempt = F.struct(F.col("id").alias("payment_row_id"), "subscription_id", "created_at").alias("attempt")
    line = attempts.select("amount", F.col("created_at").alias("at"), F.lit(0).alias("kind"), "id", attempt).unionByName(
        known.select("amount", F.col("received_at").alias("at"), F.lit(1).alias("kind"), F.col("seq").alias("id")), allowMissingColumns=True)
    last = running(stored(line, "attempts-and-events"), ["amount"], ["at", "kind", "id"], latest={"last": "attempt"})
    age = F.timestamp_diff("MICROSECOND", F.col("last.created_at"), F.col("at"))
    taken = last.where("kind = 1").withColumn("age", age).where(F.col("age") <= window_hours * 3_600_000_000).select(
        F.col("id").alias("seq"), "last.payment_row_id", "last.subscription_id", F.floor(F.col("age") / 1_000_000).cast("long").alias("age_seconds"))
    claims = taken.groupBy("payment_row_id").agg(F.count("*").alias("claims"))
    out = first.join(taken.join(claims, "payment_row_id"), "seq", "left")
    return out.select("payment_id", "seq", "amount", "payment_row_id", "subscription_id", "age_seconds", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"))


def payment_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_allocation(t.payment_transactions, t.subscriptions)


def likely_payments_job(spark: SparkSession, root: str, window_hours: int = 72, secret: str | None = W.DEFAULT_WEBHOOK_SECRET) -> DataFrame:
    t = Tables(spark, root)
    routed = W.route_webhooks(W.verify_webhooks(t.webhook_events, secret))
    stray = W.match_paid_events(routed, t.payments, t.subscriptions).where("match = 'unknown_link'")
    return likely_payments(stray, t.payments, t.payment_transactions, window_hours)
