"""Webhook settlement: apply the gateway's event feed in arrival order.

Steps, each a whole-table operator:

* :func:`verify_webhooks` - signature over the raw body (valid, unsigned, forged);
* :func:`route_webhooks` - parse the body and route it (paid, expired,
  cancelled, ignored, broken);
* :func:`match_paid_events` - paid event -> payment attempt -> subscription;
* :func:`accept_paid_events` - drop replays: a payment id settles once, at its
  lowest seq, unless it is already a transaction;
* :func:`settle` - all of the above as one chain of key joins producing one
  wide row per event, from which every output (outcomes, renewals, payment
  updates, transactions, audit rows) is a filter or projection.

Replays are removed with one aggregate (lowest seq per payment id) joined
back on ``seq``, which is unique, so a payment id delivered very many times
never lands in one task.  The per-link latest event is a ``max_by`` keyed by
``seq``.  Nothing is recursive: every renewal starts from the old term as
stored, so two payments for one term give overlapping successors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tollgate.functions import hmac_sha256_hex
from tollgate.operators.ids import current_max, ids_by_order
from tollgate.plans.renewal import DEFAULT_RENEWAL_DAYS, apply_renewals, old_terms, successor_columns
from tollgate.schemas import PAYMENT_LINKS_AUDIT, PAYMENT_TRANSACTIONS, PAYMENTS
from tollgate.session import new_run_dir
from tollgate.sources.files import stored
from tollgate.sources.sinks import write_table

DEFAULT_WEBHOOK_SECRET = "demo-webhook-secret-7f3a"

# Event names the gateway sends for payment links.
PAID_EVENT = "payment_link.paid"
EXPIRED_EVENT = "payment_link.expired"
CANCELLED_EVENT = "payment_link.cancelled"

# The fields that settlement reads from a delivery's body.
EVENT_BODY = ("event string, payload struct<payment_link: struct<entity: struct<id: string>>, "
              "payment: struct<entity: struct<id: string, amount: string>>>")
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Audit reasons written when a link closes.
EXPIRED_REASON = "Link expiry time reached"
CANCELLED_REASON = "Link cancelled by merchant or user"

# Description of a successor term whose old term had none.
RENEWAL_DESCRIPTION = "Transaction renewal for subscription #"



def verify_webhooks(events: DataFrame, secret: str | None = DEFAULT_WEBHOOK_SECRET) -> DataFrame:
    """Add ``verdict``: 'unsigned' (no signature), 'valid' (lower-case hex
    HMAC-SHA256 of the exact body bytes), else 'forged'."""
    sig = F.col("signature")
    expected = hmac_sha256_hex(F.col("body"), secret)
    verdict = (F.when(sig.isNull() | (sig == ""), F.lit("unsigned"))
               .when(F.coalesce(sig == expected, F.lit(False)), F.lit("valid"))
               .otherwise(F.lit("forged")))
    return events.withColumn("verdict", verdict)


def route_webhooks(verified: DataFrame) -> DataFrame:
    """Parse valid bodies: event_type, link_id, payment_id, amount_paise, route.

    Only text that is no JSON is 'broken'.  Fields that are missing, or stand
    where the body has another shape than expected, are NULL.
    """
    # The parser ignores text behind the first value.  Only a body that is one
    # whole value is a list's only element as well as a field.
    as_list = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>", STANDARD_JSON)
    as_field = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "map<string,string>", STANDARD_JSON)
    is_json = (F.size(as_list) == 1) & as_field.isNotNull()
    # Of members with the same name the last counts.
    read = F.when(F.col("body").rlike(r"^[ \t\r\n]*\{"), F.from_json("body", EVENT_BODY))
    x = verified.withColumn("__valid", F.coalesce(is_json, F.lit(False))).withColumn("__j", F.when(F.col("__valid"), read))

    ev = F.col("__j.event")
    link = F.col("__j.payload.payment_link.entity.id")
    pay = F.col("__j.payload.payment.entity.id")
    number = F.col("__j.payload.payment.entity.amount").try_cast("decimal(38,6)")  # 1e4 is a number, too
    amount = F.when(number == F.floor(number), number.try_cast(LongType()))
    route = (F.when(~F.col("__valid"), F.lit("broken"))
             .when((ev == PAID_EVENT) & link.isNotNull() & pay.isNotNull(), F.lit("paid"))
             .when(ev == EXPIRED_EVENT, F.lit("expired"))
             .when(ev == CANCELLED_EVENT, F.lit("cancelled"))
             .otherwise(F.lit("ignored")))
    return x.select(*verified.columns, ev.alias("event_type"), link.alias("link_id"),
                    pay.alias("payment_id"), amount.alias("amount_paise"), route.alias("route"))


def quarantined_webhooks(events: DataFrame, secret: str | None = DEFAULT_WEBHOOK_SECRET) -> DataFrame:
    """Deliveries that settlement refuses, as received, with the ``reason``:
    'unsigned', 'forged', or 'broken' for a signed body that is no JSON."""
    routed = route_webhooks(verify_webhooks(events, secret))
    reason = F.when(F.col("verdict") != "valid", F.col("verdict")).when(F.col("route") == "broken", F.lit("broken"))
    return routed.select("seq", "received_at", reason.alias("reason"), "signature", "body").where("reason IS NOT NULL")


def first_payment_per_link(payments: DataFrame, *columns: str) -> DataFrame:
    """Per link (or order) id: the lowest payment row, its subscription and ``columns``."""
    return (payments.where(F.col("razorpay_payment_link_id").isNotNull())
            .groupBy(F.col("razorpay_payment_link_id").alias("link_id"))
            .agg(F.min("id").alias("payment_row_id"), F.min_by("subscription_id", "id").alias("__link_sub"),
                 *[F.min_by(c, "id").alias(c) for c in columns]))


def match_paid_events(routed: DataFrame, payments: DataFrame, subs: DataFrame) -> DataFrame:
    """Paid events with their payment row and old term:
    'unknown_link', 'no_subscription' or 'matched'."""
    paid = routed.where((F.col("verdict") == "valid") & (F.col("route") == "paid"))
    # Payments far outnumber events: reduce them to the paid links before grouping.
    asked = payments.join(paid.select("link_id").distinct(), F.col("razorpay_payment_link_id") == F.col("link_id"), "left_semi")
    x = paid.join(first_payment_per_link(asked), "link_id", "left")
    s = subs.select(F.col("id").alias("__sid"), F.lit(True).alias("__sub_found"))
    x = x.join(s, F.col("__link_sub") == F.col("__sid"), "left")
    outcome = (F.when(F.col("payment_row_id").isNull(), F.lit("unknown_link"))
               .when(F.col("__sub_found").isNull(), F.lit("no_subscription"))
               .otherwise(F.lit("matched")))
    return x.select(*[c for c in paid.columns], "payment_row_id",
                    F.col("__link_sub").alias("subscription_id"), outcome.alias("match"))


def accept_paid_events(matched: DataFrame, txns: DataFrame, prior_accepted: DataFrame | None = None) -> DataFrame:
    """Known-link paid events that settle: the lowest seq of each payment id
    not already a transaction (nor accepted earlier, for streams)."""
    known = matched.where(F.col("match") != "unknown_link")
    done = txns.select(F.col("transaction_id").alias("payment_id")).where(F.col("payment_id").isNotNull())
    if prior_accepted is not None:
        done = done.unionByName(prior_accepted.select("payment_id"))
    fresh = known.join(done, "payment_id", "left_anti")
    first = fresh.groupBy("payment_id").agg(F.min("seq").alias("seq")).select("seq")
    return fresh.join(first, "seq", "left_semi")


@dataclass
class Settlement:
    outcomes: DataFrame          # one row per event
    accepted: DataFrame          # (payment_id, seq) accepted here
    renewals: DataFrame          # per renewed event: seq, old term, successor row fields
    payment_updates: DataFrame   # per link: last status event and last accepted paid event
    transactions: DataFrame      # new transaction rows (with seq)
    audit: DataFrame             # new audit rows (with seq)


def settle(events: DataFrame, payments: DataFrame, subs: DataFrame, txns: DataFrame,
           secret: str | None = DEFAULT_WEBHOOK_SECRET, prior_accepted: DataFrame | None = None,
           sub_id_base: DataFrame | None = None, txn_id_base: DataFrame | None = None,
           audit_id_base: DataFrame | None = None, renewal_days: int = DEFAULT_RENEWAL_DAYS) -> Settlement:
    """Settle one set of deliveries (one row per seq) against the tables.

    ``prior_accepted`` (payment_id) and the ``*_id_base`` one-row frames
    (column ``base``) let a stream continue from earlier batches.
    """
    # One row per event, written once; every output is a filter or projection
    # of it.  Only valid paid events are matched with payments and terms.
    routed = stored(route_webhooks(verify_webhooks(events, secret)).select(
        "seq", "received_at", "verdict", "route", "link_id", "payment_id", "amount_paise"), "routed-webhooks")
    valid = F.col("verdict") == "valid"
    is_paid = valid & (F.col("route") == "paid")
    matched = stored(match_paid_events(routed, payments, subs).select(
        "seq", "payment_id", "match", "payment_row_id", "subscription_id"), "matched-webhooks")
    accepted = accept_paid_events(matched, txns, prior_accepted).select("seq", F.lit(True).alias("__accepted"))
    e = routed.join(matched.select("seq", "payment_row_id", "subscription_id"), "seq", "left").join(accepted, "seq", "left")
    e = e.withColumn("__accepted", F.coalesce("__accepted", F.lit(False)))
    e = e.join(old_terms(subs), F.when(F.col("__accepted"), F.col("subscription_id")) == F.col("o_id"), "left")
    # An amount too large for a column becomes NULL instead of stopping the job.
    amount = F.when(F.col("__accepted"), (F.col("amount_paise").cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(14,2)"))
    e = e.select(
        "seq", "received_at", "verdict", "route", "link_id", "payment_id", "payment_row_id", "amount_paise",
        "subscription_id", "__accepted",
        amount.alias("amount"), F.col("o_id").isNotNull().alias("__renew"),
        *successor_columns("to_date(received_at)", RENEWAL_DESCRIPTION, renewal_days),
    )
    base = sub_id_base if sub_id_base is not None else current_max(subs)
    e = e.crossJoin(F.broadcast(base.select(F.col("base").alias("__base"))))
    e = e.withColumn("new_subscription_id", F.when(F.col("__renew"), F.col("__base") + F.col("seq")).cast("long"))
    e = stored(e.drop("__base"), "settled-webhooks")

    accepted = e.where(F.col("__accepted"))
    renew = e.where(F.col("__renew")).drop("__renew", "__accepted", "verdict", "route")
    outcome = (F.when(~valid, F.lit("rejected"))
               .when(F.col("route").isin("broken", "ignored", "expired", "cancelled"), F.col("route"))
               .when(F.col("payment_row_id").isNull(), F.lit("unknown_link"))
               .when(~F.col("__accepted"), F.lit("replay"))
               .when(~F.col("__renew"), F.lit("paid_no_subscription"))
               .otherwise(F.lit("renewed")))
    outcomes = e.select(
        "seq", "received_at", "verdict", F.when(valid, F.col("route")).alias("route"),
        F.when(valid, F.col("link_id")).alias("link_id"), F.when(valid, F.col("payment_id")).alias("payment_id"),
        outcome.alias("outcome"), F.when(is_paid, F.col("payment_row_id")).alias("payment_row_id"),
        "old_subscription_id", "new_subscription_id",
        F.when(F.col("__renew"), F.col("start_date")).alias("new_start_date"),
        F.when(F.col("__renew"), F.col("end_date")).alias("new_end_date"),
        F.when(F.col("__renew"), F.col("amount")).alias("amount"))
    valid_events = e.where(valid)

    # Payment attempts: last closing or accepted paid event per link.
    updates = link_updates(closing_events(valid_events), accepted)

    # Transactions.
    tx = renew.select(
        "seq", F.col("payment_id").alias("transaction_id"), F.col("link_id").alias("order_id"),
        F.col("new_subscription_id").alias("subscription_id"), "client_id",
        F.col("amount").try_cast("decimal(12,2)").alias("amount"), F.lit("INR").alias("currency"),
        F.lit("razorpay").alias("payment_method"), F.lit("paid").alias("status"),
        F.lit(None).cast("string").alias("payment_signature"), F.col("received_at").alias("paid_at"),
        F.col("received_at").alias("created_at"))
    tx = ids_by_order(tx, txn_id_base if txn_id_base is not None else current_max(txns), "id")
    tx = tx.select("seq", *PAYMENT_TRANSACTIONS.names)

    # Audit rows.
    paid_audit = renew.select(
        "seq", F.col("new_subscription_id").alias("subscription_id"), F.col("link_id").alias("razorpay_link_id"),
        F.lit("paid").alias("action"),
        F.to_json(F.struct(
            F.col("payment_id"), F.col("amount"), F.col("old_subscription_id"),
            F.date_format("end_date", "yyyy-MM-dd").alias("new_end_date"), F.lit("active").alias("new_status"),
            F.col("duration_days"))).alias("details"),
        F.col("received_at").alias("created_at"))
    close_audit = closing_audit(valid_events)
    audit = paid_audit.unionByName(close_audit)
    if audit_id_base is None:
        audit_id_base = F.broadcast(audit.sparkSession.range(1).select(F.lit(0).cast("long").alias("base")))
    audit = ids_by_order(audit, audit_id_base, "id").select("seq", *PAYMENT_LINKS_AUDIT.names)

    return Settlement(outcomes, accepted.select("payment_id", "seq"), renew, updates, tx, audit)


def closing_audit(valid: DataFrame) -> DataFrame:
    """One audit row (without id) per valid expired or cancelled event, known link or not."""
    expired = F.col("route") == "expired"
    return valid.where(F.col("route").isin("expired", "cancelled")).select(
        "seq", F.lit(None).cast("long").alias("subscription_id"), F.col("link_id").alias("razorpay_link_id"),
        F.when(expired, F.lit("expired")).otherwise(F.lit("failed")).alias("action"),
        F.to_json(F.struct(F.when(expired, F.lit(EXPIRED_REASON)).otherwise(F.lit(CANCELLED_REASON))
                           .alias("reason"))).alias("details"),
        F.col("received_at").alias("created_at"))


def closing_events(valid: DataFrame) -> DataFrame:
    """Valid expired / cancelled events with a link id, as link status events."""
    return valid.where(F.col("route").isin("expired", "cancelled") & F.col("link_id").isNotNull()).select(
        "link_id", "seq", "received_at",
        F.when(F.col("route") == "expired", F.lit("expired")).otherwise(F.lit("failed")).alias("status"),
        F.lit(None).cast("string").alias("payment_id"))


def link_updates(closing: DataFrame | None, accepted: DataFrame | None) -> DataFrame:
    """Per link id: the last status event (by seq) and the last accepted paid
    event.  Either input may be omitted."""
    parts = []
    if closing is not None:
        parts.append(closing)
    if accepted is not None:
        parts.append(accepted.select("link_id", "seq", "received_at", F.lit("paid").alias("status"), "payment_id"))
    ev = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    # Status as a small code keeps every aggregate buffer fixed-width (hash aggregation).
    code = F.when(F.col("status") == "paid", 1).when(F.col("status") == "expired", 2).otherwise(3)
    is_paid = F.col("status") == "paid"
    u = ev.withColumn("__code", code).groupBy("link_id").agg(
        F.max("seq").alias("seq"), F.max_by("__code", "seq").alias("__code"),
        F.max_by("received_at", "seq").alias("updated_at"),
        F.max(F.when(is_paid, F.col("seq"))).alias("paid_seq"),
        F.max_by(F.when(is_paid, F.col("payment_id")), F.when(is_paid, F.col("seq"))).alias("payment_id"),
        F.max_by(F.when(is_paid, F.col("received_at")), F.when(is_paid, F.col("seq"))).alias("paid_at"))
    status = F.when(F.col("__code") == 1, "paid").when(F.col("__code") == 2, "expired").otherwise("failed")
    return u.select("link_id", "seq", status.alias("status"), "updated_at", "paid_seq", "payment_id", "paid_at")


def apply_payment_updates(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Next payments table: every row whose link id has updates takes the
    last event's status and updated_at, and the last accepted paid event's
    payment id and paid_at (kept as stored when there is none)."""
    u = updates.select(F.col("link_id").alias("__link"), F.col("status").alias("__status"),
                       F.col("updated_at").alias("__upd"), F.col("payment_id").alias("__pay"),
                       F.col("paid_at").alias("__paid_at"))
    x = payments.join(u, payments.razorpay_payment_link_id == F.col("__link"), "left")
    hit = F.col("__link").isNotNull()
    repl = {
        "status": F.when(hit, F.col("__status")).otherwise(F.col("status")),
        "updated_at": F.when(hit, F.col("__upd")).otherwise(F.col("updated_at")),
        "razorpay_payment_id": F.when(F.col("__pay").isNotNull(), F.col("__pay")).otherwise(F.col("razorpay_payment_id")),
        "paid_at": F.when(F.col("__pay").isNotNull(), F.col("__paid_at")).otherwise(F.col("paid_at")),
    }
    return x.select(*[repl.get(c, F.col(c)).alias(c) for c in PAYMENTS.names])


# Jobs over a folder of tables -------------------------------------------------

def _t(spark, root):
    from tollgate.sources import Tables
    return Tables(spark, root)


def _settle_tables(spark, root, secret=DEFAULT_WEBHOOK_SECRET) -> Settlement:
    t = _t(spark, root)
    return settle(t.webhook_events, t.payments, t.subscriptions, t.payment_transactions, secret)


def verify_webhooks_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET):
    return verify_webhooks(_t(spark, root).webhook_events, secret).select("seq", "verdict")


def route_webhooks_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET):
    v = verify_webhooks(_t(spark, root).webhook_events, secret).where(F.col("verdict") == "valid")
    return route_webhooks(v).select("seq", "event_type", "link_id", "payment_id", "amount_paise", "route")


def settlement_quarantine_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET, out_dir: str | None = None):
    """Write refused deliveries to ``<out_dir>/quarantine`` (default: a new
    folder), for inspection and later replay, and return them."""
    path = f"{out_dir or new_run_dir(spark, 'settlement-quarantine')}/quarantine"
    write_table(quarantined_webhooks(_t(spark, root).webhook_events, secret), path)
    return spark.read.parquet(path)


def match_paid_events_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET):
    t = _t(spark, root)
    r = route_webhooks(verify_webhooks(t.webhook_events, secret).where(F.col("verdict") == "valid"))
    m = match_paid_events(r, t.payments, t.subscriptions)
    outcome = F.when(F.col("match") == "no_subscription", F.lit("no_subscription")).otherwise(F.col("match"))
    return m.select("seq", "link_id", "payment_id", "payment_row_id",
                    F.when(F.col("match") == "unknown_link", F.lit(None).cast("long"))
                    .otherwise(F.col("subscription_id")).alias("subscription_id"), outcome.alias("outcome"))


def close_links_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET, out_dir: str | None = None):
    """Payments after the valid expired and cancelled events alone.  Writes them
    and one audit row per event below ``out_dir`` (default: a new folder)."""
    t = _t(spark, root)
    r = stored(route_webhooks(verify_webhooks(t.webhook_events, secret).where(F.col("verdict") == "valid")).drop("body"),
               "routed-webhooks")
    out = out_dir or new_run_dir(spark, "close-links")
    none = spark.range(1).select(F.lit(0).cast("long").alias("base"))
    write_table(ids_by_order(closing_audit(r), none, "id").select(*PAYMENT_LINKS_AUDIT.names), f"{out}/payment_links_audit")
    write_table(apply_payment_updates(t.payments, link_updates(closing_events(r), None)), f"{out}/payments")
    return spark.read.parquet(f"{out}/payments").select(
        "id", "razorpay_payment_link_id", "status", "razorpay_payment_id", "paid_at", "updated_at")


def mark_paid_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET):
    """Payments after the accepted paid events alone."""
    t = _t(spark, root)
    r = route_webhooks(verify_webhooks(t.webhook_events, secret).where(F.col("verdict") == "valid"))
    acc = accept_paid_events(match_paid_events(r, t.payments, t.subscriptions), t.payment_transactions)
    nxt = apply_payment_updates(t.payments, link_updates(None, acc))
    return nxt.select("id", "razorpay_payment_link_id", "status", "razorpay_payment_id", "paid_at", "updated_at")


def roll_subscriptions_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET, out_dir: str | None = None):
    """The successor of every renewed term.  Writes the next subscriptions table
    below ``out_dir`` (default: a new folder)."""
    s = _settle_tables(spark, root, secret)
    out = out_dir or new_run_dir(spark, "roll-subscriptions")
    write_table(apply_renewals(_t(spark, root).subscriptions, s.renewals), f"{out}/subscriptions")
    return s.renewals.select(
        "seq", "old_subscription_id", "new_subscription_id", "client_id", "application_id", "device_plan_id",
        "device_count", "description", "start_date", "end_date", "duration_days", "price", "status", "created_by")


def record_transactions_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET):
    s = _settle_tables(spark, root, secret)
    return s.transactions.select("transaction_id", "order_id", "subscription_id", "client_id", "amount",
                                 "currency", "payment_method", "status", "payment_signature", "paid_at")


def audit_entries_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET):
    s = _settle_tables(spark, root, secret)
    return s.audit.select("seq", "subscription_id", "razorpay_link_id", "action", "details", "created_at")


def settle_webhooks_job(spark, root, secret: str | None = DEFAULT_WEBHOOK_SECRET, out_dir: str | None = None):
    """Settle the whole feed and write its outputs below ``out_dir`` (default:
    a new folder under the checkpoint root): quarantined events, next
    payments, next subscriptions, new transactions and audit rows.  Returns
    the per-event outcomes as written."""
    t = _t(spark, root)
    s = settle(t.webhook_events, t.payments, t.subscriptions, t.payment_transactions, secret)
    out = out_dir or new_run_dir(spark, "settle-webhooks")
    write_table(s.outcomes, f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    write_table(quarantined_webhooks(t.webhook_events, secret), f"{out}/quarantine")
    write_table(apply_payment_updates(t.payments, s.payment_updates), f"{out}/payments")
    write_table(apply_renewals(t.subscriptions, s.renewals), f"{out}/subscriptions")
    write_table(s.transactions.drop("seq"), f"{out}/payment_transactions")
    write_table(s.audit.drop("seq"), f"{out}/payment_links_audit")
    return outcomes.select("seq", "verdict", "route", "link_id", "payment_id", "outcome", "payment_row_id",
                           "old_subscription_id", "new_subscription_id", "new_start_date", "new_end_date", "amount")
