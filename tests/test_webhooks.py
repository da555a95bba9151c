import datetime
import hashlib
import hmac
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from sequential_model import Books, assert_tables_match
from sequential_model import settle_webhooks as model_settle
from tollgate.compare import diff
from tollgate.functions import hmac_sha256_hex
from tollgate.plans import webhooks as W
from tollgate.schemas import TABLES
from tollgate.sources import Tables

SECRET = W.DEFAULT_WEBHOOK_SECRET


@pytest.mark.parametrize("key", ["k", "x" * 64, "long-key-" * 20, "ключ"])
def test_hmac_matches_python(spark, key):
    msgs = ["", "hello", "héllo wörld ✓", "{\n  \"a\": 1\n}"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r[0] for r in df.select(hmac_sha256_hex(F.col("m"), key)).collect()]
    want = [hmac.new(key.encode(), m.encode(), hashlib.sha256).hexdigest() for m in msgs]
    assert got == want


def test_rfc4231_case_2(spark):
    df = spark.createDataFrame([("what do ya want for nothing?",)], "m string")
    got = df.select(hmac_sha256_hex(F.col("m"), "Jefe")).first()[0]
    assert got == "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"


def test_verify_without_secret_rejects_everything(spark, sf001):
    v = W.verify_webhooks_job(spark, sf001, secret=None)
    assert v.where(F.col("verdict") == "valid").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_settle_matches_sequential_model(spark, tmp_path, name):
    t = Tables(spark, sf_dir(name))
    books = Books(t.payments, t.subscriptions, t.payment_transactions)
    want = model_settle(t.webhook_events, books, SECRET)
    out = str(tmp_path / "out")
    cols = [c for c in want[0] if c != "new_subscription_id"]
    got = W.settle_webhooks_job(spark, sf_dir(name), out_dir=out).select(*cols).collect()
    problem = diff(cols, want, cols, [r.asDict() for r in got])
    assert problem is None, problem
    written = {n: spark.read.parquet(f"{out}/{n}") for n in ("payments", "subscriptions", "payment_transactions", "payment_links_audit")}
    written["payment_transactions"] = t.payment_transactions.unionByName(written["payment_transactions"])
    assert_tables_match(books, written)


def test_replayed_feed_changes_nothing(spark, sf001):
    """Settling the feed, then settling it again against the written tables,
    accepts no payment twice."""
    t = Tables(spark, sf001)
    s = W.settle(t.webhook_events, t.payments, t.subscriptions, t.payment_transactions, SECRET)
    txns2 = t.payment_transactions.unionByName(s.transactions.drop("seq"))
    subs2 = W.apply_renewals(t.subscriptions, s.renewals)
    pays2 = W.apply_payment_updates(t.payments, s.payment_updates)
    again = W.settle(t.webhook_events, pays2, subs2, txns2, SECRET)
    assert again.outcomes.where(F.col("outcome") == "renewed").count() == 0
    assert again.transactions.count() == 0


def _signed(rows):
    """Made-up deliveries: (seq, body, forged?) with a signature over the body."""
    at = datetime.datetime(2026, 6, 1)
    return [(seq, at, "0" * 64 if forged else hmac.new(SECRET.encode(), body.encode(), hashlib.sha256).hexdigest(), body)
            for seq, body, forged in rows]


def _body(event, link="plink_x", payment="pay_x", amount=100):
    return json.dumps({"event": event, "payload": {"payment_link": {"entity": {"id": link}},
                                                   "payment": {"entity": {"id": payment, "amount": amount}}}})


def test_odd_bodies_are_routed(spark):
    bodies = {
        '{"event":"order.paid","payload":[]}': "ignored",
        '{"event":"payment_link.expired","payload":{"payment_link":{"entity":{"id":"plink_1"}},"payment":"none"}}': "expired",
        '{"event":"payment_link.paid","payload":{"payment_link":"text"}}': "ignored",
        '{"event":"payment_link.paid","payload":{"payment_li': "broken",
        _body("payment_link.paid") + " x": "broken", "{'event':'payment_link.paid'}": "broken", "{}][{}": "broken", "{}}{": "broken",
        "": "broken", "[]": "ignored", "{}": "ignored", _body("payment_link.paid"): "paid",
        "[" + _body("payment_link.paid", "in a list") + "]": "ignored", '{"event":NaN}': "broken", " 7": "ignored",
        '{"event":"order.paid",' + _body("payment_link.cancelled")[1:]: "cancelled", '{"event":{"event":"payment_link.expired"}}': "ignored",
    }
    events = spark.createDataFrame(_signed([(i, b, False) for i, b in enumerate(bodies)]), TABLES["webhook_events"])
    got = {r.body: r for r in W.route_webhooks(W.verify_webhooks(events)).collect()}
    assert {b: r.route for b, r in got.items()} == bodies
    assert [r.link_id for r in got.values() if r.route == "expired"] == ["plink_1"]


def test_amounts_are_read_as_numbers(spark):
    amounts = {"100": 100, "1e4": 10000, "2500.0": 2500, "12.5": None, '"300"': 300, '"x"': None, "null": None, "[]": None, "1e99": None}
    bodies = [_body("payment_link.paid").replace('"amount": 100', f'"amount": 5, "amount": {a}') for a in amounts]
    events = spark.createDataFrame(_signed([(i, b, False) for i, b in enumerate(bodies)]), TABLES["webhook_events"])
    got = W.route_webhooks(W.verify_webhooks(events)).orderBy("seq").collect()
    assert [(r.route, r.amount_paise) for r in got] == [("paid", a) for a in amounts.values()]


def test_huge_amounts_stop_nothing(spark, sf001):
    t = Tables(spark, sf001)
    link = t.payments.where("razorpay_payment_link_id LIKE 'plink_%' AND subscription_id IS NOT NULL").join(
        t.subscriptions.select(F.col("id").alias("subscription_id")), "subscription_id").first().razorpay_payment_link_id
    huge = 9_000_000_000_000_000
    events = spark.createDataFrame(_signed([
        (1, _body("payment_link.paid", link, "pay_new1", huge), True),
        (2, _body("payment_link.paid", link, "pay_new2", huge), False),
    ]), TABLES["webhook_events"])
    s = W.settle(events, t.payments, t.subscriptions, t.payment_transactions)
    assert [(r.outcome, r.amount) for r in s.outcomes.orderBy("seq").collect()] == [("rejected", None), ("renewed", None)]
    assert s.transactions.count() == 1


def test_later_deliveries_are_seen_in_the_same_session(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name != "webhook_events.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    feed, folder = Tables(spark, sf001).webhook_events, str(tmp_path / "webhook_events.parquet")
    feed.where("seq % 2 = 0").write.parquet(folder)
    half = W.audit_entries_job(spark, str(tmp_path)).count()
    feed.where("seq % 2 = 1").write.mode("append").parquet(folder)
    assert half < W.audit_entries_job(spark, str(tmp_path)).count() == W.audit_entries_job(spark, sf001).count()


def test_closing_and_rolling_write_their_tables(spark, sf001, tmp_path):
    closed = W.close_links_job(spark, sf001, out_dir=str(tmp_path / "close"))
    audit = spark.read.parquet(str(tmp_path / "close/payment_links_audit"))
    routed = W.route_webhooks_job(spark, sf001)
    want = routed.where("route IN ('expired', 'cancelled')").groupBy("route").count().collect()
    got = {r.action: r["count"] for r in audit.groupBy("action").count().collect()}
    assert got == {{"expired": "expired", "cancelled": "failed"}[r.route]: r["count"] for r in want}
    assert closed.count() == Tables(spark, sf001).payments.count()
    renewed = W.roll_subscriptions_job(spark, sf001, out_dir=str(tmp_path / "roll"))
    after = spark.read.parquet(str(tmp_path / "roll/subscriptions"))
    assert after.count() == Tables(spark, sf001).subscriptions.count() + renewed.count()
    old = renewed.select(F.col("old_subscription_id").alias("id")).distinct()
    assert {r.status for r in after.join(old, "id").collect()} == {"expired"}


def test_quarantine_holds_what_settlement_refuses(spark, odd):
    t = Tables(spark, odd)
    got = {r.seq: r for r in W.settlement_quarantine_job(spark, odd).collect()}
    s = W.settle(t.webhook_events, t.payments, t.subscriptions, t.payment_transactions)
    refused = {r.seq: r for r in s.outcomes.where("outcome IN ('rejected', 'broken')").collect()}
    assert {i: r.reason for i, r in got.items()} == {i: "broken" if r.outcome == "broken" else r.verdict for i, r in refused.items()}
    stored = {r.seq: r for r in t.webhook_events.collect()}
    assert all((r.signature, r.body, r.received_at) == (stored[i].signature, stored[i].body, stored[i].received_at) for i, r in got.items())
