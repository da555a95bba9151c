"""Jobs over periods, money, chains, versions and queues against the same rules applied row by row."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tollgate.operators.scans import running
from tollgate.plans import allocation, capacity, chains, coverage, views, webhooks
from tollgate.plans.history import replay_changes, table_changes, versions
from tollgate.sources import Tables

DATA = pytest.mark.parametrize("data", ["sf0.001", "odd"])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_running_values(spark):
    pick = random.Random(1)
    rows = [(pick.choice("aab"), n, pick.choice([None, 1, 5, 9])) for n in pick.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "k string, n long, v long")
    for before in (False, True):
        got = running(df, ["k"], ["n"], before, 64, total={"sum": "v"}, highest={"top": "v"}, latest={"last": "v"})
        want = []
        for k, n, v in rows:
            past = [(m, w) for j, m, w in sorted(rows, key=lambda r: r[1]) if j == k and w is not None and (m < n or (m == n and not before))]
            want.append((k, n, v, sum(w for _, w in past), max((w for _, w in past), default=None), past[-1][1] if past else None))
        assert _rows(got) == sorted(want, key=str)


@DATA
def test_entitlement_periods(spark, tmp_path, data):
    t = Tables(spark, sf_dir(data))
    terms, covered = defaultdict(set), defaultdict(set)
    for s in t.subscriptions.collect():
        if s.start_date and s.end_date:
            terms[s.client_id] |= {*range(s.start_date.toordinal(), s.end_date.toordinal() + 1)}
    for a in t.device_assignment.collect():
        last = dt.date.max if a.is_active else a.unassigned_at and a.unassigned_at.date()
        if a.assigned_at and last and None not in (a.client_id, a.device_id):
            covered[a.device_id] |= {d for d in terms[a.client_id] if a.assigned_at.date().toordinal() <= d <= last.toordinal()}
    want = []
    for device, days in covered.items():
        for day in sorted(d for d in days if d - 1 not in days):
            last = day
            while last + 1 in days:
                last += 1
            want.append((device, dt.date.fromordinal(day), dt.date.fromordinal(last), last - day + 1))
    assert want and _rows(coverage.entitlement_periods_job(spark, sf_dir(data), str(tmp_path))) == sorted(want, key=str)
    reasons = Counter(r.reason for r in spark.read.parquet(str(tmp_path / "left_out")).collect())
    assert reasons["no_end_date"] == t.subscriptions.where("start_date IS NOT NULL AND end_date IS NULL").count()
    assert reasons["no_assigned_at"] == t.device_assignment.where("assigned_at IS NULL").count()


@DATA
def test_payment_allocation(spark, data):
    t = Tables(spark, sf_dir(data))
    receipts, terms, want = defaultdict(list), defaultdict(list), []
    late = dt.datetime.max
    for r in sorted(t.payment_transactions.collect(), key=lambda r: (r.paid_at or r.created_at or late, r.id)):
        if r.amount and r.amount > 0:
            receipts[r.client_id].append([r.id, r.amount])
    for s in sorted(t.subscriptions.collect(), key=lambda s: (s.start_date or dt.date.max, s.id)):
        if s.price and s.price > 0:
            terms[s.client_id].append([s.id, s.price])
    for client in {*receipts, *terms}:
        a, b = receipts[client], terms[client]
        while a and b and client is not None:
            shared = min(a[0][1], b[0][1])
            want.append((client, a[0][0], b[0][0], shared))
            for line in (a, b):
                line[0][1] -= shared
                if not line[0][1]:
                    line.pop(0)
        want += [(client, i, None, left) for i, left in a] + [(client, None, i, left) for i, left in b]
    assert _rows(allocation.payment_allocation_job(spark, sf_dir(data))) == sorted(want, key=str)


@DATA
def test_payment_ledger(spark, data):
    root = sf_dir(data)
    t, want = Tables(spark, root), []
    clients = {c.id: (c.company_name, c.contact_person, c.email, c.phone) for c in t.client_info.collect()}
    for x in t.payment_transactions.collect():
        want.append(("transaction", x.id, x.subscription_id, x.client_id, x.order_id, x.transaction_id, x.amount, x.currency, None, x.status,
                     None, x.paid_at, x.created_at, x.created_at))
    settled = {x[i] for x in want for i in (4, 5)} - {None}
    for p in t.payments.collect():
        if p.status in ("created", "expired", "failed") and not {p.razorpay_payment_link_id, p.razorpay_payment_id} & settled:
            want.append(("payment", p.id, p.subscription_id, p.client_id, p.razorpay_payment_link_id, p.razorpay_payment_id, p.amount, p.currency,
                         p.payment_link_url, p.status, p.expiry_date, p.paid_at, p.created_at, p.updated_at))
    newest = lambda r: (r[12] is None, r[12] and dt.datetime(2100, 1, 1) - r[12], r[0], -r[1])
    want = [(*r, *clients.get(r[3], [None] * 4), n) for n, r in enumerate(sorted(want, key=newest), 1)]
    assert _rows(views.payment_ledger_job(spark, root)) == sorted(want, key=str)


@DATA
def test_likely_payments(spark, data):
    root = sf_dir(data)
    t = Tables(spark, root)
    at = {r.seq: r.received_at for r in t.webhook_events.collect()}
    paise = {r.seq: r.amount_paise for r in webhooks.route_webhooks_job(spark, root).collect()}
    known, first, want = {r.transaction_id for r in t.payment_transactions.collect()}, {}, []
    for r in webhooks.match_paid_events_job(spark, root).where("outcome = 'unknown_link'").orderBy("seq").collect():
        if r.payment_id not in known:
            first.setdefault(r.payment_id, r.seq)
    attempts = [r for r in views.unsettled_payments_job(spark, root).collect() if r.created_at]
    hours = 24 * 20
    for payment, seq in first.items():
        amount = None if paise[seq] is None else Decimal(paise[seq]) / 100
        fits = [r for r in attempts if r.amount == amount and dt.timedelta(0) <= at[seq] - r.created_at <= dt.timedelta(hours=hours)]
        best = max(fits, key=lambda r: (r.created_at, r.id), default=None)
        age = (at[seq] - best.created_at) // dt.timedelta(seconds=1) if best else None
        want.append([payment, seq, amount, best and best.id, best and best.subscription_id, age])
    claims = Counter(w[3] for w in want)
    got = allocation.likely_payments_job(spark, root, window_hours=hours)
    assert want and _rows(got) == sorted((tuple(w) + (claims[w[3]] if w[3] else 0,) for w in want), key=str)


def test_likely_payments_take_the_last_attempt_of_the_same_amount(spark):
    day = lambda h: dt.datetime(2026, 6, 1) + dt.timedelta(hours=h)  # made-up attempts and events
    attempts = [(1, 7, 100, day(0)), (2, 8, 100, day(5)), (3, 9, 100, day(5)), (4, 9, 250, day(1)), (5, 9, 100, day(9))]
    payments = spark.createDataFrame([(i, s, Decimal(a), at, "created", None, None) for i, s, a, at in attempts],
                                     "id long, subscription_id long, amount decimal(12,2), created_at timestamp_ntz, status string, "
                                     "razorpay_payment_link_id string, razorpay_payment_id string")
    txns = spark.createDataFrame([("pay_done", None)], "transaction_id string, order_id string")
    events = [(1, day(5), "a", 10000), (2, day(8), "b", 10000), (3, day(8), "b", 25000), (4, day(99), "c", 25000), (5, day(8), "d", None), (6, day(8), "pay_done", 10000)]
    events = spark.createDataFrame(events, "seq long, received_at timestamp_ntz, payment_id string, amount_paise long")
    got = {r.payment_id: (r.payment_row_id, r.age_seconds, r.claims) for r in allocation.likely_payments(events, payments, txns).collect()}
    assert got == {"a": (3, 0, 2), "b": (3, 3 * 3600, 2), "c": (None, None, 0), "d": (None, None, 0)}


def _chains(subs, pairs):
    subs, before = {s[0]: s for s in subs}, defaultdict(set)
    for old, new in pairs:
        if old in subs and new in subs and old < new:
            before[new].add(old)
    for i, (_, start, _) in subs.items():
        path = [i]
        while before[path[-1]]:
            path.append(max(before[path[-1]]))
        gaps = [(subs[a][1] - subs[b][2]).days if subs[a][1] and subs[b][2] else None for a, b in zip(path, path[1:])]
        yield i, path[1] if gaps else None, path[-1], len(gaps), gaps[0] if gaps else None, sum(g for g in gaps if g and g > 0)


@DATA
def test_renewal_chains(spark, data):
    t = Tables(spark, sf_dir(data))
    links = defaultdict(set)
    for p in t.payments.where("razorpay_payment_link_id IS NOT NULL").collect():
        links[p.razorpay_payment_link_id].add(p.subscription_id)
    pairs = [(old, x.subscription_id) for x in t.payment_transactions.collect() for old in links.get(x.order_id, ()) if old]
    want = _chains([(s.id, s.start_date, s.end_date) for s in t.subscriptions.collect()], [p for p in pairs if p[1]])
    assert _rows(chains.renewal_chains_job(spark, sf_dir(data))) == sorted(want, key=str)


def test_long_chains(spark):
    day, pick = dt.date(2026, 1, 1), random.Random(2)
    subs = [(i, day + dt.timedelta(days=pick.randrange(90)), pick.choice([None, day + dt.timedelta(days=pick.randrange(90))])) for i in range(1, 41)]
    pairs = [(i, i + 1) for i in range(1, 30)] + [(5, 35), (36, 37)]
    previous = spark.createDataFrame([(new, old) for old, new in pairs], "id long, previous_id long")
    got = chains.renewal_chains(spark.createDataFrame(subs, "id long, start_date date, end_date date"), previous)
    assert _rows(got) == sorted(_chains(subs, pairs), key=str)


def test_change_log(spark):
    pick, log, want, refused = random.Random(4), [], [], []
    # Made-up changes of few ids.
    for seq in range(600):
        values = pick.choice([None, 0, 3]), pick.choice([None, Decimal("0.00"), Decimal("9.50")]), pick.choice([None, "active", "Active", "trial"])
        log.append((pick.randrange(12), seq, dt.datetime(2026, 1, 1) + dt.timedelta(hours=seq), pick.choice(["create", "patch", "status", "delete"]), *values))
    for i in range(12):
        row, number, last = None, 0, None
        for _, seq, at, operation, count, price, status in (c for c in log if c[0] == i):
            if (operation == "create") == (row is not None) or (operation == "status" and status not in ("active", "expired", "cancelled", "trial")):
                refused.append(seq)
                continue
            if last:
                last[4] = at
            if operation == "delete":
                row = last = None
                continue
            if operation == "create":
                row = [count, price, status]
            elif operation == "patch":
                row = [count or row[0], row[1] if price is None else price, row[2]]
            else:
                row = [*row[:2], status]
            number += 1
            want.append(last := [i, number, operation, at, None, *row])
    schema = "id long, seq long, changed_at timestamp_ntz, operation string, device_count int, price decimal(12,2), status string"
    replayed = replay_changes(spark.createDataFrame(log, schema))
    assert _rows(versions(replayed)) == sorted(map(tuple, want), key=str)
    assert sorted(r.seq for r in replayed.where("refused IS NOT NULL").collect()) == sorted(refused)


def test_table_changes(spark):
    pick = random.Random(6)
    row = lambda: (pick.choice([None, "", " ", "a", "A"]), pick.choice([None, 0, 1]))
    old = {i: row() for i in range(3000)}
    new = {i: row() if i % 50 == 0 else v for i, v in old.items() if i % 70} | {i: row() for i in range(5000, 5005)}
    frames = [spark.createDataFrame([(i, *v) for i, v in rows.items()], "id long, b string, a int") for rows in (old, new)]
    want = {i: ("deleted", None) for i in {*old} - {*new}} | {i: ("inserted", None) for i in {*new} - {*old}}
    want |= {i: ("changed", [c for c, x, y in zip("ba", old[i], new[i]) if x != y]) for i in {*old} & {*new} if old[i] != new[i]}
    assert {r.id: (r.change, r.changed_columns) for r in table_changes(*frames).collect()} == want
    swap = {"deleted": "inserted", "inserted": "deleted", "changed": "changed"}
    assert {r.id: (swap[r.change], r.changed_columns) for r in table_changes(*frames[::-1]).collect()} == want


@pytest.mark.parametrize("per_minute", [1, 7, 100])
def test_delivery_backlog(spark, sf001, per_minute):
    t, each = Tables(spark, sf001), dt.timedelta(microseconds=60_000_000 // per_minute)
    feeds = {"webhook": t.webhook_events, "checkout": t.checkout_confirmations, "access": t.access_requests}
    free, want, busy = dt.datetime.min, [], []
    for at, feed, seq in sorted((r.received_at, feed, r.seq) for feed, df in feeds.items() for r in df.select("seq", "received_at").collect()):
        start = max(at, free)
        free = start + each
        busy = [end for end in busy if end > at]
        want.append((feed, seq, at, start, (start - at) // dt.timedelta(microseconds=1), len(busy)))
        busy.append(free)
    assert _rows(capacity.delivery_backlog_job(spark, sf001, per_minute)) == sorted(want, key=str)
