"""A row-by-row model of webhook and checkout settlement, written the way an
online service applies events: one at a time, in seq order, against
in-memory tables.  Tests compare the set-based Spark jobs with it, outcomes
as well as written tables."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import hmac
import json


def _feed(events) -> list[dict]:
    """A feed's rows in the order in which they apply, copies left out."""
    rows = {r["seq"]: r.asDict() for r in events.collect()}
    return [rows[seq] for seq in sorted(rows)]


def _sig(key: str, msg: str) -> str:
    return hmac.new(key.encode(), msg.encode("utf-8"), hashlib.sha256).hexdigest()


def _dig(j, *path):
    for p in path:
        if not isinstance(j, dict):
            return None
        j = j.get(p)
    return j


class Books:
    """The four tables that settlement writes, as lists of rows.

    Terms and transactions that it adds have no id here but stand behind the
    stored ones, in the order in which they came."""

    def __init__(self, payments, subs, txns):
        rows = lambda df: [r.asDict() for r in df.collect()]
        self.payments, self.subscriptions, self.payment_transactions = rows(payments), rows(subs), rows(txns)
        self.payment_links_audit = []
        self.links, self.terms = {}, {r["id"]: r for r in self.subscriptions}
        for row in sorted(self.payments, key=lambda r: r["id"]):
            if row["razorpay_payment_link_id"] is not None:
                self.links.setdefault(row["razorpay_payment_link_id"], []).append(row)
        self.done = {r["transaction_id"] for r in self.payment_transactions}

    def mark(self, link, status, at, payment=None):
        for row in self.links.get(link, []):
            row.update(status=status, updated_at=at)
            if payment is not None:
                row.update(razorpay_payment_id=payment, paid_at=at)

    def renew(self, old, at, text):
        today, end = at.date(), old["end_date"]
        start = max(end, today) if end is not None else today
        days = old["duration_days"] or 30
        new = dict(old, id=None, device_count=old["device_count"] or 1, description=old["description"] or f"{text}{old['id']}",
                   start_date=start, end_date=start + dt.timedelta(days=days), duration_days=days,
                   price=old["price"] if old["price"] is not None else decimal.Decimal("0.00"), status="active",
                   created_by=old["created_by"] or 1, created_at=at, updated_at=at)
        old.update(status="expired", updated_at=at)
        self.subscriptions.append(new)
        return new

    def record(self, payment, link, new, amount, signature, at, details):
        self.payment_transactions.append({
            "transaction_id": payment, "order_id": link, "client_id": new["client_id"], "amount": amount, "currency": "INR",
            "payment_method": "razorpay", "status": "paid", "payment_signature": signature, "paid_at": at, "created_at": at})
        self.audit(link, "paid", {"payment_id": payment, "new_end_date": str(new["end_date"]), **details}, at)

    def audit(self, link, action, details, at):
        details = {k: v for k, v in details.items() if v is not None}
        self.payment_links_audit.append({"razorpay_link_id": link, "action": action, "details": details, "created_at": at})


def _parse(body: str):
    """A body as the JSON standard reads it; of repeated names the last counts."""
    try:
        return json.loads(body, parse_float=decimal.Decimal, parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return _parse


def settle_webhooks(events, books: Books, secret: str) -> list[dict]:
    next_id = max(books.terms, default=0)
    out = []
    for r in _feed(events):
        at = r["received_at"]
        row = {"seq": r["seq"], "verdict": None, "route": None, "link_id": None, "payment_id": None,
               "outcome": None, "payment_row_id": None, "old_subscription_id": None, "new_subscription_id": None,
               "new_start_date": None, "new_end_date": None, "amount": None}
        out.append(row)
        sig = r["signature"]
        row["verdict"] = "unsigned" if not sig else "valid" if sig == _sig(secret, r["body"]) else "forged"
        if row["verdict"] != "valid":
            row["outcome"] = "rejected"
            continue
        j = _parse(r["body"])
        if j is _parse:
            row["route"] = row["outcome"] = "broken"
            continue
        link = row["link_id"] = _dig(j, "payload", "payment_link", "entity", "id")
        pay = row["payment_id"] = _dig(j, "payload", "payment", "entity", "id")
        amount = _dig(j, "payload", "payment", "entity", "amount")
        kind = (_dig(j, "event") or "").removeprefix("payment_link.")
        route = kind if kind in ("expired", "cancelled") or (kind == "paid" and link is not None and pay is not None) else "ignored"
        row["route"] = row["outcome"] = route
        if route in ("expired", "cancelled"):
            books.mark(link, "expired" if route == "expired" else "failed", at)
            reason = "Link expiry time reached" if route == "expired" else "Link cancelled by merchant or user"
            books.audit(link, "expired" if route == "expired" else "failed", {"reason": reason}, at)
        if route != "paid":
            continue
        if link not in books.links:
            row["outcome"] = "unknown_link"
            continue
        first = books.links[link][0]
        row["payment_row_id"] = first["id"]
        if pay in books.done:
            row["outcome"] = "replay"
            continue
        books.done.add(pay)
        books.mark(link, "paid", at, pay)
        old = books.terms.get(first["subscription_id"])
        if old is None:
            row["outcome"] = "paid_no_subscription"
            continue
        next_id += 1
        new = books.renew(old, at, "Transaction renewal for subscription #")
        rupees = (decimal.Decimal(int(amount)) / 100).quantize(decimal.Decimal("0.01")) if amount is not None else None
        row.update(outcome="renewed", old_subscription_id=old["id"], new_subscription_id=next_id,
                   new_start_date=new["start_date"], new_end_date=new["end_date"], amount=rupees)
        books.record(pay, link, new, rupees, None, at, {
            "amount": rupees, "old_subscription_id": old["id"], "new_status": "active", "duration_days": new["duration_days"]})
    return out


def settle_checkouts(confs, books: Books, secret: str) -> list[dict]:
    out = []
    for r in _feed(confs):
        sid, at = r["subscription_id"], r["received_at"]
        order, pay, sig = (r["razorpay_order_id"], r["razorpay_payment_id"],
                           r["razorpay_signature"])
        row = {"seq": r["seq"], "outcome": None, "order_id": order, "payment_id": pay,
               "subscription_id": sid, "order_matches_subscription": None, "new_start_date": None,
               "new_end_date": None, "amount": None}
        out.append(row)
        if order in books.links:
            row["order_matches_subscription"] = sid in {p["subscription_id"] for p in books.links[order]}
        if not sid or not order or not pay or not sig:
            row["outcome"] = "invalid"
        elif sig != _sig(secret, f"{order}|{pay}"):
            row["outcome"] = "forged"
        elif pay in books.done:
            row["outcome"] = "replay"
        else:
            books.done.add(pay)
            books.mark(order, "paid", at, pay)
            old = books.terms.get(sid)
            if old is None:
                row["outcome"] = "paid_no_subscription"
                continue
            new = books.renew(old, at, "In-app transaction renewal for subscription #")
            row.update(outcome="renewed", new_start_date=new["start_date"], new_end_date=new["end_date"], amount=new["price"])
            books.record(pay, order, new, new["price"], sig, at, {"old_subscription_id": old["id"], "in_app_direct": True})
    return out


def assert_tables_match(books: Books, tables: dict) -> None:
    """The written tables hold what the model's books hold, column by column.

    ``tables`` are DataFrames by name.  Fresh ids are open but for their order,
    so a row that refers to a fresh term is compared by that term's place."""
    stored = {r["id"] for r in books.subscriptions if r["id"] is not None}
    subs = sorted((r.asDict() for r in tables["subscriptions"].collect()), key=lambda r: r["id"])
    place = {r["id"]: n for n, r in enumerate(r for r in subs if r["id"] not in stored)}
    assert not place or min(place) > max(stored)
    news = [r for r in books.subscriptions if r["id"] is None]
    _same([dict(r, id=None) for r in subs if r["id"] in place], [dict(r, id=None) for r in news], ordered=True)
    _same([r for r in subs if r["id"] in stored], [r for r in books.subscriptions if r["id"] is not None])
    _same([r.asDict() for r in tables["payments"].collect()], books.payments)
    txns = [r.asDict() for r in tables["payment_transactions"].orderBy("id").collect()]
    assert len({r["id"] for r in txns}) == len(txns)
    added = [r for r in txns if r["subscription_id"] in place]
    assert [place[r["subscription_id"]] for r in added] == [*range(len(news))]
    drop = lambda r: {k: v for k, v in r.items() if k not in ("id", "subscription_id")}
    _same([drop(r) for r in added], [r for r in books.payment_transactions if "id" not in r], ordered=True)
    _same([r for r in txns if r["subscription_id"] not in place], [r for r in books.payment_transactions if "id" in r])
    audit = [r.asDict() for r in tables["payment_links_audit"].orderBy("id").collect()]
    assert [place[r["subscription_id"]] for r in audit if r["action"] == "paid"] == [*range(len(news))]
    parsed = [dict(drop(r), details=json.loads(r["details"], parse_float=decimal.Decimal)) for r in audit]
    _same(parsed, books.payment_links_audit, ordered=True)


def _same(got: list[dict], want: list[dict], ordered: bool = False) -> None:
    got, want = ([dict(sorted(r.items())) for r in rows] for rows in (got, want))
    if not ordered:
        got, want = (sorted(rows, key=str) for rows in (got, want))
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        assert a == b
