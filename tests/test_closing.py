"""The daily close, underpaid renewals and active devices against the same rules applied row by row."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from tollgate.plans import activity

TODAY = dt.date(2026, 6, 15)
DATA = pytest.mark.parametrize("data", ["sf0.001", "odd"])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _decision(sub, clients, payments):
    """What the sweep does with a term; None if it has not lapsed."""
    if not (sub["end_date"] and sub["end_date"] <= TODAY and sub["status"] in ("active", "expired") and sub["client_id"] in clients):
        return None
    since = dt.datetime(2026, 6, 12)
    if any(p["status"] in ("created", "paid") and p["created_at"] and p["created_at"] > since for p in payments[sub["id"]]):
        return "recent_link"
    return "request_link" if sub["price"] and sub["price"] > 0 else "no_price"


def test_active_devices_over_gaps_and_many_devices(spark):
    """Days apart, a client without an id, and one client with most devices (all made up)."""
    start = dt.datetime(2026, 1, 1)
    asks = [(f"u{i}", start + dt.timedelta(days=day)) for day, devices in ((0, range(20_000)), (6, range(10_000, 30_000)), (29, [5]), (40, [30_000])) for i in devices]
    asks += [("u5", start), (None, start + dt.timedelta(days=36)), ("unknown", start), ("u5", None)]
    requests = spark.createDataFrame([(n, k, None, None, at) for n, (k, at) in enumerate(asks)],
                                     "seq long, body_device_uid string, path_device_uid string, query_device_uid string, received_at timestamp_ntz")
    devices = spark.range(30_001).selectExpr("id", "concat('u', id) AS device_uid")
    clients = spark.range(30_001).selectExpr("id AS device_id", "CASE WHEN id < 30000 THEN 1L END AS client_id")
    summaries = activity.daily_summaries(requests, devices, clients)
    days = requests.selectExpr("to_date(received_at) AS day").where("day IS NOT NULL")
    got = {(r.client_id, (r.day - start.date()).days): r[2:] for r in activity.active_devices(summaries, days).collect()}
    want = {(1, 0): (20_000, 20_000, 20_000, 20_001), (1, 6): (20_000, 30_000, 30_000, 20_000), (1, 29): (1, 1, 30_000, 1),
            (1, 36): (0, 0, 1, 0), (1, 40): (0, 0, 1, 0), (None, 40): (1, 1, 1, 1)}
    assert {*got} == {*want}
    for key, numbers in want.items():
        assert got[key][3] == numbers[3]
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(got[key][:3], numbers[:3], strict=True)), (key, got[key])
