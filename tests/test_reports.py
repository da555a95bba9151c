"""Reports without a SQL statement, against the same rules applied row by row."""

from collections import defaultdict
from decimal import Decimal

import pytest
from tollgate.plans import  views
from tollgate.sources import Tables


def test_requested_lookups(spark, odd):
    """Each answer holds the rows of the whole list for that id; repeated requests count once."""
    t = Tables(spark, odd)
    whole = {
        "subscriptions_by_client": (views.subscriptions_by_client_job(spark, odd), "client_id", "position_in_client"),
        "assignments_by_client": (views.assignments_by_client_job(spark, odd), "client_id", "rank_in_client"),
        "subscriptions_by_application": (views.subscriptions_by_application_job(spark, odd), "application_id", "position_in_application"),
        "payment_history": (views.payment_history_job(spark, odd), "subscription_id", "position"),
    }
    ids = [-1, *range(1, 40, 2)]
    asked = spark.createDataFrame([(lookup, i) for lookup in whole for i in ids] * 2, "lookup string, requested_id long")
    rows = views.requested_lookups(asked, t.subscriptions, t.client_info, t.applications, t.device_plan_devices,
                                   t.device_assignment, t.devices_table, t.payments).collect()
    want = []
    for lookup, (table, key, place) in whole.items():
        lists = defaultdict(list)
        for r in table.collect():
            lists[r[key]].append((r.id, r[place]))
        for i in ids:
            want += [(lookup, i, *row, len(lists[i])) for row in lists[i]] or [(lookup, i, None, None, 0)]
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
