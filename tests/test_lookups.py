"""Lookups for chosen keys give the rows of the full result for those keys."""

import pytest
from pyspark.sql import functions as F

from tollgate.plans import views as V
from tollgate.sources import Tables


@pytest.mark.parametrize("key, look_up", [
    ("client_id", lambda t, ids: V.subscriptions_by_client(t.subscriptions, t.client_info, t.applications, t.device_plan_devices, ids)),
    ("application_id", lambda t, ids: V.subscriptions_by_application(t.subscriptions, t.client_info, t.applications, t.device_plan_devices, ids)),
    ("client_id", lambda t, ids: V.assignments_by_client(t.device_assignment, t.devices_table, ids)),
    ("subscription_id", lambda t, ids: V.payment_history(t.payments, ids)),
])
def test_chosen_keys_equal_the_filtered_result(spark, sf001, key, look_up):
    t = Tables(spark, sf001)
    full = look_up(t, None)
    chosen = full.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(3)
    want = sorted(map(str, full.join(chosen, key, "left_semi").select(full.columns).collect()))
    assert want and sorted(map(str, look_up(t, chosen).select(full.columns).collect())) == want
