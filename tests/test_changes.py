"""Change operators on small made-up tables, including odd rows (NULL keys,
repeated keys, empty strings, zeros)."""

import datetime as dt

from pyspark.sql import functions as F

from tollgate.operators import changes as ops
from tollgate.plans import catalog

D = dt.date
AS_OF = "2026-06-15 00:00:00"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_validate_required_names_first_missing(spark):
    df = spark.createDataFrame(
        [(1, 5, D(2026, 1, 1), None, 30), (2, 0, D(2026, 1, 1), None, 30), (3, 5, None, None, None),
         (4, 5, D(2026, 1, 1), None, 0), (5, None, None, None, None), (6, 5, D(2026, 1, 1), D(2026, 2, 1), None)],
        "seq long, client_id long, start_date date, end_date date, duration_days int")
    out = ops.validate_required(df, catalog.subscription_required(df))
    assert _rows(out, "seq", "missing_field", "valid") == [
        (1, None, True), (2, "client_id", False), (3, "start_date", False), (4, "end_date_or_duration", False),
        (5, "client_id", False), (6, None, True)]


def test_derive_terms_rules(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 2, 1), None, 30), (2, D(2024, 2, 1), D(2024, 1, 31), None), (3, D(2024, 2, 1), D(2024, 3, 1), 7),
         (4, None, None, 30), (5, D(2024, 2, 1), None, 0)],
        "seq long, start_date date, end_date date, duration_days int")
    out = ops.derive_terms(df)
    assert _rows(out, "seq", "end_date", "duration_days") == [
        (1, D(2024, 3, 2), 30), (2, D(2024, 1, 31), -1), (3, D(2024, 3, 1), 7), (4, None, 30), (5, None, 0)]


def test_update_where_null_condition_keeps_row(spark):
    df = spark.createDataFrame([(1, "active", D(2026, 1, 1)), (2, "active", None), (3, "expired", D(2026, 1, 1))],
                               "id long, status string, end_date date")
    nxt, changed = ops.update_where(df, {"status": F.lit("expired")},
                                    (F.col("status") == "active") & (F.col("end_date") < F.lit(D(2026, 6, 15))))
    assert _rows(changed, "id", "status") == [(1, "expired")]
    assert _rows(nxt, "id", "status") == [(1, "expired"), (2, "active"), (3, "expired")]


def test_archive_conserves_rows(spark):
    df = spark.createDataFrame([(i, "failed" if i % 2 else None) for i in range(1, 11)], "id long, status string")
    backup = spark.createDataFrame([], df.schema)
    remaining, nxt_backup, moved = ops.archive_rows(df, backup, F.col("status") == "failed")
    assert remaining.count() + nxt_backup.count() == 10
    assert sorted(r.id for r in moved.collect()) == [1, 3, 5, 7, 9]


def test_append_rows_ids_follow_seq_above_floor(spark):
    table = spark.createDataFrame([(3, "a"), (9, "b")], "id long, name string")
    rows = spark.createDataFrame([(30, "x"), (10, "y"), (20, "z")], "seq long, name string")
    app = ops.append_rows(table, rows)
    assert _rows(app.rows, "seq", "id") == [(10, 10), (20, 11), (30, 12)]
    assert ops.append_rows(table, rows, id_floor=100).rows.agg(F.min("id")).first()[0] == 101
    assert app.table.count() == 5


def test_patch_keeps_null_and_overwrites_empty(spark):
    clients = spark.createDataFrame(
        [(1, "Acme", "a@x", "111", None, None, None, "active", 1, None), (2, "Bolt", "b@x", None, None, None, None,
                                                                          "active", 1, None)],
        "id long, company_name string, contact_person string, email string, phone string, address string, "
        "gst_number string, status string, created_by long, updated_at timestamp_ntz")
    changes = spark.createDataFrame(
        [(10, 1, None, "", None), (11, 1, None, None, "222"), (12, 7, "Ghost", None, None)],
        "seq long, id long, company_name string, email string, phone string")
    for f in ["contact_person", "address", "gst_number", "status"]:
        changes = changes.withColumn(f, F.lit(None).cast("string"))
    res, patched = catalog.patch_clients(clients, changes, AS_OF)
    assert _rows(res.report, "seq", "outcome") == [(10, "accepted"), (11, "accepted"), (12, "not_found")]
    assert _rows(patched, "id", "company_name", "email", "phone") == [(1, "Acme", "", "222")]


def test_assign_devices_conflicts(spark):
    assignments = spark.createDataFrame([(1, 100, 5, True), (2, 101, 5, False)],
                                        "id long, device_id long, client_id long, is_active boolean")
    for c, t in [("assigned_at", "timestamp_ntz"), ("unassigned_at", "timestamp_ntz"), ("created_by", "long")]:
        assignments = assignments.withColumn(c, F.lit(None).cast(t))
    devices = spark.createDataFrame([(100,), (101,), (102,)], "id long")
    rows = spark.createDataFrame([(1, 100, 7, 1), (2, 101, 7, 1), (3, 101, 8, 1), (4, 999, 7, 1), (5, 102, 0, 1)],
                                 "seq long, device_id long, client_id long, created_by long")
    res = catalog.assign_devices(assignments, devices, rows, AS_OF)
    assert _rows(res.report, "seq", "outcome", "id") == [
        (1, "conflict", None), (2, "accepted", 3), (3, "conflict", None), (4, "not_found", None),
        (5, "invalid", None)]
    assert res.table.where(F.col("is_active") & (F.col("device_id") == 101)).count() == 1


def test_unassign_first_request_wins(spark):
    a = spark.createDataFrame([(1, 100, 5, True, None), (2, 101, 5, False, None)],
                              "id long, device_id long, client_id long, is_active boolean, unassigned_at timestamp_ntz")
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 9)], "seq long, id long")
    res = catalog.unassign_devices(a, rows, AS_OF)
    assert _rows(res.report, "seq", "outcome") == [(1, "accepted"), (2, "not_found"), (3, "not_found"),
                                                   (4, "not_found")]


def test_plans_keep_repeats_and_skip_present(spark):
    plans = spark.createDataFrame([(1, 10, "P", "desc", 30), (2, 11, "P", "other", 60)],
                                  "device_plan_id long, device_id long, plan_name string, plan_description string, "
                                  "subscription_duration_days int")
    for c, t in [("created_by", "long"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]:
        plans = plans.withColumn(c, F.lit(None).cast(t))
    rows = spark.createDataFrame([(1, "P", [10, 12, 12], None, 1), (2, "P", [11], None, 1), (3, "Nope", [1], None, 1)],
                                 "seq long, plan_name string, device_ids array<bigint>, "
                                 "subscription_duration_days int, created_by long")
    res = catalog.add_plan_devices(plans, rows, AS_OF)
    rep = {r.seq: (r.outcome, r.added_count, r.skipped_ids) for r in res.report.collect()}
    assert rep == {1: ("accepted", 2, [10]), 2: ("conflict", 0, [11]), 3: ("not_found", 0, [])}
    added = res.table.where(F.col("device_plan_id") > 2)
    assert _rows(added, "device_plan_id", "device_id", "plan_description", "subscription_duration_days") == [
        (3, 12, "desc", 30), (4, 12, "desc", 30)]


def test_update_plans_listed_null_clears(spark):
    plans = spark.createDataFrame([(1, 10, "P", "desc", 30), (2, 11, "P", "desc", 30), (3, 12, "Q", "q", 7)],
                                  "device_plan_id long, device_id long, plan_name string, plan_description string, "
                                  "subscription_duration_days int")
    plans = plans.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    ch = spark.createDataFrame(
        [(1, "P", ["plan_description", "new_plan_name"], "P2", None, None), (2, "Q", [], None, None, None),
         (3, "Z", ["plan_description"], None, "x", None)],
        "seq long, plan_name string, set_fields array<string>, new_plan_name string, plan_description string, "
        "subscription_duration_days int")
    res, changed = catalog.update_plans(plans, ch, AS_OF)
    assert _rows(res.report, "seq", "outcome") == [(1, "accepted"), (2, "invalid"), (3, "not_found")]
    assert _rows(changed, "device_plan_id", "plan_name", "plan_description", "subscription_duration_days") == [
        (1, "P2", None, 30), (2, "P2", None, 30)]


def test_register_users_first_seq_takes_email(spark):
    users = spark.createDataFrame([(1, "A", "a@x", "h", "admin", None)],
                                  "id long, name string, email string, password_hash string, role string, "
                                  "created_by long")
    # Made-up staff sign-ups for the test.
    rows = spark.createDataFrame([(5, "B", "b@x", "h", None, 1), (3, "C", "b@x", "h", "admin", 1),
                                  (4, "D", "a@x", "h", None, 1), (6, "E", "A@x", "h", None, 1),
                                  (7, "F", "f@x", "", None, 1)],
                                 "seq long, name string, email string, password_hash string, role string, "
                                 "created_by long")
    res = catalog.register_users(users, rows)
    assert _rows(res.report, "seq", "outcome", "id", "role") == [
        (3, "accepted", 2, "admin"), (4, "conflict", None, None), (5, "conflict", None, None),
        (6, "accepted", 3, "viewer"), (7, "invalid", None, None)]
