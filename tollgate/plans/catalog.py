"""Bulk changes to clients, applications, devices, assignments, plans,
subscriptions and staff users.

Each operator takes the current table, a DataFrame of change requests (unique
``seq`` in arrival order) and ``as_of``, and returns a :class:`ChangeResult`:
a per-request report with an ``outcome`` ('accepted', 'invalid',
'not_found', 'conflict'), the next table, and the rejected requests with
their reason.  Validation runs first; accepted requests are then folded by
``seq`` (a patch keeps the last non-NULL value per column, an overwrite the
last row, a guarded insert the first request).  New ids continue above the
current maximum (or ``id_floor``) in ``seq`` order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate import DEFAULT_AS_OF
from tollgate.functions import as_of_lit
from tollgate.operators.changes import (
    append_rows,
    delete_by_key,
    derive_terms,
    first_per_key,
    fold_patches,
    missing,
    outcome_column,
    patch_table,
)

DEVICE_STATUSES = ("active", "inactive", "faulty", "decommissioned")
APPLICATION_STATUSES = ("active", "inactive", "archived")
SUBSCRIPTION_STATUSES = ("active", "expired", "cancelled", "trial")
DEFAULT_ROLE = "viewer"


@dataclass
class ChangeResult:
    report: DataFrame     # one row per request: seq, outcome, ...
    table: DataFrame      # the next version of the table
    rejects: DataFrame    # rejected requests with ``reason``


def _rejects(report: DataFrame) -> DataFrame:
    return report.where(F.col("outcome") != "accepted").withColumnRenamed("outcome", "reason")


def _flag_found(changes: DataFrame, table: DataFrame, change_key: str, table_key: str = "id") -> DataFrame:
    keys = table.select(F.col(table_key).alias("__fk")).distinct().withColumn("__found", F.lit(True))
    x = changes.join(keys, F.col(change_key) == F.col("__fk"), "left").drop("__fk")
    return x.withColumn("__found", F.coalesce(F.col("__found"), F.lit(False)))


def _blank_to_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def _zero_to_null(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c))


def _insert(table: DataFrame, changes: DataFrame, valid: Column, values: dict, as_of, id_floor: int,
            conflict: Column | None = None, key: str = "id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shared insert path: report, next table and inserted rows."""
    c = changes.withColumn("outcome", outcome_column(valid, None, conflict))
    acc = c.where(F.col("outcome") == "accepted").select("seq", *[v.alias(k) for k, v in values.items()])
    app = append_rows(table, acc, key=key, id_floor=id_floor)
    ids = app.rows.select("seq", F.col(key).alias("__new_id"))
    report = c.join(ids, "seq", "left")
    return report, app.table, app.rows


# Clients -------------------------------------------------------------------

CLIENT_FIELDS = ["company_name", "contact_person", "email", "phone", "address", "gst_number"]


def create_clients(clients: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF, id_floor: int = 0) -> ChangeResult:
    """Insert clients; ``company_name`` is required.  Status 'active'."""
    now = as_of_lit(as_of)
    values = {f: F.col(f) for f in CLIENT_FIELDS}
    values.update(status=F.lit("active"), created_by=F.col("created_by"), updated_at=now)
    report, table, _ = _insert(clients, rows, ~missing(rows, "company_name"), values, as_of, id_floor)
    report = report.select("seq", "outcome", F.col("__new_id").alias("id"), "company_name",
                           F.when(F.col("outcome") == "accepted", F.lit("active")).alias("status"))
    return ChangeResult(report, table, _rejects(report))


def patch_clients(clients: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF) -> ChangeResult:
    """Patch the six contact fields and status: NULL keeps, '' overwrites.
    Unknown ids are 'not_found'; several patches fold by seq."""
    fields = CLIENT_FIELDS + ["status"]
    c = _flag_found(changes, clients, "id")
    c = c.withColumn("outcome", outcome_column(F.lit(True), F.col("__found")))
    folded = fold_patches(c.where(F.col("outcome") == "accepted"), "id", fields)
    table, patched = patch_table(clients, folded, "id", fields, {"updated_at": as_of_lit(as_of)})
    report = c.select("seq", "id", "outcome")
    return ChangeResult(report, table, _rejects(report)), patched


# Applications ----------------------------------------------------------------

APP_FIELDS = ["app_name", "app_code", "description", "start_date", "end_date"]


def create_applications(apps: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF, id_floor: int = 0) -> ChangeResult:
    """Insert applications; ``app_name`` required; empty optional fields become NULL."""
    values = {"app_name": F.col("app_name"), "app_code": _blank_to_null("app_code"),
              "description": _blank_to_null("description"), "start_date": F.col("start_date"),
              "end_date": F.col("end_date"), "status": F.lit("active"), "created_by": F.col("created_by"),
              "updated_at": as_of_lit(as_of)}
    report, table, _ = _insert(apps, rows, ~missing(rows, "app_name"), values, as_of, id_floor)
    report = report.select("seq", "outcome", F.col("__new_id").alias("id"),
                           _blank_to_null("app_code").alias("app_code"),
                           F.when(F.col("outcome") == "accepted", F.lit("active")).alias("status"))
    return ChangeResult(report, table, _rejects(report))


def patch_applications(apps: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF):
    """Patch the five application fields: NULL keeps, '' overwrites."""
    c = _flag_found(changes, apps, "id")
    c = c.withColumn("outcome", outcome_column(F.lit(True), F.col("__found")))
    folded = fold_patches(c.where(F.col("outcome") == "accepted"), "id", APP_FIELDS)
    table, patched = patch_table(apps, folded, "id", APP_FIELDS, {"updated_at": as_of_lit(as_of)})
    report = c.select("seq", "id", "outcome")
    return ChangeResult(report, table, _rejects(report)), patched


def set_status(table: DataFrame, changes: DataFrame, allowed, as_of=DEFAULT_AS_OF) -> ChangeResult:
    """Set a validated status (exact match in ``allowed``) on rows by id; the
    last accepted change per id wins.  Report ``status`` is the stored value
    after the batch."""
    c = _flag_found(changes, table, "id")
    valid = F.coalesce(F.col("status").isin(list(allowed)), F.lit(False))
    c = c.withColumn("outcome", outcome_column(valid, F.col("__found")))
    acc = c.where(F.col("outcome") == "accepted")
    last = acc.groupBy("id").agg(F.max_by("status", "seq").alias("__new_status"))
    x = table.join(last.withColumnRenamed("id", "__k"), F.col("id") == F.col("__k"), "left")
    hit = F.col("__k").isNotNull()
    nxt = x.select(*[F.when(hit, F.col("__new_status")).otherwise(F.col(n)).alias(n) if n == "status"
                     else F.when(hit, as_of_lit(as_of)).otherwise(F.col(n)).alias(n) if n == "updated_at"
                     else F.col(n) for n in table.columns])
    after = nxt.select(F.col("id").alias("__aid"), F.col("status").alias("__after"))
    report = c.join(after, F.col("id") == F.col("__aid"), "left").select(
        "seq", "id", "outcome", F.col("__after").alias("status"))
    return ChangeResult(report, nxt, _rejects(report))


# Devices -------------------------------------------------------------------

def register_devices(devices: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF, id_floor: int = 0) -> ChangeResult:
    """Insert devices; ``device_uid`` required, no uniqueness check; the API
    key is taken from the request; status 'active'."""
    values = {f: F.col(f) for f in ["device_uid", "device_type_id", "device_name", "firmware_version", "api_key"]}
    values.update(status=F.lit("active"), created_by=F.col("created_by"), updated_at=as_of_lit(as_of))
    report, table, _ = _insert(devices, rows, ~missing(rows, "device_uid"), values, as_of, id_floor)
    report = report.select("seq", "outcome", F.col("__new_id").alias("id"), "device_uid",
                           F.when(F.col("outcome") == "accepted", F.lit("active")).alias("status"))
    return ChangeResult(report, table, _rejects(report))


DEVICE_OVERWRITE = ["device_uid", "device_type_id", "device_name", "firmware_version", "status"]


def overwrite_devices(devices: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF) -> ChangeResult:
    """Replace uid, type, name, firmware and status (omitted fields become
    NULL).  uid and a valid status are required; the last change per id wins.
    Report ``device_name`` and ``status`` are the stored values after the batch."""
    c = _flag_found(changes, devices, "id")
    valid = ~missing(changes, "device_uid") & F.coalesce(F.col("status").isin(*DEVICE_STATUSES), F.lit(False))
    c = c.withColumn("outcome", outcome_column(valid, F.col("__found")))
    acc = c.where(F.col("outcome") == "accepted")
    last = acc.groupBy("id").agg(F.max_by(F.struct(*DEVICE_OVERWRITE), "seq").alias("__n"))
    x = devices.join(last.withColumnRenamed("id", "__k"), F.col("id") == F.col("__k"), "left")
    hit = F.col("__k").isNotNull()
    cols = []
    for n in devices.columns:
        if n in DEVICE_OVERWRITE:
            cols.append(F.when(hit, F.col(f"__n.{n}")).otherwise(F.col(n)).alias(n))
        elif n == "updated_at":
            cols.append(F.when(hit, as_of_lit(as_of)).otherwise(F.col(n)).alias(n))
        else:
            cols.append(F.col(n))
    nxt = x.select(*cols)
    after = nxt.select(F.col("id").alias("__aid"), F.col("device_name").alias("__name"),
                       F.col("status").alias("__status"))
    report = c.join(after, F.col("id") == F.col("__aid"), "left").select(
        "seq", "id", "outcome", F.col("__name").alias("device_name"), F.col("__status").alias("status"))
    return ChangeResult(report, nxt, _rejects(report))


def delete_by_id(table: DataFrame, ids: DataFrame, key: str = "id"):
    """Hard-delete rows by id; nothing cascades.  Returns (next_table, report
    with ``deleted``)."""
    return delete_by_key(table, ids, key)


# Assignments -----------------------------------------------------------------

def assign_devices(assignments: DataFrame, devices: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF,
                   id_floor: int = 0) -> ChangeResult:
    """Open spells.  'not_found' for an unknown device; 'conflict' when the
    device has an active spell or an earlier request in the batch took it."""
    valid = ~missing(rows, "device_id") & ~missing(rows, "client_id")
    c = _flag_found(rows, devices, "device_id")
    active = assignments.where(F.col("is_active")).select(F.col("device_id").alias("__ad")).distinct() \
        .withColumn("__busy", F.lit(True))
    c = c.join(active, F.col("device_id") == F.col("__ad"), "left").drop("__ad")
    c = c.withColumn("__pre", outcome_column(valid, F.col("__found"), F.col("__busy")))
    winners = first_per_key(c.where(F.col("__pre") == "accepted"), "device_id").select(
        "seq", F.lit(True).alias("__first"))
    c = c.join(winners, "seq", "left")
    c = c.withColumn("outcome", F.when((F.col("__pre") == "accepted") & F.col("__first").isNull(),
                                       F.lit("conflict")).otherwise(F.col("__pre")))
    acc = c.where(F.col("outcome") == "accepted").select(
        "seq", "device_id", "client_id", F.lit(True).alias("is_active"), as_of_lit(as_of).alias("assigned_at"),
        F.lit(None).cast("timestamp_ntz").alias("unassigned_at"), "created_by")
    app = append_rows(assignments, acc, id_floor=id_floor)
    report = c.join(app.rows.select("seq", "id"), "seq", "left").select("seq", "outcome", "id")
    return ChangeResult(report, app.table, _rejects(report))


def unassign_devices(assignments: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF) -> ChangeResult:
    """Close active spells by assignment id.  A closed or unknown spell, or a
    repeat after the first request closed it, is 'not_found'."""
    act = assignments.where(F.col("is_active")).select(F.col("id").alias("__aid"), F.lit(True).alias("__open"))
    c = rows.join(act, F.col("id") == F.col("__aid"), "left").drop("__aid")
    c = c.withColumn("__pre", outcome_column(~missing(rows, "id"), F.col("__open")))
    winners = first_per_key(c.where(F.col("__pre") == "accepted"), "id").select("seq", F.lit(True).alias("__first"))
    c = c.join(winners, "seq", "left")
    c = c.withColumn("outcome", F.when((F.col("__pre") == "accepted") & F.col("__first").isNull(),
                                       F.lit("not_found")).otherwise(F.col("__pre")))
    closed = c.where(F.col("outcome") == "accepted").select(F.col("id").alias("__k")).distinct()
    x = assignments.join(closed, F.col("id") == F.col("__k"), "left")
    hit = F.col("__k").isNotNull()
    nxt = x.select(*[F.when(hit, F.lit(False)).otherwise(F.col(n)).alias(n) if n == "is_active"
                     else F.when(hit, as_of_lit(as_of)).otherwise(F.col(n)).alias(n) if n == "unassigned_at"
                     else F.col(n) for n in assignments.columns])
    after = nxt.select(F.col("id").alias("__rid"), F.col("is_active").alias("__ia"),
                       F.col("unassigned_at").alias("__ua"))
    report = c.join(after, F.col("id") == F.col("__rid"), "left").select(
        "seq", "id", "outcome", F.col("__ia").alias("is_active"), F.col("__ua").alias("unassigned_at"))
    return ChangeResult(report, nxt, _rejects(report))


# Plans -----------------------------------------------------------------------

def create_plans(plans: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF, id_floor: int = 0) -> ChangeResult:
    """One plan row per element of ``device_ids`` (repeats kept) under
    ``plan_name``.  '' description and 0 duration become NULL.  Report: one
    row per element (``element`` from 1) of accepted requests, and one row
    per rejected request."""
    valid = ~missing(rows, "plan_name") & ~missing(rows, "device_ids")
    c = rows.withColumn("outcome", outcome_column(valid))
    now = as_of_lit(as_of)
    el = c.where(F.col("outcome") == "accepted").select(
        "seq", "outcome", F.posexplode("device_ids").alias("element", "device_id"), "plan_name",
        _blank_to_null("plan_description").alias("plan_description"),
        _zero_to_null("subscription_duration_days").cast("int").alias("subscription_duration_days"),
        "created_by", now.alias("created_at"), now.alias("updated_at"))
    el = el.withColumn("element", (F.col("element") + 1).cast("int"))
    app = append_rows(plans, el, key="device_plan_id", id_floor=id_floor,
                      order=[F.col("seq").asc(), F.col("element").asc()])
    accepted = app.rows.select("seq", "outcome", "element", "device_plan_id", "device_id", "plan_description",
                               "subscription_duration_days")
    rejected = c.where(F.col("outcome") != "accepted").select(
        "seq", "outcome", F.lit(None).cast("int").alias("element"), F.lit(None).cast("long").alias("device_plan_id"),
        F.lit(None).cast("long").alias("device_id"), F.lit(None).cast("string").alias("plan_description"),
        F.lit(None).cast("int").alias("subscription_duration_days"))
    report = accepted.unionByName(rejected)
    return ChangeResult(report, app.table, _rejects(report))


def add_plan_devices(plans: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF, id_floor: int = 0) -> ChangeResult:
    """Add ``device_ids`` to an existing ``plan_name``: ids already in the plan
    are skipped (reported ascending); the rest, repeats included, become rows
    with the plan's template (lowest plan row) description, and its duration
    unless the request gives one.  'conflict' when nothing is new."""
    valid = ~missing(rows, "plan_name") & ~missing(rows, "device_ids")
    tmpl = plans.where(F.col("plan_name").isNotNull()).groupBy("plan_name").agg(
        F.min(F.struct("device_plan_id", "plan_description", "subscription_duration_days")).alias("__t"))
    c = rows.join(tmpl, "plan_name", "left").withColumn("__found", F.col("__t").isNotNull())
    present = plans.select("plan_name", "device_id").where(F.col("device_id").isNotNull()).distinct() \
        .withColumn("__present", F.lit(True))
    el = c.where(valid & F.col("__found")).select(
        "seq", "plan_name", F.posexplode("device_ids").alias("element", "device_id"))
    el = el.join(present, ["plan_name", "device_id"], "left")
    per = el.groupBy("seq").agg(
        F.count(F.when(F.col("__present").isNull(), 1)).cast("int").alias("added_count"),
        F.sort_array(F.collect_list(F.when(F.col("__present"), F.col("device_id")))).alias("skipped_ids"))
    c = c.join(per, "seq", "left")
    c = c.withColumn("outcome", outcome_column(valid, F.col("__found"), F.col("added_count") == 0))
    now = as_of_lit(as_of)
    new_rows = el.where(F.col("__present").isNull()).join(
        c.where(F.col("outcome") == "accepted").select(
            "seq", "__t", "created_by", F.col("subscription_duration_days").alias("__dur")), "seq").select(
        "seq", (F.col("element") + 1).alias("element"), "device_id", "plan_name",
        F.col("__t.plan_description").alias("plan_description"),
        F.coalesce(F.col("__dur"), F.col("__t.subscription_duration_days")).cast("int")
        .alias("subscription_duration_days"),
        "created_by", now.alias("created_at"), now.alias("updated_at"))
    app = append_rows(plans, new_rows, key="device_plan_id", id_floor=id_floor,
                      order=[F.col("seq").asc(), F.col("element").asc()])
    report = c.select("seq", "plan_name", "outcome",
                      F.when(F.col("outcome") == "accepted", F.col("added_count")).otherwise(F.lit(0))
                      .alias("added_count"),
                      F.coalesce(F.col("skipped_ids"), F.array().cast("array<bigint>")).alias("skipped_ids"))
    return ChangeResult(report, app.table, _rejects(report))


PLAN_SETTABLE = ("new_plan_name", "plan_description", "subscription_duration_days")


def update_plans(plans: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF) -> ChangeResult:
    """Rename a plan or set its description or duration on all its rows.
    ``set_fields`` lists what a change sets (so a listed NULL clears); names
    match the table as it was before the batch; the last change per name and
    field wins."""
    valid = ~missing(changes, "plan_name") & F.coalesce(F.size("set_fields") > 0, F.lit(False))
    names = plans.select(F.col("plan_name").alias("__pn")).distinct()
    c = changes.join(names.withColumn("__found", F.lit(True)), F.col("plan_name") == F.col("__pn"), "left")
    c = c.withColumn("outcome", outcome_column(valid, F.col("__found")))
    acc = c.where(F.col("outcome") == "accepted")
    aggs = []
    for f in PLAN_SETTABLE:
        listed = F.array_contains("set_fields", f)
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")), F.when(listed, F.col("seq"))).alias(f"__{f}"))
        aggs.append(F.max(listed).alias(f"__set_{f}"))
    folded = acc.groupBy("plan_name").agg(*aggs).withColumnRenamed("plan_name", "__pk")
    x = plans.join(folded, F.col("plan_name") == F.col("__pk"), "left")
    hit = F.col("__pk").isNotNull()

    def setv(field: str, column: str) -> Column:
        return F.when(F.coalesce(F.col(f"__set_{field}"), F.lit(False)), F.col(f"__{field}.v")).otherwise(F.col(column))

    cols = []
    for n in plans.columns:
        if n == "plan_name":
            cols.append(setv("new_plan_name", "plan_name").alias(n))
        elif n in ("plan_description", "subscription_duration_days"):
            cols.append(setv(n, n).alias(n))
        elif n == "updated_at":
            cols.append(F.when(hit, as_of_lit(as_of)).otherwise(F.col(n)).alias(n))
        else:
            cols.append(F.col(n))
    nxt = x.select(*cols, hit.alias("__changed"))
    changed = nxt.where(F.col("__changed")).drop("__changed")
    report = c.select("seq", "plan_name", "outcome")
    return ChangeResult(report, nxt.drop("__changed"), _rejects(report)), changed


def swap_plan_devices(plans: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF) -> ChangeResult:
    """Replace ``device_id`` on one plan row (no duplicate check); the last
    accepted change per row wins."""
    c = _flag_found(changes, plans, "device_plan_id", "device_plan_id")
    c = c.withColumn("outcome", outcome_column(~missing(changes, "device_id"), F.col("__found")))
    last = c.where(F.col("outcome") == "accepted").groupBy("device_plan_id").agg(
        F.max_by("device_id", "seq").alias("__dev")).withColumnRenamed("device_plan_id", "__k")
    x = plans.join(last, F.col("device_plan_id") == F.col("__k"), "left")
    hit = F.col("__k").isNotNull()
    nxt = x.select(*[F.when(hit, F.col("__dev")).otherwise(F.col(n)).alias(n) if n == "device_id"
                     else F.when(hit, as_of_lit(as_of)).otherwise(F.col(n)).alias(n) if n == "updated_at"
                     else F.col(n) for n in plans.columns])
    after = nxt.select(F.col("device_plan_id").alias("__r"), F.col("device_id").alias("__after"))
    report = c.join(after, F.col("device_plan_id") == F.col("__r"), "left").select(
        "seq", "device_plan_id", "outcome", F.col("__after").alias("device_id"))
    return ChangeResult(report, nxt, _rejects(report))


def remove_plan_rows(plans: DataFrame, ids: DataFrame):
    """Delete plan rows by id.  Returns (next_table, report: device_plan_id,
    removed, removed_total)."""
    nxt, rep = delete_by_key(plans, ids, "device_plan_id")
    total = rep.agg(F.count(F.when(F.col("deleted"), 1)).cast("long").alias("removed_total"))
    rep = rep.crossJoin(F.broadcast(total)).select("device_plan_id", F.col("deleted").alias("removed"),
                                                   "removed_total")
    return nxt, rep


def delete_plans(plans: DataFrame, names: DataFrame):
    """Delete whole plans by exact name.  Returns (next_table, report:
    plan_name, deleted_rows, outcome)."""
    req = names.select("plan_name").where(F.col("plan_name").isNotNull()).distinct()
    counts = plans.groupBy("plan_name").agg(F.count(F.lit(1)).cast("long").alias("__n"))
    rep = req.join(counts, "plan_name", "left").select(
        "plan_name", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("deleted_rows"))
    rep = rep.withColumn("outcome", F.when(F.col("deleted_rows") == 0, F.lit("not_found"))
                         .otherwise(F.lit("accepted")))
    return plans.join(req, "plan_name", "left_anti"), rep


# Subscriptions -----------------------------------------------------------------

SUB_FIELDS = ["client_id", "application_id", "device_plan_id", "device_count", "description", "start_date",
              "end_date", "duration_days", "price", "status"]


def subscription_required(changes: DataFrame) -> list[tuple[str, Column]]:
    return [("client_id", missing(changes, "client_id")),
            ("start_date", missing(changes, "start_date")),
            ("end_date_or_duration", missing(changes, "end_date") & missing(changes, "duration_days"))]


def create_subscriptions(subs: DataFrame, rows: DataFrame, as_of=DEFAULT_AS_OF, id_floor: int = 0) -> ChangeResult:
    """Insert terms: client, start and an end or a duration are required;
    the other of end and duration is derived; status defaults to 'active'
    and must be a known status; a zero device count becomes NULL."""
    req = subscription_required(rows)
    complete = ~(req[0][1] | req[1][1] | req[2][1])
    status = F.coalesce(F.when(F.col("status") != "", F.col("status")), F.lit("active"))
    r = derive_terms(rows.withColumn("status", status))
    valid = complete & F.col("status").isin(*SUBSCRIPTION_STATUSES)
    now = as_of_lit(as_of)
    values = {f: F.col(f) for f in SUB_FIELDS}
    values["device_count"] = _zero_to_null("device_count").cast("int")
    values.update(created_by=F.col("created_by"), created_at=now, updated_at=now)
    report, table, _ = _insert(subs, r, valid, values, as_of, id_floor)
    report = report.select("seq", "outcome", F.col("__new_id").alias("id"), "end_date", "duration_days", "status")
    return ChangeResult(report, table, _rejects(report))


def patch_subscriptions(subs: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF):
    """Patch the ten fields: NULL, '' and 0 keep the old value, except that a
    0 price or duration is written.  End and duration are derived from the
    patch alone, so a lone duration does not move the end date."""
    c = _flag_found(changes, subs, "id")
    c = c.withColumn("outcome", outcome_column(F.lit(True), F.col("__found")))
    d = derive_terms(c)
    keep_zero = {"price", "duration_days"}
    norm = []
    for f in SUB_FIELDS:
        if f in keep_zero:
            norm.append(F.col(f).alias(f))
        elif f in ("description", "status"):
            norm.append(_blank_to_null(f).alias(f))
        elif f in ("start_date", "end_date"):
            norm.append(F.col(f).alias(f))
        else:
            norm.append(_zero_to_null(f).alias(f))
    p = d.where(F.col("outcome") == "accepted").select("seq", "id", *norm)
    folded = fold_patches(p, "id", SUB_FIELDS)
    table, patched = patch_table(subs, folded, "id", SUB_FIELDS, {"updated_at": as_of_lit(as_of)})
    report = c.select("seq", "id", "outcome")
    return ChangeResult(report, table, _rejects(report)), patched


def extend_subscriptions(subs: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF) -> ChangeResult:
    """Manual renewal in place: end_date = new_end_date, status 'active'.
    The duration is untouched and an earlier date is accepted."""
    c = _flag_found(changes, subs, "id")
    c = c.withColumn("outcome", outcome_column(~missing(changes, "new_end_date"), F.col("__found")))
    last = c.where(F.col("outcome") == "accepted").groupBy("id").agg(
        F.max_by("new_end_date", "seq").alias("__end")).withColumnRenamed("id", "__k")
    x = subs.join(last, F.col("id") == F.col("__k"), "left")
    hit = F.col("__k").isNotNull()
    nxt = x.select(*[F.when(hit, F.col("__end")).otherwise(F.col(n)).alias(n) if n == "end_date"
                     else F.when(hit, F.lit("active")).otherwise(F.col(n)).alias(n) if n == "status"
                     else F.when(hit, as_of_lit(as_of)).otherwise(F.col(n)).alias(n) if n == "updated_at"
                     else F.col(n) for n in subs.columns])
    after = nxt.select(F.col("id").alias("__r"), F.col("end_date").alias("__e"), F.col("status").alias("__s"))
    report = c.join(after, F.col("id") == F.col("__r"), "left").select(
        "seq", "id", "outcome", F.col("__e").alias("end_date"), F.col("__s").alias("status"))
    return ChangeResult(report, nxt, _rejects(report))


# Staff users -----------------------------------------------------------------------

def register_users(users: DataFrame, rows: DataFrame, id_floor: int = 0) -> ChangeResult:
    """Register users unless the exact e-mail exists or an earlier request in
    the batch took it; name, e-mail and password hash are required; the role
    defaults to 'viewer'."""
    valid = ~missing(rows, "name") & ~missing(rows, "email") & ~missing(rows, "password_hash")
    taken = users.select(F.col("email").alias("__e")).where(F.col("__e").isNotNull()).distinct() \
        .withColumn("__taken", F.lit(True))
    c = rows.join(taken, F.col("email") == F.col("__e"), "left").drop("__e")
    c = c.withColumn("__pre", outcome_column(valid, None, F.col("__taken")))
    winners = first_per_key(c.where(F.col("__pre") == "accepted"), "email").select("seq", F.lit(True).alias("__w"))
    c = c.join(winners, "seq", "left").withColumn(
        "outcome", F.when((F.col("__pre") == "accepted") & F.col("__w").isNull(), F.lit("conflict"))
        .otherwise(F.col("__pre")))
    role = F.coalesce(F.when(F.col("role") != "", F.col("role")), F.lit(DEFAULT_ROLE))
    acc = c.where(F.col("outcome") == "accepted").select("seq", "name", "email", "password_hash",
                                                         role.alias("role"), "created_by")
    app = append_rows(users, acc, id_floor=id_floor)
    report = c.join(app.rows.select("seq", "id", F.col("role").alias("__role")), "seq", "left").select(
        "seq", "outcome", "id", F.col("__role").alias("role"))
    return ChangeResult(report, app.table, _rejects(report))


__all__ = [
    "ChangeResult", "create_clients", "patch_clients", "create_applications", "patch_applications", "set_status",
    "register_devices", "overwrite_devices", "delete_by_id", "assign_devices", "unassign_devices", "create_plans",
    "add_plan_devices", "update_plans", "swap_plan_devices", "remove_plan_rows", "delete_plans",
    "create_subscriptions", "patch_subscriptions", "extend_subscriptions", "register_users",
]
