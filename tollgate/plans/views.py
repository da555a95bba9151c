"""Catalog read views: subscriptions with their client, application and plan;
payment lists; device assignment and plan membership lists; the payment
ledger.  Secrets (``api_key``, ``password_hash``) never appear in a view.

Dimension tables are joined by key; AQE broadcasts them at run time when
their measured size is small and otherwise plans a sort-merge join, splitting
partitions of hot keys (such as one very large client).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.ranking import rank_rows, ts_key
from tollgate.schemas import SECRET_COLUMNS, SUBSCRIPTIONS
from tollgate.sources.files import stored

SUB_COLS = [f.name for f in SUBSCRIPTIONS.fields]


def _clients(clients: DataFrame, **names) -> DataFrame:
    return clients.select(F.col("id").alias("__cid"), *[F.col(src).alias(dst) for dst, src in names.items()])


def _apps(apps: DataFrame, **names) -> DataFrame:
    return apps.select(F.col("id").alias("__aid"), *[F.col(src).alias(dst) for dst, src in names.items()])


def _plan_rows(plans: DataFrame, **names) -> DataFrame:
    return plans.select(F.col("device_plan_id").alias("__pid"), *[F.col(src).alias(dst) for dst, src in names.items()])


def _enrich(subs: DataFrame, clients=None, apps=None, plans=None, app_how: str = "left") -> DataFrame:
    """``subs`` with details added; columns beyond those of the table stay last."""
    s = subs
    if clients is not None:
        s = s.join(clients, s.client_id == F.col("__cid"), "left").drop("__cid")
    if apps is not None:
        s = s.join(apps, s.application_id == F.col("__aid"), app_how).drop("__aid")
    if plans is not None:
        s = s.join(plans, s.device_plan_id == F.col("__pid"), "left").drop("__pid")
    last = [c for c in subs.columns if c not in SUB_COLS]
    return s.select(*[c for c in s.columns if c not in last], *last)


def subscriptions_enriched(subs, clients, apps, plans) -> DataFrame:
    """Every subscription with client, application and plan-row details,
    numbered newest (highest id) first."""
    return _enrich(
        rank_rows(subs, [F.col("id").desc()], -F.col("id"), "position"),
        _clients(clients, client_name="company_name", contact_person_name="contact_person", client_email="email"),
        _apps(apps, application_name="app_name", application_code="app_code"),
        _plan_rows(plans, plan_name="plan_name", plan_description="plan_description",
                   plan_duration_days="subscription_duration_days"),
    )


def subscriptions_by_id(subs, clients, apps, plans, ids: DataFrame) -> DataFrame:
    """Requested subscriptions (``ids.subscription_id``) that exist, with names."""
    req = ids.select(F.col("subscription_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    s = subs.join(req, "id", "left_semi")
    return _enrich(
        s, _clients(clients, client_name="company_name"), _apps(apps, application_name="app_name"),
        _plan_rows(plans, plan_name="plan_name", plan_duration_days="subscription_duration_days"),
    )


def _only(rows: DataFrame, wanted: DataFrame | None, key: str) -> DataFrame:
    """Rows with a ``key``; only those that ``wanted`` names, when given."""
    rows = rows.where(F.col(key).isNotNull())
    return rows if wanted is None else rows.join(wanted.select(key).distinct(), key, "left_semi").select(rows.columns)


def subscriptions_by_client(subs, clients, apps, plans, client_ids: DataFrame | None = None) -> DataFrame:
    """Each client's subscriptions, numbered newest first within the client;
    ``client_ids.client_id`` limits the clients."""
    s = _only(subs, client_ids, "client_id")
    return _enrich(
        rank_rows(s, [F.col("id").desc()], -F.col("id"), "position_in_client", ["client_id"]), _clients(clients, client_name="company_name"),
        _apps(apps, application_name="app_name"), _plan_rows(plans, plan_name="plan_name"),
    )


def subscriptions_by_application(subs, clients, apps, plans, app_ids: DataFrame | None = None) -> DataFrame:
    """Subscriptions of existing applications, numbered newest first per
    application; ``app_ids.application_id`` limits the applications."""
    s = _only(_only(subs, app_ids, "application_id"), apps.select(F.col("id").alias("application_id")), "application_id")
    s = rank_rows(s, [F.col("id").desc()], -F.col("id"), "position_in_application", ["application_id"])
    s = _enrich(s, _clients(clients, client_name="company_name"),
                _apps(apps, app_name="app_name", app_code="app_code"),
                _plan_rows(plans, plan_name="plan_name"), app_how="inner")
    return s.select(*SUB_COLS, "app_name", "app_code", "client_name", "plan_name", "position_in_application")


def billing_contacts(subs, clients) -> DataFrame:
    """Subscriptions with their client's billing contact; orphans drop."""
    c = clients.select(F.col("id").alias("client_id"), "company_name", "contact_person", "email", "phone")
    return subs.select(F.col("id").alias("subscription_id"), "client_id", "price", "status", "end_date") \
        .join(c, "client_id", "inner") \
        .select("subscription_id", "client_id", "price", "status", "end_date",
                "company_name", "contact_person", "email", "phone")


def payment_history(payments, sub_ids: DataFrame | None = None) -> DataFrame:
    """All attempts per subscription, newest first, with the attempt count;
    ``sub_ids.subscription_id`` limits the subscriptions."""
    p = _only(payments, sub_ids, "subscription_id").select(
        "id", "subscription_id", "razorpay_payment_link_id", "amount", "status", "created_at")
    counts = p.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("attempt_count"))
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    key = F.coalesce(-ts_key(F.col("created_at")), F.lit(-(2 ** 62)))
    ranked = rank_rows(p, order, key, "position", ["subscription_id"]).join(counts, "subscription_id")
    return ranked.select("id", "subscription_id", "razorpay_payment_link_id", "amount", "status",
                         "created_at", "attempt_count", "position")


LISTED_TABLES = ("client_info", "devices_table", "applications", "device_assignment", "device_plan_devices")


def list_table(df: DataFrame, table: str) -> DataFrame:
    """A catalog table as it is listed: newest id first (plan rows ascending),
    with ``row_id`` and ``position`` and without secret columns."""
    if table not in LISTED_TABLES:
        raise ValueError(f"not a listed table: {table}")
    keep = [c for c in df.columns if c not in SECRET_COLUMNS]
    if table == "device_plan_devices":
        d = df.select(*keep).withColumn("row_id", F.col("device_plan_id"))
        ranked = rank_rows(d, [F.col("row_id").asc()], F.col("row_id"), "position")
    else:
        d = df.select(*keep).withColumn("row_id", F.col("id"))
        ranked = rank_rows(d, [F.col("row_id").desc()], -F.col("row_id"), "position")
    return ranked.select("row_id", "position", *keep)


def assignments_by_client(assignments, devices, client_ids: DataFrame | None = None) -> DataFrame:
    """Every spell whose device exists, with uid and name, newest first per
    client; ``client_ids.client_id`` limits the clients."""
    d = devices.select(F.col("id").alias("device_id"), "device_uid", "device_name")
    a = assignments.select("id", "client_id", "device_id", "is_active", "assigned_at", "unassigned_at")
    if client_ids is not None:
        a = _only(a, client_ids, "client_id")
    a = _only(a, d, "device_id")
    order = [F.col("assigned_at").desc_nulls_last(), F.col("id").desc()]
    ranked = rank_rows(a, order, -ts_key(F.col("assigned_at")), "rank_in_client", ["client_id"]).join(d, "device_id")
    return ranked.select("id", "client_id", "device_id", "device_uid", "device_name", "is_active",
                         "assigned_at", "unassigned_at", F.col("rank_in_client").cast("int").alias("rank_in_client"))


def plan_devices(plans, devices, names: DataFrame | None = None) -> DataFrame:
    """Flat member list of plans (all names, or those in ``names.plan_name``),
    each row with its device's uid and name, numbered by plan row per name."""
    p = plans.where(F.col("plan_name").isNotNull())
    if names is not None:
        p = p.join(names.select("plan_name").distinct(), "plan_name", "left_semi")
    d = devices.select(F.col("id").alias("__did"), "device_uid", "device_name")
    ranked = rank_rows(p, [F.col("device_plan_id").asc()], F.col("device_plan_id"), "position", ["plan_name"])
    ranked = ranked.join(d, F.col("device_id") == F.col("__did"), "left")
    return ranked.select("device_plan_id", "plan_name", "device_id", "device_uid", "device_name",
                         "plan_description", "subscription_duration_days",
                         F.col("position").cast("int").alias("position"))


def plans_grouped(plans, devices) -> DataFrame:
    """Plans grouped by (name, description, duration) with their device rows
    nested in plan-row order.

    The nested array holds a whole group; :func:`plan_devices` is the flat
    form for very large plans.  The list is built with partial aggregation,
    so map tasks pre-combine before the shuffle.
    """
    d = devices.select(F.col("id").alias("__did"), "device_uid", "device_name")
    x = plans.join(d, plans.device_id == F.col("__did"), "left")
    item = F.struct(
        F.col("device_plan_id"), F.col("device_id"), F.col("device_uid"), F.col("device_name"), F.col("created_at"))
    g = x.groupBy("plan_name", "plan_description", "subscription_duration_days").agg(
        F.sort_array(F.collect_list(item)).alias("devices"))
    return g.select("plan_name", "plan_description", "subscription_duration_days",
                    F.size("devices").cast("long").alias("device_rows"), "devices")


def unsettled_payments(payments, txns) -> DataFrame:
    """Attempts still created, expired or failed that no transaction settles
    by order id or by payment id (two anti-joins; NULL ids match nothing)."""
    p = payments.where(F.col("status").isin("created", "expired", "failed"))
    by_order = txns.select(F.col("order_id").alias("__o")).where(F.col("__o").isNotNull())
    by_pay = txns.select(F.col("transaction_id").alias("__t")).where(F.col("__t").isNotNull())
    p = p.join(by_order, p.razorpay_payment_link_id == F.col("__o"), "left_anti")
    p = p.join(by_pay, p.razorpay_payment_id == F.col("__t"), "left_anti")
    return p


LEDGER_COLS = ["source", "id", "subscription_id", "client_id", "razorpay_payment_link_id",
               "razorpay_payment_id", "amount", "currency", "payment_link_url", "status", "expiry_date",
               "paid_at", "created_at", "updated_at"]


def payment_ledger(txns, payments, clients) -> DataFrame:
    """Transactions plus unsettled attempts, with client contact, newest first.

    Clients are joined once, after the union.
    """
    t = txns.select(
        F.lit("transaction").alias("source"), "id", "subscription_id", "client_id",
        F.col("order_id").alias("razorpay_payment_link_id"), F.col("transaction_id").alias("razorpay_payment_id"),
        "amount", "currency", F.lit(None).cast("string").alias("payment_link_url"), "status",
        F.lit(None).cast("timestamp_ntz").alias("expiry_date"), "paid_at", "created_at",
        F.col("created_at").alias("updated_at"))
    p = unsettled_payments(payments, txns).select(F.lit("payment").alias("source"), *LEDGER_COLS[1:])
    u = t.unionByName(p)
    c = clients.select(F.col("id").alias("__cid"), "company_name", "contact_person",
                       F.col("email").alias("client_email"), F.col("phone").alias("client_phone"))
    # Written once, as ranking reads its input several times.
    u = stored(u, "ledger-rows")
    order = [F.col("created_at").desc_nulls_last(), F.col("source").asc(), F.col("id").desc()]
    ranked = rank_rows(u, order, -ts_key(F.col("created_at")), "position")
    x = ranked.join(c, F.col("client_id") == F.col("__cid"), "left").drop("__cid")
    return x.select(*[col for col in x.columns if col != "position"], "position")


def lookup_device_ids(devices, ids: DataFrame) -> DataFrame:
    """Per requested ``device_id``: found, and the device's public fields."""
    req = ids.select("device_id").where(F.col("device_id").isNotNull()).distinct()
    d = devices.select(F.col("id").alias("device_id"), "device_uid", "device_name", "firmware_version", "status",
                       F.lit(True).alias("__hit"))
    x = req.join(d, "device_id", "left")
    return x.select("device_id", F.coalesce(F.col("__hit"), F.lit(False)).alias("found"),
                    "device_uid", "device_name", "firmware_version", "status")


def referenced_devices(assignments, plans) -> DataFrame:
    """Device ids referenced by assignments and plan rows."""
    return assignments.select("device_id").unionByName(plans.select("device_id"))


def users_by_email(users, emails: DataFrame | None = None) -> DataFrame:
    """Users whose e-mail equals a requested address exactly; no password data."""
    u = users.select("id", "name", "email", "role")
    if emails is None:
        return u.where(F.col("email").isNotNull())
    req = emails.select("email").where(F.col("email").isNotNull()).distinct()
    return u.join(req, "email", "left_semi").select("id", "name", "email", "role")


def split_plan_candidates(plans, candidates: DataFrame) -> DataFrame:
    """Split (plan_name, device_id, ordinal) candidates into 'present' (the
    plan already has that device) and 'new'.  Repeats keep their ordinals."""
    present = plans.select("plan_name", "device_id").where(
        F.col("plan_name").isNotNull() & F.col("device_id").isNotNull()).distinct() \
        .withColumn("__present", F.lit(True))
    x = candidates.join(present, ["plan_name", "device_id"], "left")
    return x.select("plan_name", "device_id", "ordinal",
                    F.when(F.col("__present"), F.lit("present")).otherwise(F.lit("new")).alias("status"))


def requested_lookups(requests: DataFrame, subs, clients, apps, plans, assignments, devices, payments) -> DataFrame:
    """Answer ``requests`` (``lookup``, ``requested_id``), all of one lookup at a time.

    ``lookup`` names one of four lists: ``subscriptions_by_client``,
    ``assignments_by_client``, ``subscriptions_by_application`` or
    ``payment_history``; the id is that of a client, an application or a
    subscription.  One row per row of the list, with its place and the list's
    length; an empty list gives one row without ``row_id``.
    """
    asked = requests.select("lookup", "requested_id").distinct()

    def rows(lookup: str, key: str, position: str, answer) -> DataFrame:
        ids = asked.where(F.col("lookup") == lookup).select(F.col("requested_id").alias(key))
        return answer(ids).select(F.lit(lookup).alias("lookup"), F.col(key).alias("requested_id"),
                                  F.col("id").alias("row_id"), F.col(position).cast("long").alias("position"))

    found = rows("subscriptions_by_client", "client_id", "position_in_client",
                 lambda ids: subscriptions_by_client(subs, clients, apps, plans, ids))
    found = found.union(rows("assignments_by_client", "client_id", "rank_in_client",
                             lambda ids: assignments_by_client(assignments, devices, ids)))
    found = found.union(rows("subscriptions_by_application", "application_id", "position_in_application",
                             lambda ids: subscriptions_by_application(subs, clients, apps, plans, ids)))
    found = found.union(rows("payment_history", "subscription_id", "position", lambda ids: payment_history(payments, ids)))
    found = stored(found, "lookup-rows")
    counts = found.groupBy("lookup", "requested_id").agg(F.count(F.lit(1)).alias("row_count"))
    missed = asked.join(counts, ["lookup", "requested_id"], "left_anti").select(
        "lookup", "requested_id", F.lit(None).cast("long").alias("row_id"), F.lit(None).cast("long").alias("position"),
        F.lit(0).cast("long").alias("row_count"))
    return found.join(counts, ["lookup", "requested_id"]).union(missed)


# DuckDB statements of the views, used to check them ------------------------

_SUBS = ("s.id, s.client_id, s.application_id, s.device_plan_id, s.device_count, s.description, "
         "s.start_date, s.end_date, s.duration_days, s.price, s.status, s.created_by, s.created_at, s.updated_at")

SUBSCRIPTIONS_ENRICHED_SQL = f"""
SELECT {_SUBS}, c.company_name AS client_name, c.contact_person AS contact_person_name, c.email AS client_email,
       a.app_name AS application_name, a.app_code AS application_code, p.plan_name, p.plan_description,
       p.subscription_duration_days AS plan_duration_days,
       row_number() OVER (ORDER BY s.id DESC) AS position
FROM subscriptions s
LEFT JOIN client_info c ON c.id = s.client_id
LEFT JOIN applications a ON a.id = s.application_id
LEFT JOIN device_plan_devices p ON p.device_plan_id = s.device_plan_id
"""

SUBSCRIPTIONS_BY_ID_SQL = f"""
SELECT {_SUBS}, c.company_name AS client_name, a.app_name AS application_name, p.plan_name,
       p.subscription_duration_days AS plan_duration_days
FROM subscriptions s
LEFT JOIN client_info c ON c.id = s.client_id
LEFT JOIN applications a ON a.id = s.application_id
LEFT JOIN device_plan_devices p ON p.device_plan_id = s.device_plan_id
WHERE s.id IN (SELECT subscription_id FROM checkout_confirmations WHERE subscription_id IS NOT NULL)
"""

SUBSCRIPTIONS_BY_CLIENT_SQL = f"""
SELECT {_SUBS}, c.company_name AS client_name, a.app_name AS application_name, p.plan_name,
       row_number() OVER (PARTITION BY s.client_id ORDER BY s.id DESC) AS position_in_client
FROM subscriptions s
LEFT JOIN client_info c ON c.id = s.client_id
LEFT JOIN applications a ON a.id = s.application_id
LEFT JOIN device_plan_devices p ON p.device_plan_id = s.device_plan_id
WHERE s.client_id IS NOT NULL
"""

SUBSCRIPTIONS_BY_APPLICATION_SQL = f"""
SELECT {_SUBS}, a.app_name, a.app_code, c.company_name AS client_name, p.plan_name,
       row_number() OVER (PARTITION BY s.application_id ORDER BY s.id DESC) AS position_in_application
FROM subscriptions s
JOIN applications a ON a.id = s.application_id
LEFT JOIN client_info c ON c.id = s.client_id
LEFT JOIN device_plan_devices p ON p.device_plan_id = s.device_plan_id
"""

BILLING_CONTACTS_SQL = """
SELECT s.id AS subscription_id, s.client_id, s.price, s.status, s.end_date,
       c.company_name, c.contact_person, c.email, c.phone
FROM subscriptions s JOIN client_info c ON c.id = s.client_id
"""

PAYMENT_HISTORY_SQL = """
SELECT id, subscription_id, razorpay_payment_link_id, amount, status, created_at,
       count(*) OVER (PARTITION BY subscription_id) AS attempt_count,
       row_number() OVER (PARTITION BY subscription_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS position
FROM payments WHERE subscription_id IS NOT NULL
"""

ASSIGNMENTS_BY_CLIENT_SQL = """
SELECT a.id, a.client_id, a.device_id, d.device_uid, d.device_name, a.is_active, a.assigned_at, a.unassigned_at,
       CAST(row_number() OVER (PARTITION BY a.client_id ORDER BY a.assigned_at DESC NULLS LAST, a.id DESC) AS INTEGER)
         AS rank_in_client
FROM device_assignment a JOIN devices_table d ON d.id = a.device_id
"""

PLAN_DEVICES_SQL = """
SELECT p.device_plan_id, p.plan_name, p.device_id, d.device_uid, d.device_name, p.plan_description,
       p.subscription_duration_days,
       CAST(row_number() OVER (PARTITION BY p.plan_name ORDER BY p.device_plan_id) AS INTEGER) AS position
FROM device_plan_devices p LEFT JOIN devices_table d ON d.id = p.device_id
WHERE p.plan_name IS NOT NULL
"""

PLANS_GROUPED_SQL = """
SELECT p.plan_name, p.plan_description, p.subscription_duration_days, count(*) AS device_rows,
       list({'device_plan_id': p.device_plan_id, 'device_id': p.device_id, 'device_uid': d.device_uid,
             'device_name': d.device_name, 'created_at': p.created_at} ORDER BY p.device_plan_id) AS devices
FROM device_plan_devices p LEFT JOIN devices_table d ON d.id = p.device_id
GROUP BY p.plan_name, p.plan_description, p.subscription_duration_days
"""

UNSETTLED_PAYMENTS_SQL = """
SELECT p.id, p.subscription_id, p.client_id, p.razorpay_payment_link_id, p.razorpay_payment_id, p.amount,
       p.status, p.created_at
FROM payments p
WHERE p.status IN ('created', 'expired', 'failed')
  AND NOT EXISTS (SELECT 1 FROM payment_transactions t
                  WHERE t.order_id = p.razorpay_payment_link_id OR t.transaction_id = p.razorpay_payment_id)
"""

LOOKUP_BY_ID_SQL = """
WITH req AS (
  SELECT device_id FROM device_assignment WHERE device_id IS NOT NULL
  UNION SELECT device_id FROM device_plan_devices WHERE device_id IS NOT NULL
)
SELECT r.device_id, d.id IS NOT NULL AS found, d.device_uid, d.device_name, d.firmware_version, d.status
FROM req r LEFT JOIN devices_table d ON d.id = r.device_id
"""

USERS_BY_EMAIL_SQL = """
SELECT id, name, email, role FROM company_users WHERE email IN (SELECT email FROM company_users)
"""


def list_table_sql(table: str) -> str:
    cols = {"devices_table": "id, device_uid, device_type_id, device_name, firmware_version, status, "
                             "created_by, updated_at"}.get(table, "*")
    if table == "device_plan_devices":
        return (f"SELECT device_plan_id AS row_id, row_number() OVER (ORDER BY device_plan_id) AS position, * "
                f"FROM {table}")
    return f"SELECT id AS row_id, row_number() OVER (ORDER BY id DESC) AS position, {cols} FROM {table}"


# Jobs over a folder of tables -------------------------------------------------

def _t(spark, root):
    from tollgate.sources import Tables
    return Tables(spark, root)


def subscriptions_enriched_job(spark, root):
    t = _t(spark, root)
    return subscriptions_enriched(t.subscriptions, t.client_info, t.applications, t.device_plan_devices)


def subscriptions_by_id_job(spark, root):
    """Subscriptions named by checkout confirmations."""
    t = _t(spark, root)
    return subscriptions_by_id(t.subscriptions, t.client_info, t.applications, t.device_plan_devices,
                               t.checkout_confirmations)


def subscriptions_by_client_job(spark, root):
    t = _t(spark, root)
    return subscriptions_by_client(t.subscriptions, t.client_info, t.applications, t.device_plan_devices)


def subscriptions_by_application_job(spark, root):
    t = _t(spark, root)
    return subscriptions_by_application(t.subscriptions, t.client_info, t.applications, t.device_plan_devices)


def billing_contacts_job(spark, root):
    t = _t(spark, root)
    return billing_contacts(t.subscriptions, t.client_info)


def payment_history_job(spark, root):
    return payment_history(_t(spark, root).payments)


def list_table_job(spark, root, table: str = "devices_table"):
    return list_table(_t(spark, root)[table], table)


def assignments_by_client_job(spark, root):
    t = _t(spark, root)
    return assignments_by_client(t.device_assignment, t.devices_table)


def plan_devices_job(spark, root):
    t = _t(spark, root)
    return plan_devices(t.device_plan_devices, t.devices_table)


def plans_grouped_job(spark, root):
    t = _t(spark, root)
    return plans_grouped(t.device_plan_devices, t.devices_table)


def unsettled_payments_job(spark, root):
    t = _t(spark, root)
    return unsettled_payments(t.payments, t.payment_transactions).select(
        "id", "subscription_id", "client_id", "razorpay_payment_link_id", "razorpay_payment_id", "amount",
        "status", "created_at")


def payment_ledger_job(spark, root):
    t = _t(spark, root)
    return payment_ledger(t.payment_transactions, t.payments, t.client_info)


def lookup_by_id_job(spark, root):
    """Every device id referenced by assignments and plan rows, looked up."""
    t = _t(spark, root)
    return lookup_device_ids(t.devices_table, referenced_devices(t.device_assignment, t.device_plan_devices))


def users_by_email_job(spark, root):
    t = _t(spark, root)
    return users_by_email(t.company_users, t.company_users.select("email"))
