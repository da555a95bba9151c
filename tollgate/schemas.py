"""Declared schemas of the nine operational tables, the three input feeds and
the audit table.  Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


COMPANY_USERS = _schema(
    ("id", LongType()), ("name", StringType()), ("email", StringType()),
    ("password_hash", StringType()), ("role", StringType()), ("created_by", LongType()),
)

APPLICATIONS = _schema(
    ("id", LongType()), ("app_name", StringType()), ("app_code", StringType()),
    ("description", StringType()), ("start_date", DateType()), ("end_date", DateType()),
    ("status", StringType()), ("created_by", LongType()), ("updated_at", TimestampNTZType()),
)

CLIENT_INFO = _schema(
    ("id", LongType()), ("company_name", StringType()), ("contact_person", StringType()),
    ("email", StringType()), ("phone", StringType()), ("address", StringType()),
    ("gst_number", StringType()), ("status", StringType()), ("created_by", LongType()),
    ("updated_at", TimestampNTZType()),
)

DEVICES_TABLE = _schema(
    ("id", LongType()), ("device_uid", StringType()), ("device_type_id", LongType()),
    ("device_name", StringType()), ("firmware_version", StringType()), ("api_key", StringType()),
    ("status", StringType()), ("created_by", LongType()), ("updated_at", TimestampNTZType()),
)

DEVICE_ASSIGNMENT = _schema(
    ("id", LongType()), ("device_id", LongType()), ("client_id", LongType()),
    ("is_active", BooleanType()), ("assigned_at", TimestampNTZType()),
    ("unassigned_at", TimestampNTZType()), ("created_by", LongType()),
)

DEVICE_PLAN_DEVICES = _schema(
    ("device_plan_id", LongType()), ("device_id", LongType()), ("plan_name", StringType()),
    ("plan_description", StringType()), ("subscription_duration_days", IntegerType()),
    ("created_by", LongType()), ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

SUBSCRIPTIONS = _schema(
    ("id", LongType()), ("client_id", LongType()), ("application_id", LongType()),
    ("device_plan_id", LongType()), ("device_count", IntegerType()), ("description", StringType()),
    ("start_date", DateType()), ("end_date", DateType()), ("duration_days", IntegerType()),
    ("price", MONEY), ("status", StringType()), ("created_by", LongType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

PAYMENTS = _schema(
    ("id", LongType()), ("subscription_id", LongType()), ("client_id", LongType()),
    ("razorpay_payment_link_id", StringType()), ("razorpay_payment_id", StringType()),
    ("amount", MONEY), ("currency", StringType()), ("payment_link_url", StringType()),
    ("status", StringType()), ("expiry_date", TimestampNTZType()), ("paid_at", TimestampNTZType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

PAYMENT_TRANSACTIONS = _schema(
    ("id", LongType()), ("transaction_id", StringType()), ("order_id", StringType()),
    ("subscription_id", LongType()), ("client_id", LongType()), ("amount", MONEY),
    ("currency", StringType()), ("payment_method", StringType()), ("status", StringType()),
    ("payment_signature", StringType()), ("paid_at", TimestampNTZType()),
    ("created_at", TimestampNTZType()),
)

WEBHOOK_EVENTS = _schema(
    ("seq", LongType()), ("received_at", TimestampNTZType()), ("signature", StringType()),
    ("body", StringType()),
)

CHECKOUT_CONFIRMATIONS = _schema(
    ("seq", LongType()), ("received_at", TimestampNTZType()), ("subscription_id", LongType()),
    ("razorpay_order_id", StringType()), ("razorpay_payment_id", StringType()),
    ("razorpay_signature", StringType()),
)

ACCESS_REQUESTS = _schema(
    ("seq", LongType()), ("received_at", TimestampNTZType()), ("body_device_uid", StringType()),
    ("path_device_uid", StringType()), ("query_device_uid", StringType()),
    ("body_return_url", StringType()), ("body_redirect_url", StringType()),
    ("query_return_url", StringType()), ("query_redirect_url", StringType()),
    ("referer", StringType()),
)

PAYMENT_LINKS_AUDIT = _schema(
    ("id", LongType()), ("subscription_id", LongType()), ("razorpay_link_id", StringType()),
    ("action", StringType()), ("details", StringType()), ("created_at", TimestampNTZType()),
)

TABLES: dict[str, StructType] = {
    "company_users": COMPANY_USERS,
    "applications": APPLICATIONS,
    "client_info": CLIENT_INFO,
    "devices_table": DEVICES_TABLE,
    "device_assignment": DEVICE_ASSIGNMENT,
    "device_plan_devices": DEVICE_PLAN_DEVICES,
    "subscriptions": SUBSCRIPTIONS,
    "payments": PAYMENTS,
    "payment_transactions": PAYMENT_TRANSACTIONS,
    "webhook_events": WEBHOOK_EVENTS,
    "checkout_confirmations": CHECKOUT_CONFIRMATIONS,
    "access_requests": ACCESS_REQUESTS,
    "payment_links_audit": PAYMENT_LINKS_AUDIT,
}

# Row key of each table; plan rows are keyed by device_plan_id.
KEYS: dict[str, str] = {
    "company_users": "id",
    "applications": "id",
    "client_info": "id",
    "devices_table": "id",
    "device_assignment": "id",
    "device_plan_devices": "device_plan_id",
    "subscriptions": "id",
    "payments": "id",
    "payment_transactions": "id",
    "payment_links_audit": "id",
    "webhook_events": "seq",
    "checkout_confirmations": "seq",
    "access_requests": "seq",
}

# Columns that are never returned by read views.
SECRET_COLUMNS = ("api_key", "password_hash")
