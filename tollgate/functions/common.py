"""Small expression helpers.

Timestamps are zone-less (``timestamp_ntz``) and taken as UTC; every helper
here is independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType

EPOCH = "1970-01-01 00:00:00"


def _text(value) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)


def as_of_lit(as_of) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(_text(as_of)).cast(TimestampNTZType())


def date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(_text(value)[:10]).cast(DateType())


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("SECOND", as_of_lit(EPOCH), ts)


def from_epoch_seconds(secs: Column) -> Column:
    """Zone-less timestamp for epoch seconds, read as UTC."""
    return F.timestamp_add("SECOND", secs.cast("long"), as_of_lit(EPOCH))


def is_empty(c, dtype: DataType | None = None) -> Column:
    """NULL, '' for text, and 0 for numbers count as missing in change requests."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, StringType):
        return c.isNull() | (c == F.lit(""))
    if isinstance(dtype, NumericType):
        return c.isNull() | (c == F.lit(0))
    return c.isNull()


def nonempty(c, dtype: DataType | None = None) -> Column:
    """``c`` unless it is empty in the sense of :func:`is_empty`, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_empty(c, dtype), c)


def first_nonempty(*cols) -> Column:
    """First argument that is neither NULL nor ''."""
    return F.coalesce(*[nonempty(c, StringType()) for c in cols])


def or_default(c, default, dtype: DataType | None = None) -> Column:
    """``c`` when non-empty, else ``default`` (JavaScript's ``x || default``)."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(nonempty(c, dtype), d)
