"""Intermediate tables, size-checked broadcasts and repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.sources.files import stored

__all__ = ["BROADCAST_BYTES", "share", "small", "stored"]

BROADCAST_BYTES = 16 << 20
#: What a row takes besides its columns, and what a column of text or bytes is taken to be.
_ROW, _TEXT = 8, 64


def small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a narrow table for broadcasting if it takes at most ``most`` bytes.

    A larger one stays as it is, so that the join shuffles both sides.  Pass a
    stored or cheap table: its rows are counted here.
    """
    kinds = [field.dataType.typeName() for field in df.schema]
    rows = most // (_ROW + sum(_TEXT if kind in ("string", "binary", "array", "struct", "map") else 8 for kind in kinds))
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def share(key: Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on ``key``, for repeatable sampling."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
