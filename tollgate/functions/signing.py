"""HMAC-SHA256 as a column expression (RFC 2104), without a UDF.

The key is padded on the driver; the digest is two nested ``sha2`` calls over
binary concatenations, so the work stays inside generated code.  The padded
key appears in plan text as a binary literal: sessions that handle real keys
should redact it (see ``spark.sql.redaction.string.regex``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    return ipad, opad


def hmac_sha256_hex(message, key: str | bytes | None) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message``.

    With ``key`` None the result is NULL for every row, so nothing verifies.
    """
    msg = F.col(message) if isinstance(message, str) else message
    if key is None:
        return F.lit(None).cast("string")
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    ipad, opad = _pads(raw)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), F.encode(msg, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)
