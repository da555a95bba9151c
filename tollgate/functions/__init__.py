"""Column expressions shared by the jobs: literals, emptiness rules, epoch
conversion, gateway amounts, URL encoding and HMAC signatures."""

from tollgate.functions.common import (
    as_of_lit,
    date_lit,
    epoch_seconds,
    first_nonempty,
    from_epoch_seconds,
    is_empty,
    nonempty,
    or_default,
)
from tollgate.functions.signing import hmac_sha256_hex

__all__ = [
    "as_of_lit", "date_lit", "epoch_seconds", "first_nonempty", "from_epoch_seconds",
    "is_empty", "nonempty", "or_default",
    "hmac_sha256_hex",
]
