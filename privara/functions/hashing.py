"""Pseudonyms: plain SHA-256 and keyed HMAC-SHA256, as Spark column expressions.

Spark has ``sha2`` but no HMAC, so HMAC (RFC 2104) is composed from two
``sha2`` calls: ``H((K ^ opad) || H((K ^ ipad) || m))``. The padded key blocks
are computed once on the driver from the secret; they are literals in the plan,
so anyone who can read query plans or event logs can read them. Rotate the
secret if plans leak.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes


def sha256_hex(col: Column | str) -> Column:
    """Lowercase hex SHA-256 of the value's exact UTF-8 bytes; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c.cast("string"), 256)


def hmac_pads(secret: str | bytes) -> tuple[bytes, bytes]:
    """The inner and outer padded key blocks of HMAC-SHA256 for ``secret``."""
    key = secret.encode("utf-8") if isinstance(secret, str) else bytes(secret)
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_hex(col: Column | str, secret: str | bytes) -> Column:
    """Lowercase hex HMAC-SHA256 keyed with ``secret`` over the value's UTF-8 bytes."""
    if secret is None or (isinstance(secret, (str, bytes)) and len(secret) == 0):
        raise ValueError("a non-empty secret is required for keyed pseudonyms")
    c = F.col(col) if isinstance(col, str) else col
    inner, outer = hmac_pads(secret)
    message = c.cast("string").cast("binary")
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), message), 256))
    return F.sha2(F.concat(F.lit(outer), inner_digest), 256)


def digest_slice(digest_hex: Column, k: int) -> Column:
    """The k-th 15-hex-digit slice (k = 0..3) of a 64-digit digest as a BIGINT.

    Fifteen hex digits are 60 bits, so the value is never negative and fits
    a signed 64-bit integer.
    """
    if not 0 <= k <= 3:
        raise ValueError("a SHA-256 digest has four 15-digit slices")
    return F.conv(F.substring(digest_hex, 1 + 15 * k, 15), 16, 10).cast("bigint")
