"""Pseudonymize values with a keyed hash."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def pseudonymize(value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the value cast to string. Nulls are preserved.

    The padded key is embedded as a literal, so query plans and event logs must be kept secret too.
    """
    if not secret:
        raise ValueError("A pseudonym needs a secret that is not empty.")
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def digest(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    return digest(
        _OUTER_PAD, F.unhex(digest(_INNER_PAD, value.cast("string").cast("binary")))
    )
