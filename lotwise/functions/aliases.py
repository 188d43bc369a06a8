"""Keyed pseudonymization: aliases that cannot be linked to their original values without the secret."""

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, substring, unhex

# The block size of SHA-256, and the inner and outer pad of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C
_ALIAS_DIGITS = 32


def hmac_sha256(message: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string's UTF-8 bytes."""
    key = (sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret).ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def alias_of(text: Column, prefix: str, secret: bytes) -> Column:
    """Return a deterministic alias: the prefix followed by the first 128 bits of the HMAC of the prefixed text."""
    return concat(
        lit(prefix),
        substring(hmac_sha256(concat(lit(prefix), text), secret), 1, _ALIAS_DIGITS),
    )
