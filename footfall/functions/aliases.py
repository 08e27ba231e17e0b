"""Pseudonymize identifiers with a keyed hash."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BYTES = 64
_PSEUDONYM_HEX_DIGITS = 32


def pseudonymize(text: Column, secret: str) -> Column:
    """Return the first 128 bits of the text's HMAC-SHA-256 (RFC 2104) as a hex string, computed in the JVM.

    The padded key appears as a literal in the query plan, so plans and event logs are as sensitive as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ mask for byte in key)) for mask in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_pad, text.cast("binary")), 256))
    return F.substring(
        F.sha2(F.concat(outer_pad, inner_hash), 256), 1, _PSEUDONYM_HEX_DIGITS
    )
