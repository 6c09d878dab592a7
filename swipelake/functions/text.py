"""Column expressions for trimming, masking and hashing strings."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\r\n"

# Block size of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def strip(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def fingerprint(*columns: str) -> Column:
    """Return a null-safe SHA-256 hash of the given string columns, truncated to 16 bytes.

    The probability of any collision among a trillion distinct rows is below 1e-14.
    """
    # Neither byte ever occurs in UTF-8 text.
    null_marker, separator = (F.lit(byte).cast("string") for byte in (b"\xfe", b"\xff"))
    row = F.concat(
        *(
            part
            for name in columns
            for part in (F.coalesce(name, null_marker), separator)
        )
    )
    return F.unhex(F.substring(F.sha2(row, 256), 1, 32))


def hmac_sha256(text: Column, secret: bytes) -> Column:
    """Return a hex HMAC-SHA256, deterministic per secret and resistant to dictionary attacks."""
    if len(secret) > _BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    key = secret.ljust(_BLOCK_BYTES, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    return digest(_OUTER_PAD, F.unhex(digest(_INNER_PAD, text.cast("binary"))))


def mask_card(card_number: Column, shown: int = 4) -> Column:
    """Strip non-digits and mask all but the last ``shown`` with X; null if none would be masked."""
    digits = F.regexp_replace(card_number, "[^0-9]", "")
    length = F.length(digits)
    return F.when(length > shown, F.lpad(F.right(digits, F.lit(shown)), length, "X"))


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
