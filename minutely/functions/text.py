"""Turning message bytes into text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column | str) -> Column:
    """Decode message bytes as UTF-8 without ever failing.

    Each maximal ill-formed byte sequence becomes one U+FFFD, as the Unicode
    standard recommends; valid text is kept exactly. Null stays null and empty
    bytes give the empty string. A bare ``decode`` or a cast alone would either
    fail or carry invalid bytes into later string functions.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))
