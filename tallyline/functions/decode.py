"""Decoding message bytes into text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column | str) -> Column:
    """Decode UTF-8 bytes; every maximal ill-formed subpart becomes one U+FFFD.

    Valid bytes, including spaces, tabs and CR, are kept unchanged, and an
    empty value gives the empty string.  ``make_valid_utf8`` applies the
    Unicode recommended substitution, as the JVM's decoder does.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True where the bytes are well-formed UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(value.cast("string"))
