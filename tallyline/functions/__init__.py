"""Column expressions: tokenizing, decoding, parsing and number formatting.

All of them are built from Spark built-in functions, so they stay inside
whole-stage code generation and work the same on batch and streaming frames.
"""

from tallyline.functions.text import split_words, contains_literal, is_blank_line
from tallyline.functions.decode import decode_utf8, is_valid_utf8
from tallyline.functions.records import (
    JAVA_DOUBLE_PATTERN, jvm_trim, parse_lines, parse_record,
)
from tallyline.functions.formatting import two_decimals, two_decimals_exact, exact_decimal

__all__ = [
    "split_words", "contains_literal", "is_blank_line", "decode_utf8", "is_valid_utf8",
    "JAVA_DOUBLE_PATTERN", "jvm_trim", "parse_lines", "parse_record",
    "two_decimals", "two_decimals_exact", "exact_decimal",
]
