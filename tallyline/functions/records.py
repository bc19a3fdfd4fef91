"""Parsing ``id,amount`` lines into records.

A line is cut at its first comma.  Both sides are stripped of every character
up to U+0020 (space, tab, CR and the other controls), as the JVM's ``trim``
does.  The left side is the id, possibly empty.  The right side must be one
whole Java floating-point literal; its value is the nearest double.

Error classes, for lines that are not records:

* ``no_comma``   - the line has no comma (a null line counts as one);
* ``bad_amount`` - the right side is not a Java floating-point literal
  (a second comma, ``''``, ``abc``, ``1_000``, ``1.2.3``);
* ``non_finite`` - the literal is NaN or infinite, or overflows (``1e400``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The grammar of java.lang.Double.valueOf after trimming: an optional sign, then
# NaN, Infinity, a decimal literal (digits with optional point and exponent) or
# a hexadecimal literal with a binary exponent; the last two may end in one of
# the type suffixes d, D, f, F.  ``\z`` anchors at the very end of the input.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(?:NaN|Infinity|"
    r"(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)"
    r"[fFdD]?)\z"
)

# Characters the JVM's String.trim removes from both ends: U+0000 to U+0020.
_JVM_TRIM = "".join(map(chr, range(0x21)))

RECORD_TYPE = "struct<id:string,amount:double,error:string>"


def jvm_trim(text: Column) -> Column:
    """Strip every character up to U+0020 from both ends.

    Spark's own ``trim`` removes spaces only; tabs and CR would stay.
    """
    return F.btrim(text, F.lit(_JVM_TRIM))


def parse_record(line: Column | str) -> Column:
    """Parse one ``id,amount`` line into ``struct<id, amount, error>``.

    For a valid line ``error`` is null; otherwise ``id`` and ``amount`` are
    null and ``error`` names the class.  Pure built-in expressions.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, ",", 2)
    has_comma = line.isNotNull() & (F.size(parts) == F.lit(2))
    ident = jvm_trim(F.get(parts, 0))
    literal = jvm_trim(F.get(parts, 1))
    well_formed = literal.rlike(JAVA_DOUBLE_PATTERN)
    value = F.when(well_formed, literal.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    error = (F.when(~has_comma | line.isNull(), F.lit("no_comma"))
             .when(~well_formed | value.isNull(), F.lit("bad_amount"))
             .when(~finite, F.lit("non_finite")))
    ok = error.isNull()
    return F.struct(
        F.when(ok, ident).alias("id"),
        F.when(ok, value).alias("amount"),
        error.alias("error"),
    )


def parse_lines(df, line_col: str = "line", keep=()):
    """Add ``id``, ``amount`` and ``error`` parsed from ``line_col``, keeping ``keep`` columns.

    The same rules as ``parse_record``, staged in successive projections so
    the split, the trims, the pattern match and the cast each run once per
    line (Catalyst keeps a projection apart when merging it would repeat an
    expensive expression).
    """
    keep = list(keep)
    line = F.col(line_col)
    stage = df.select(*keep, line.isNotNull().alias("_has"), F.split(line, ",", 2).alias("_parts"))
    stage = stage.select(*keep, (F.col("_has") & (F.size("_parts") == F.lit(2))).alias("_comma"),
                         jvm_trim(F.get("_parts", 0)).alias("_id"), jvm_trim(F.get("_parts", 1)).alias("_lit"))
    stage = stage.select(*keep, "_comma", "_id", "_lit", F.col("_lit").rlike(JAVA_DOUBLE_PATTERN).alias("_ok"))
    stage = stage.select(*keep, "_comma", "_id", "_ok",
                         F.when(F.col("_ok"), F.col("_lit").try_cast("double")).alias("_v"))
    value = F.col("_v")
    error = (F.when(~F.col("_comma"), F.lit("no_comma"))
             .when(~F.col("_ok") | value.isNull(), F.lit("bad_amount"))
             .when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit("non_finite")))
    stage = stage.select(*keep, "_id", "_v", error.alias("error"))
    ok = F.col("error").isNull()
    return stage.select(*keep, F.when(ok, F.col("_id")).alias("id"), F.when(ok, F.col("_v")).alias("amount"),
                        "error")
