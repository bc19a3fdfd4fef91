"""Two-decimal number text, as the original reports print it.

A number is printed with exactly two decimals, rounding half away from zero
from its shortest round-trip decimal text: 0.125 prints 0.13 and 1.005 prints
1.01, where binary rounding would give 0.12 and 1.00.  There is no digit
grouping, and a negative value keeps its sign even when it rounds to zero
(``-0.00``).  A missing value prints ``null``.

Sums are kept exactly as decimals of the amounts' texts; ``exact_decimal``
gives that decimal for one amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,18)"


def exact_decimal(amount: Column | str) -> Column:
    """The decimal value of an amount's shortest text, or null if it does not fit.

    ``cast(double as string)`` gives the JVM's decimal text of the double; the
    text is then read as DECIMAL(38,18), which holds 20 integer digits.  An
    amount whose digits go beyond the 18th decimal place does not fit either.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    exact = amount.cast("string").try_cast(EXACT_TYPE)
    return F.when(exact.cast("double") == amount, exact)


def with_exact_decimal(df: DataFrame, amount: str, name: str) -> DataFrame:
    """``df`` with the ``exact_decimal`` of an amount as column ``name``.

    In two projections, so that each amount is written and read as text once, however often ``name`` is used.
    """
    df = df.withColumn(name, F.col(amount).cast("string").try_cast(EXACT_TYPE))
    return df.withColumn(name, F.when(F.col(name).cast("double") == F.col(amount), F.col(name)))


def _format_decimal(dec: Column, negative: Column) -> Column:
    rounded = F.round(dec, 2)
    text = F.abs(rounded).cast("string")
    return F.when(negative, F.concat(F.lit("-"), text)).otherwise(text)


def two_decimals_exact(dec: Column | str) -> Column:
    """Format a decimal with two decimals, half away from zero; null as 'null'."""
    dec = F.col(dec) if isinstance(dec, str) else dec
    return F.coalesce(_format_decimal(dec, dec < F.lit(0)), F.lit("null"))


def two_decimals(amount: Column | str) -> Column:
    """Format a double with two decimals from its shortest decimal text.

    Values beyond the exact decimal range fall back to ``%.2f`` of the double.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    text = amount.cast("string")
    dec = text.try_cast(EXACT_TYPE)
    negative = text.startswith("-")
    formatted = F.when(dec.isNotNull(), _format_decimal(dec, negative)).otherwise(
        F.format_string("%.2f", amount))
    return F.when(amount.isNull(), F.lit("null")).otherwise(formatted)


def format_two_decimals(value) -> str:
    """Driver-side twin of ``two_decimals`` / ``two_decimals_exact`` for a few collected values.

    Used where a handful of numbers (one summary and its top records) are
    already on the driver, so printing them needs no Spark job.  A float is
    rounded from its shortest round-trip text, a Decimal exactly.
    """
    from decimal import ROUND_HALF_UP, Context, Decimal

    if value is None:
        return "null"
    if isinstance(value, float):
        text = repr(value)
        dec = Decimal(text)
        negative = text.startswith("-")
    else:
        dec = Decimal(value)
        negative = dec < 0
    # The largest double has 309 digits before the point.
    rounded = dec.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP, context=Context(prec=400))
    return ("-" if negative else "") + f"{rounded:f}"
