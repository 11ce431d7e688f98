"""Text formatting of numbers and times, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money arithmetic: values carry at most a few decimals as written, so a
# wide decimal sums them without rounding error before converting back.
MONEY_DECIMAL = "decimal(38,6)"

# Amounts from here on would overflow that decimal when many are added up, so
# they are summed apart, as doubles. Totals of smaller amounts stay exact.
LARGE_MONEY = 1e20

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def exact_money(col: Column) -> Column:
    """The amount as a decimal; null for large ones, see ``large_money``."""
    return F.when(F.abs(col) < LARGE_MONEY, col).cast(MONEY_DECIMAL)


def large_money(col: Column) -> Column:
    """The amount if it is too large to be added up exactly, otherwise null."""
    return F.when(F.abs(col) >= LARGE_MONEY, col)


def joint_money(exact: Column, large: Column) -> Column:
    """One double from the sums of ``exact_money`` and ``large_money``; 0 if both are null."""
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(large, F.lit(0.0))


def money_total(col: Column) -> Column:
    """Aggregate: the sum of amounts, nulls adding nothing, 0 if there is none."""
    return joint_money(F.sum(exact_money(col)), F.sum(large_money(col)))


def money_total_text(col: Column) -> Column:
    """Aggregate: ``money_total`` rounded to a whole number with ties to even, as plain text."""
    exact, large = F.sum(exact_money(col)), F.sum(large_money(col))
    return F.when(large.isNull(), whole_number_text(F.coalesce(exact, F.lit(0).cast(MONEY_DECIMAL)))).otherwise(
        F.format_string("%.0f", joint_money(exact, large)))


def double_text(col: Column, null_text: str | None = None) -> Column:
    """A double as Java's ``Double.toString`` writes it.

    Plain with at least one fractional digit for magnitudes in [0.001, 10^7),
    otherwise scientific form such as ``1.0E9``.
    """
    text = col.cast("string")
    return F.coalesce(text, F.lit(null_text)) if null_text is not None else text


def whole_number_text(col: Column) -> Column:
    """A decimal rounded to a whole number with ties to even, as plain text."""
    return F.bround(col, 0).cast("decimal(38,0)").cast("string")


def fixed_point_text(text: Column, places: int) -> Column:
    """Decimal text rounded half away from zero to ``places`` digits.

    Text that is not a plain decimal number gives null. The result always has
    exactly ``places`` fractional digits, no exponent and no negative zero.
    """
    exact = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,18)"))
    return F.round(exact, places).cast(f"decimal(38,{places})").cast("string")


def epoch_ms_text(ms: Column, pattern: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """Epoch milliseconds as UTC wall time; sub-second digits are dropped."""
    from tidemark.functions.timecols import millis_to_timestamp
    return F.date_format(millis_to_timestamp(ms), pattern)
