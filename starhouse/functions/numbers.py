"""Numeric and monetary expressions. Values are decimals, so totals don't depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.text import trim
from starhouse.schemas import MONEY, MONEY_TOTAL, NUMBER

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Matches a zero mantissa, or an exponent so negative that a cast would expand it digit by digit.
_ZERO_OR_UNDERFLOW_PATTERN = r"[+-]?(?:[0.]++[eE]|[\d.]++[eE]-0*+\d{6})"


def parse_number(text: Column) -> Column:
    """Parse cleaned text as a decimal with scale 6; null if non-numeric or of magnitude >= 10^12."""
    is_castable = text.rlike(f"^(?!{_ZERO_OR_UNDERFLOW_PATTERN}){_NUMBER_PATTERN}")
    return F.when(is_castable, text.try_cast(NUMBER)).when(
        text.rlike(f"^{_NUMBER_PATTERN}"), 0
    )


def parse_money(text: Column) -> Column:
    """Parse cleaned text like :func:`parse_number`, ignoring dollar signs in any position."""
    without_dollars = trim(F.replace(text, F.lit("$")))
    return parse_number(F.when(text.contains("$"), without_dollars).otherwise(text))


def to_cents(value: Column) -> Column:
    """Round to two decimal places with ties to even, which avoids bias in large sums."""
    return F.bround(value, 2)


def line_total(price: Column, quantity: Column) -> Column:
    """Multiply price by quantity exactly, then round once to cents."""
    return to_cents(price * quantity)


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def average_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to two decimal places with ties away from zero.

    Uses integer division on cents because decimal division rounds its quotient first, and double
    rounding can be off by one cent.
    """
    cents = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    signed_cents = F.when(total < 0, -cents).otherwise(cents)
    return (signed_cents.cast("decimal(19,0)") / 100).cast(MONEY)
