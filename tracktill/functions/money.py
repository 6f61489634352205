"""Exact decimal arithmetic for monetary values.

Rounded values feed downstream averages and customer labels, so they must be accurate to the cent.
These functions avoid floating point and round every quotient once, half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullifzero,
    try_divide,
    try_mod,
    when,
)

MONEY_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_revenue() -> Column:
    """Return the revenue of an invoice line: unit price times quantity."""
    return col("unit_price") * col("quantity")


def coalesce_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to the money type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def _round_last_digit(scaled_quotient: Column, places: int) -> Column:
    """Round a quotient that was truncated to ``places + 1`` decimals and scaled to an integer."""
    scale_factor = lit(Decimal(1).scaleb(-(places + 1)))
    return (scaled_quotient.cast("decimal(28,0)") * scale_factor).cast(
        f"decimal({18 + places},{places})"
    )


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide two decimals or integers and round once, returning null if the denominator is 0.

    Spark's decimal division also rounds, so ``round(a / b, 2)`` would round twice and could turn
    0.0049999996 into 0.01. Subtracting the remainder first makes the division exact.
    """
    scaled = _to_column(numerator) * lit(Decimal(10 ** (places + 1)))
    scaled_quotient = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return _round_last_digit(scaled_quotient, places)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return ratio(_to_column(part) * 100, total)


def percent_of_positive(part: Column | str, total: Column | str) -> Column:
    """Like :func:`percent`, but also return null when refunds make ``total`` negative."""
    return when(_to_column(total) > 0, percent(part, total))


def count_percent(part: Column | str, total: Column | str) -> Column:
    """Compute :func:`percent` for two row counts using much cheaper integer arithmetic."""
    scaled_quotient = call_function(
        "div", _to_column(part) * 100_000, nullifzero(total)
    )
    return _round_last_digit(scaled_quotient, 2)


def exact_mean(value: Column | str) -> Column:
    """Return the mean of a group's non-null values to two decimals, or null if there are none."""
    return ratio(F.sum(value), count(value))
