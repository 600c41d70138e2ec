"""Percentages and monetary aggregates.

Prices are doubles, and floating-point addition is order-dependent. Summing them as decimals makes totals independent
of partitioning and lets a streaming job retract an amount without rounding error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_DECIMAL_TYPE = "decimal(28,9)"
SUM_DECIMAL_TYPE = "decimal(38,9)"


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, rounded half up to two decimals, or null if the denominator is zero."""
    return F.round(
        F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator), 2
    )


def decimal_amount(price: str) -> Column:
    """Cast the price to a decimal, returning null on overflow."""
    return F.col(price).try_cast(AMOUNT_DECIMAL_TYPE)


def overflow_amount(price: str) -> Column:
    """Return the price if it overflows `decimal_amount`, else null. Such prices are implausible but still counted."""
    return F.when(F.abs(price) >= 1e19, F.col(price))


def combine_and_round_amount(decimal_part: Column, overflow_part: Column) -> Column:
    """Combine the decimal and overflow parts into a double rounded to two decimals; null if both are null."""
    rounded = F.round(decimal_part, 2).cast("double")
    return F.coalesce(rounded + overflow_part, rounded, overflow_part)


def money_total(price: str) -> Column:
    """Sum the non-null prices, rounding the result half away from zero to two decimals."""
    return combine_and_round_amount(
        F.sum(decimal_amount(price)), F.sum(overflow_amount(price))
    )


def money_mean(price: str) -> Column:
    """Average the non-null prices, rounding the result half away from zero to two decimals."""
    price_count = F.count(price)
    return combine_and_round_amount(
        F.try_divide(F.sum(decimal_amount(price)), price_count),
        F.try_divide(F.sum(overflow_amount(price)), price_count),
    )
