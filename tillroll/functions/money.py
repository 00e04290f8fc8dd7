"""Money is stored as doubles and summed as integer cents, so totals do not depend on row order.

An extreme amount, such as a barcode entered as a price, would overflow 64-bit cents. Such amounts
are summed separately as doubles, in ``excess``. They never fail a job, and if one is reversed by a
return, the total of the remaining amounts is still exact.
"""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum difference between an amount and price * quantity attributable to cash rounding.
AMOUNT_TOLERANCE = 0.2
_EXTREME_AMOUNT_THRESHOLD = 1e13


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above every number."""
    return F.abs(value) < float("inf")


def to_cents(amount: Column) -> Column:
    """Round an amount to integer cents, half away from zero; extreme or non-finite values give 0.

    Ties are determined from the decimal representation, so 1.005 is 101 cents. The slow decimal
    cast is used only where floating-point rounding could be ambiguous.
    """
    scaled = amount * 100
    rounded = F.rint(scaled)
    is_unambiguous = (F.abs(scaled - rounded) < 0.49) & (F.abs(scaled) < 1e12)
    return (
        F.when(is_unambiguous, rounded.cast("long"))
        .when(
            F.abs(amount) < _EXTREME_AMOUNT_THRESHOLD,
            (amount.cast("decimal(19,2)") * 100).cast("long"),
        )
        .otherwise(0)
    )


def to_excess(amount: Column) -> Column:
    """Return the amount if it is finite but too extreme for ``to_cents``, and 0 otherwise."""
    return F.when(
        (F.abs(amount) >= _EXTREME_AMOUNT_THRESHOLD) & is_finite(amount), amount
    ).otherwise(0.0)


def combine_cents(cents: Column, excess: Column) -> Column:
    """Combine ``cents`` and ``excess`` into total cents as a double, exact up to 9e15 cents."""
    return cents + excess * 100


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount."""
    return (F.col(cents) if isinstance(cents, str) else cents) / 100


def total_amount(weight: Column | int = 1) -> Column:
    """Sum ``cents`` and ``excess`` into a total amount, multiplying each row by ``weight``."""
    return from_cents(F.sum(F.col("cents") * weight)) + F.sum(F.col("excess") * weight)


def sum_of_any_size(amount: Column) -> Column:
    """Sum unvalidated amounts without integer overflow, even with many large values."""
    return from_cents(F.sum(to_wide_decimal(to_cents(amount))).cast("double")) + F.sum(
        to_excess(amount)
    )


def product_is_less(left: list[Column], right: list[Column]) -> Column:
    """Compare two integer products exactly, falling back to doubles if either overflows."""

    def exact_product(factors: list[Column]) -> Column:
        return reduce(
            F.try_multiply, (factor.try_cast("decimal(19,0)") for factor in factors)
        )

    def approx_product(factors: list[Column]) -> Column:
        return math.prod(factor.cast("double") for factor in factors)

    return F.coalesce(
        exact_product(left) < exact_product(right),
        approx_product(left) < approx_product(right),
    )


def to_wide_decimal(column: Column | str) -> Column:
    """Cast a 64-bit integer to decimal, so that the product of two such values is exact."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")
