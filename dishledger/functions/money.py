"""Exact decimal arithmetic for money. A float literal would promote an expression to double."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(19,5)"
FEED_AMOUNT_TYPE = "decimal(14,5)"
PAYABLE_TYPE = "decimal(14,2)"
WIDE_PAYABLE_TYPE = "decimal(28,2)"
TOTAL_TYPE = "decimal(38,5)"

# Exclusive upper bound of ``PAYABLE_TYPE``.
PAYABLE_LIMIT = 10**12

# The platform's commission on each order.
PLATFORM_FEE_RATE = Decimal("0.25")

# Spark reduces the scale of a product whose precision would exceed 38. Nested sums already
# have that precision, so they are downcast before multiplication.
_MULTIPLICAND_TYPE = "decimal(30,5)"


def apply_rate(amount: Column, rate: Decimal) -> Column:
    """Multiply ``amount`` by ``rate`` without rounding."""
    return amount.cast(_MULTIPLICAND_TYPE) * F.lit(rate)


def percent_of(amount: Column, percent: Column) -> Column:
    """Return ``percent`` of ``amount``, rounded once to five decimal places, half away from zero.

    A single multiplication would exceed precision 38 and round twice, so the integer and
    fractional parts of the rate are multiplied separately.
    """
    amount = amount.cast("decimal(25,5)")
    rate = percent * F.lit(Decimal("0.01"))
    integer_part = (rate - rate % 1).cast("decimal(12,0)")
    fractional_part = (rate % 1).cast("decimal(7,7)")
    return (amount * integer_part + (amount * fractional_part).cast(TOTAL_TYPE)).cast(
        TOTAL_TYPE
    )


def platform_fee(amount: Column) -> Column:
    return apply_rate(amount, PLATFORM_FEE_RATE)


def round_payable(amount: Column) -> Column:
    """Round half away from zero to two decimal places, using a wide type to avoid overflow."""
    return amount.cast(WIDE_PAYABLE_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
