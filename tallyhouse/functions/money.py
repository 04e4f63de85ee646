"""Exact arithmetic on monetary amounts, so results do not depend on row order.

Amounts are stored and displayed as decimals. Raw rows are summed as integer cents, which is several
times faster in Spark, and only the totals are converted to decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
UNITS = DecimalType(19, 0)


def as_money(amount: Column) -> Column:
    """Cast a number to ``MONEY``. Overflow raises an error."""
    return amount.cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to ``MONEY``. Overflow raises an error."""
    cents_col = F.col(cents) if isinstance(cents, str) else cents
    return as_money(cents_col.cast(UNITS) * Decimal("0.01"))


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning 0 if there are none."""
    return as_money(coalesce_zero(F.sum(amount)))


def cents_sum(cents: Column | str) -> Column:
    """Sum a group's integer cents as ``MONEY``, handling nulls like ``money_sum``."""
    return from_cents(coalesce_zero(F.sum(cents)))


def exact_mean(amount: Column | str) -> Column:
    """Return the mean of a group's scale-2 decimals as the nearest double.

    Uses a single division of two integers, so equal means always compare as equal.
    """
    return F.try_divide((F.sum(amount) * 100).cast("double"), F.count(amount) * 100)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimal places; return 0 if the divisor is 0.

    The numerator must be of type ``MONEY`` or ``UNITS``. With a wider type, such as that of a plain
    sum, Spark reduces the scale of the quotient before it is rounded.
    """
    return as_money(
        F.when(denominator == 0, 0).otherwise(F.round(numerator / denominator, 2))
    )


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like ``ratio``; 0 if ``whole`` is 0."""
    return as_money(
        F.when(whole == 0, 0).otherwise(F.round(as_money(part) / whole, 4) * 100)
    )


def share(part: Column, whole: Column) -> Column:
    """Return the percentage of a total, rounded half-even to two places; null if the total is 0."""
    return as_money(F.bround(F.try_divide(as_money(part), whole), 4) * 100)
