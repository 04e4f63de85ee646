"""Format decimal numbers for reports, using half-even rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_label(number: Column, places: int = 2) -> Column:
    """Format a number with fixed decimal places, like ``1234.50``."""
    return F.bround(number, places).cast(f"decimal(38,{places})").cast("string")


def grouped_label(number: Column, places: int = 2) -> Column:
    """Format a number with thousands separators, like ``1,234.50``."""
    return F.format_number(F.bround(number, places), places)


def percent_label(percent: Column, places: int = 1) -> Column:
    """Format a percentage with a percent sign, like ``12.3%``."""
    return F.concat(fixed_label(percent, places), F.lit("%"))


def dollar_label(amount: Column) -> Column:
    """Format an abbreviated dollar amount, like ``$1.23M``, ``$-1.50K`` or ``$123``.

    The unit is chosen before rounding, so 999,999 is formatted as ``$1000.00K``.
    """
    magnitude = F.abs(amount).cast("decimal(28,8)")
    formatted = (
        F.when(
            magnitude >= 1_000_000,
            F.concat(fixed_label(magnitude * Decimal("0.000001")), F.lit("M")),
        )
        .when(
            magnitude >= 1_000,
            F.concat(fixed_label(magnitude * Decimal("0.001")), F.lit("K")),
        )
        .otherwise(fixed_label(magnitude, places=0))
    )
    return F.concat(F.when(amount < 0, "$-").otherwise("$"), formatted)
