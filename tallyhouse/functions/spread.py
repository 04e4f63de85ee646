"""Aggregate expressions for the dispersion of a column.

Spark's variance of a constant column can be slightly above 0 after partial aggregates are merged.
Dividing by it would then produce spurious results from floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct non-null values; null if it has none."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column | str) -> Column:
    """Return a group's sample variance: exactly 0 if constant, null for fewer than two values."""
    return F.var_samp(value) * has_multiple_values(value).cast("int")
