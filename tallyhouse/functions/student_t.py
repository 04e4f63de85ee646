"""Student's t distribution as column expressions, for any number of groups at once.

The formulas are 26.7.3 to 26.7.5 of Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, the asymptotic expansion is accurate to about twelve digits.
_TABULATED_DEGREES = 200


def critical_value(dof: Column, confidence: float) -> Column:
    """Return the two-sided critical t value for integer degrees of freedom; null if ``dof < 1``."""
    if not 0 < confidence < 1:
        raise ValueError(f"A confidence must lie between 0 and 1, not {confidence}")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    corrections = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    series = z + sum(
        term / F.pow(dof, power) for power, term in enumerate(corrections, 1)
    )
    lookup_table = F.lit(list(_compute_critical_values(confidence)))
    return F.when(dof > _TABULATED_DEGREES, series).otherwise(
        F.get(lookup_table, dof.cast("int") - 1)
    )


def two_sided_p(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for ``t``. Degrees of freedom may be fractional."""
    t_squared, half = t * t, F.lit(0.5)
    # Use the complement near 0, where dof / (dof + t^2) would lose precision.
    return F.when(
        t.isNotNull() & dof.isNotNull(),
        F.when(
            t_squared < 1,
            1 - _regularised_beta(t_squared / (dof + t_squared), half, dof / 2),
        ).otherwise(_regularised_beta(dof / (dof + t_squared), dof / 2, half)),
    )


def _regularised_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularised incomplete beta function using Spark's bundled Commons Math."""
    method = F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta")
    return F.reflect(*method, x, a, b).cast("double")


@cache
def _compute_critical_values(confidence: float) -> tuple[float, ...]:
    """Tabulate critical values from 1 degree of freedom by bisection on ``atan(t / sqrt(dof))``."""
    values = []
    for dof in range(1, _TABULATED_DEGREES + 1):
        low, high = 0.0, math.pi / 2
        while low < (angle := (low + high) / 2) < high:
            low, high = (
                (angle, high)
                if _central_probability(angle, dof) < confidence
                else (low, angle)
            )
        values.append(math.sqrt(dof) * math.tan(angle))
    return tuple(values)


def _central_probability(angle: float, dof: int) -> float:
    """Return ``P(-t < T < t)``, which is a finite sum for integer degrees of freedom."""
    is_odd, cosine = dof % 2, math.cos(angle)
    term = math.sin(angle) * cosine**is_odd
    total = 0.0
    for step in range(2 + is_odd, dof + 1, 2):
        total += term
        term *= cosine * cosine * (step - 1) / step
    return (angle + total) * 2 / math.pi if is_odd else total
