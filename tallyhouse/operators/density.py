"""Gaussian kernel density estimation that avoids O(rows * grid points) cost.

Uses the fast Gauss transform of Greengard and Strain (1991). Values are binned into narrow cells,
and each cell is reduced to a few moments before the shuffle. With ``u`` a value's distance from its
cell's centre and ``d`` that of a grid point, both in bandwidths,

    exp(-(d - u)^2 / 2) = exp(-d^2 / 2) * sum over k of d^k / k! * u^k * exp(-u^2 / 2),

so the moments give the kernel sum over all values in the cell, to double precision.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tallyhouse.operators.series import SERIES, VALUE, Series

# Beyond 14 bandwidths the kernel is below 1e-42 of its peak. Within that cutoff |d * u| < 0.44,
# so 14 expansion terms keep the relative error below 1e-15.
_KERNEL_CUTOFF = 14
_CELLS_PER_BANDWIDTH = 16
_EXPANSION_TERMS = 14


def density_curves(
    series: Series, points: int = 200, spreads: Mapping[int, Row] | None = None
) -> DataFrame:
    """Estimate each series' ``density`` at evenly spaced points ``x`` from its minimum to maximum.

    The bandwidth follows Scott's rule: the sample standard deviation times ``size ** -0.2``. Series
    with fewer than two distinct values are omitted. The result includes ``size`` and ``span`` for
    scaling the curve to a histogram. ``spreads`` is computed from the series if not provided.
    """
    if points < 2:
        raise ValueError(f"A curve needs at least two points, not {points}")
    spreads = spreads or series.spreads
    valid_spreads = {
        n: row
        for n, row in spreads.items()
        if row.minimum < row.maximum and row.std > 0
    }

    def build_stat_col(get_stat, data_type=DoubleType()) -> Column:
        return series.constant(
            {n: get_stat(row) for n, row in valid_spreads.items()}, data_type
        )

    size = build_stat_col(lambda row: row.size, LongType())
    low = build_stat_col(lambda row: float(row.minimum))
    span = build_stat_col(lambda row: float(row.maximum - row.minimum))
    bandwidth = build_stat_col(lambda row: row.std * row.size**-0.2)

    distance = (F.col(VALUE).cast("double") - low) / bandwidth
    values_df = series.rows.filter(F.col(SERIES).isin(list(valid_spreads)))
    cells_df = _cell_moments(values_df.select(SERIES, distance.alias("distance")))
    contributions_df = _kernel_sums(
        cells_df, step=span / (points - 1) / bandwidth, points=points
    )
    grid_points = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_point")
    grid_df = series.numbers(valid_spreads).select(
        SERIES, grid_points, F.lit(0.0).alias("kernels")
    )
    grouped = contributions_df.unionByName(grid_df).groupBy(SERIES, "grid_point")
    kernel_area = series.as_double(bandwidth) * math.sqrt(2 * math.pi)
    return series.labelled(
        grouped.agg(F.sum("kernels").alias("kernels")).select(
            SERIES,
            "grid_point",
            series.as_double(low + span * (F.col("grid_point") / (points - 1))).alias(
                "x"
            ),
            (F.col("kernels") / (size * kernel_area)).alias("density"),
            size.alias("size"),
            series.as_double(span).alias("span"),
        )
    )


def _cell_moments(values_df: DataFrame) -> DataFrame:
    centre = F.rint(F.col("distance") * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH
    offset = F.col("offset")
    binned_df = (
        values_df.withColumn("centre", centre)
        .withColumn("offset", F.col("distance") - F.col("centre"))
        .withColumn("weight", F.exp(-offset * offset / 2))
    )
    moments, term = [], F.col("weight")
    for order in range(_EXPANSION_TERMS):
        moments.append(F.sum(term).alias(f"moment_{order}"))
        term = term * offset
    return binned_df.groupBy(SERIES, "centre").agg(*moments)


def _kernel_sums(cells_df: DataFrame, step: Column, points: int) -> DataFrame:
    """Compute each cell's contribution to the grid points within the kernel cutoff.

    ``step`` is the grid spacing in bandwidths.
    """
    first = F.greatest(
        F.ceil((F.col("centre") - _KERNEL_CUTOFF) / step), F.lit(0)
    ).cast("int")
    last = F.least(
        F.floor((F.col("centre") + _KERNEL_CUTOFF) / step), F.lit(points - 1)
    ).cast("int")
    distance = F.col("gap")
    expansion = F.col(f"moment_{_EXPANSION_TERMS - 1}")
    for order in reversed(range(_EXPANSION_TERMS - 1)):
        expansion = F.col(f"moment_{order}") + expansion * distance * (1 / (order + 1))
    return (
        cells_df.withColumn(
            "grid_point", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .withColumn("gap", F.col("grid_point") * step - F.col("centre"))
        .select(
            SERIES,
            "grid_point",
            (F.exp(-distance * distance / 2) * expansion).alias("kernels"),
        )
    )
