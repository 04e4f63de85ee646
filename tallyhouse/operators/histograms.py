"""Equal-width histograms: one scan for value ranges, one for counts with map-side aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

from tallyhouse.operators.quantiles import Quartiles, collect_quartiles
from tallyhouse.operators.series import SERIES, VALUE, Series, collect_by_series


class _BinLayout(NamedTuple):
    size: int
    low: int | float
    high: int | float
    bins: int

    @property
    def span(self) -> int | float:
        return self.high - self.low


def histogram(series: Series, bins: int) -> DataFrame:
    """Count values in equal-width bins from each series' minimum to maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes the maximum. The range of a
    constant series is padded by 0.5 on each side. ``density`` normalises ``row_count`` so that the
    total area is 1.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    layouts = {
        n: _BinLayout(r.size, r.minimum, r.maximum, bins)
        for n, r in series.spreads.items()
    }
    return _count_per_bin(series, layouts)


def auto_histogram(series: Series, quartiles: Quartiles | None = None) -> DataFrame:
    """Compute a ``histogram``, using ``choose_bin_count`` to set each series' number of bins."""
    layouts = {}
    for series_id, row in (quartiles or collect_quartiles(series)).items():
        low, high = row.minimum, row.maximum
        bins = choose_bin_count(
            row.size, Fraction(high - low), Fraction(row.q3.value - row.q1.value)
        )
        layouts[series_id] = _BinLayout(row.size, low, high, bins)
    return _count_per_bin(series, layouts)


def choose_bin_count(size: int, span: Fraction, interquartile_range: Fraction) -> int:
    """Return the Freedman-Diaconis bin count, capped at ``2 * sqrt(size)``.

    Sturges' rule sets the lower bound. Roots are resolved with exact arithmetic, since a rounding
    error could put the count off by one.
    """
    if span == 0:
        return 1
    sturges = (size - 1).bit_length() + 1
    max_bins = math.isqrt(4 * size - 1) + 1
    bins_cubed = (
        size * (span / (2 * interquartile_range)) ** 3
        if interquartile_range
        else max_bins**3
    )
    bins_cubed = min(bins_cubed, max_bins**3)
    rounded_bins = round(math.cbrt(bins_cubed))
    return max(
        sturges, rounded_bins if rounded_bins**3 >= bins_cubed else rounded_bins + 1
    )


def _count_per_bin(series: Series, layouts: Mapping[int, _BinLayout]) -> DataFrame:
    def build_layout_col(name: str, data_type: DataType) -> Column:
        return series.constant(
            {n: getattr(layout, name) for n, layout in layouts.items()}, data_type
        )

    low = build_layout_col("low", series.value_type)
    high = build_layout_col("high", series.value_type)
    size = build_layout_col("size", LongType())
    bins = build_layout_col("bins", IntegerType())
    bin_fn, edge_fn = (
        (_exact_bin, _exact_edge) if series.is_exact else (_float_bin, _float_edge)
    )
    is_constant = low == high

    bin_index = F.when(is_constant, F.floor(bins / 2)).otherwise(
        bin_fn(F.col(VALUE), low, high, bins)
    )
    binned_df = series.rows.select(
        SERIES, F.least(bin_index, bins - 1).cast("int"), F.lit(1)
    )
    all_bins = F.explode(F.sequence(F.lit(0), bins - 1))
    zero_filled_df = binned_df.union(
        series.numbers(layouts).select(SERIES, all_bins, F.lit(0))
    )
    grouped = zero_filled_df.toDF(SERIES, "bin", "rows").groupBy(SERIES, "bin")

    def get_edge(index: Column) -> Column:
        padded_edge = series.as_double(low) - 0.5 + index / bins
        return F.when(is_constant, padded_edge).otherwise(
            series.as_double(edge_fn(index, low, high, bins))
        )

    width = (
        F.when(is_constant, 1).otherwise(
            series.as_double(build_layout_col("span", DoubleType()))
        )
        / bins
    )
    return series.labelled(
        grouped.agg(F.sum("rows").alias("row_count")).select(
            SERIES,
            "bin",
            get_edge(F.col("bin")).alias("bin_low"),
            get_edge(F.col("bin") + 1).alias("bin_high"),
            "row_count",
            (F.col("row_count") / (size * width)).alias("density"),
        )
    )


def _exact_bin(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """Compute the bin index by integer division, using decimals if a long could overflow."""

    def divide_as(data_type: str) -> Column:
        start = low.cast(data_type)
        return F.call_function("div", (value - start) * bins, high - start)

    fits_in_long = (high.cast("double") - low) * bins < 2.0**62
    return F.when(fits_in_long, divide_as("long")).otherwise(divide_as("decimal(19,0)"))


def _exact_edge(index: Column, low: Column, high: Column, bins: Column) -> Column:
    weighted_sum = (
        low.cast("decimal(19,0)") * (bins - index) + high.cast("decimal(19,0)") * index
    )
    return weighted_sum.cast("double") / bins


def _float_bin(value: Column, low: Column, high: Column, bins: Column) -> Column:
    return F.floor((value - low) / ((high - low) / bins))


def _float_edge(index: Column, low: Column, high: Column, bins: Column) -> Column:
    return F.when(index == bins, high).otherwise(low + index * ((high - low) / bins))
