"""Box plot statistics and outlier detection, with fences 1.5 * IQR beyond the quartiles."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tallyhouse.operators.ordering import running_totals
from tallyhouse.operators.quantiles import QUARTILES, Quartiles, collect_quartiles
from tallyhouse.operators.series import SERIES, VALUE, Series, collect_by_series
from tallyhouse.session import materialize

Number = Decimal | float


def box_stats(
    series: Series, tolerance: float = 0, quartiles: Quartiles | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and low and high outlier counts for each non-empty series.

    A whisker ends at the most extreme value inside its fence, but never inside the box. Values on
    a fence, or within ``tolerance`` of it, are not outliers.
    """
    quartiles = quartiles or collect_quartiles(series)
    scaled_quartiles = [
        {n: row[name].value for n, row in quartiles.items()} for name in QUARTILES
    ]
    q1, median, q3 = (
        series.as_double(series.constant(q, DoubleType())) for q in scaled_quartiles
    )
    iqr_bounds = {
        series_id: (row.q1.value, row.q3.value) for series_id, row in quartiles.items()
    }
    is_low, is_high = _beyond_fences(series, iqr_bounds, tolerance)
    stats_df = series.aggregate(
        row_count=F.count("*"),
        lowest=series.as_double(F.min(F.when(~is_low, F.col(VALUE)))),
        highest=series.as_double(F.max(F.when(~is_high, F.col(VALUE)))),
        outliers_low=F.count_if(is_low),
        outliers_high=F.count_if(is_high),
    )
    return series.labelled(
        stats_df.select(
            SERIES,
            "row_count",
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.least("lowest", q1).alias("whisker_low"),
            F.greatest("highest", q3).alias("whisker_high"),
            "outliers_low",
            "outliers_high",
        )
    )


def find_outliers(
    series: Series, tolerance: float = 0, quartiles: Quartiles | None = None
) -> DataFrame:
    """Return the rows that ``box_stats`` counts as outliers, with their ``side`` (low or high)."""
    quartiles = quartiles or collect_quartiles(series)
    iqr_bounds = {
        series_id: (row.q1.value, row.q3.value) for series_id, row in quartiles.items()
    }
    is_low, is_high = _beyond_fences(series, iqr_bounds, tolerance)
    side = F.when(is_low, "low").otherwise("high")
    outliers_df = series.rows.filter(is_low | is_high).withColumn("side", side)
    return series.labelled(
        outliers_df.withColumn(VALUE, series.as_original(F.col(VALUE)))
    )


def trim_outliers(series: Series) -> DataFrame:
    """Iteratively remove each series' outliers until none remain, then summarise the rest.

    Distinct values are ranked once. The retained values always form a contiguous rank range, so
    each pass only looks up two quartiles and two fences, without shuffling the ranked values.
    """
    counts_df = series.rows.groupBy(SERIES, VALUE).agg(F.count("*").alias("size"))
    ranked_df = running_totals(counts_df, [VALUE], {"end": F.col("size")}, by=[SERIES])
    ranked_df = materialize(ranked_df.withColumn("start", F.col("end") - F.col("size")))

    rank_ranges = _get_rank_ranges(ranked_df)
    passes = dict.fromkeys(rank_ranges, 0)
    unconverged = dict(rank_ranges)
    while unconverged:
        is_low, is_high = _beyond_fences(
            series, _compute_range_quartiles(series, ranked_df, unconverged)
        )
        inlier_ranges = _get_rank_ranges(
            ranked_df.filter(_in_rank_range(series, unconverged) & ~is_low & ~is_high)
        )
        unconverged = {
            n: ranks for n, ranks in inlier_ranges.items() if ranks != rank_ranges[n]
        }
        rank_ranges |= unconverged
        passes |= {series_id: passes[series_id] + 1 for series_id in unconverged}

    inlier_groups = ranked_df.filter(_in_rank_range(series, rank_ranges)).groupBy(
        SERIES
    )
    total = F.sum(series.as_double(F.col(VALUE)) * F.col("size"))
    summary_df = inlier_groups.agg(
        F.sum("size").alias("kept_count"),
        (F.max("end_total") - F.sum("size")).alias("removed_count"),
        series.as_original(F.min(VALUE)).alias("minimum"),
        series.as_original(F.max(VALUE)).alias("maximum"),
        (total / F.sum("size")).alias("mean"),
    )
    return series.labelled(
        summary_df.withColumn("passes", series.constant(passes, IntegerType()))
    )


def _beyond_fences(
    series: Series,
    iqr_bounds: Mapping[int, tuple[Number, Number]],
    tolerance: float = 0,
) -> tuple[Column, Column]:
    """Return predicates for values below their series' lower fence and above its upper fence."""
    lows, highs = {}, {}
    for series_id, (q1, q3) in iqr_bounds.items():
        margin = (q3 - q1) * 3 / 2
        if series.is_exact:
            margin += Decimal(str(tolerance)).scaleb(series.places[series_id])
            lows[series_id] = max(math.ceil(q1 - margin), -(2**63))
            highs[series_id] = min(math.floor(q3 + margin), 2**63 - 1)
        else:
            lows[series_id], highs[series_id] = (
                q1 - margin - tolerance,
                q3 + margin + tolerance,
            )
    return (
        F.col(VALUE) < series.constant(lows, series.value_type),
        F.col(VALUE) > series.constant(highs, series.value_type),
    )


def _get_rank_ranges(ranked_df: DataFrame) -> dict[int, range]:
    bounds_df = ranked_df.groupBy(SERIES).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return {
        n: range(row.start, row.end) for n, row in collect_by_series(bounds_df).items()
    }


def _in_rank_range(series: Series, rank_ranges: Mapping[int, range]) -> Column:
    first = series.constant(
        {n: ranks[0] for n, ranks in rank_ranges.items()}, LongType()
    )
    last = series.constant(
        {n: ranks[-1] for n, ranks in rank_ranges.items()}, LongType()
    )
    return F.col("start").between(first, last)


def _compute_range_quartiles(
    series: Series, ranked_df: DataFrame, rank_ranges: Mapping[int, range]
) -> dict[int, tuple[Number, Number]]:
    """Interpolate Q1 and Q3 for each rank range from at most four neighbouring values."""
    # Multiply rank positions by 4 so that they remain integers.
    positions = [
        {
            n: 4 * ranks.start + quartile * (len(ranks) - 1)
            for n, ranks in rank_ranges.items()
        }
        for quartile in (1, 3)
    ]
    predicates = [
        series.constant(position, LongType()).between(
            4 * F.col("start") - 3, 4 * F.col("end") - 1
        )
        for position in positions
    ]
    value = (
        F.col(VALUE).cast("decimal(19,0)" if series.is_exact else "double").alias(VALUE)
    )
    rows = (
        ranked_df.filter(reduce(or_, predicates))
        .select(SERIES, "start", "end", value)
        .collect()
    )

    def get_value_at(series_id: int, rank: int) -> Number:
        return next(
            r[VALUE] for r in rows if r[SERIES] == series_id and r.start <= rank < r.end
        )

    def interpolate(series_id: int, position: int) -> Number:
        lower = get_value_at(series_id, position // 4)
        upper = get_value_at(series_id, (position + 3) // 4)
        return lower + (upper - lower) * (position % 4) / 4

    return {
        n: (interpolate(n, positions[0][n]), interpolate(n, positions[1][n]))
        for n in rank_ranges
    }
