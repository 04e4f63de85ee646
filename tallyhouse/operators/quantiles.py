"""Exact, linearly interpolated quantiles in two scans, without shuffling the raw values.

Spark's ``percentile`` collects all distinct values of a column in one task. Here the first scan
uses a sketch to find a narrow bracket around each target rank. The second counts each distinct
value inside the brackets and keeps a single count for each gap between them, which is enough to
determine the exact value at the target rank.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from tallyhouse.operators.ordering import running_totals
from tallyhouse.operators.series import SERIES, VALUE, Series, collect_by_series
from tallyhouse.operators.sums import task_group

Levels = Mapping[str, float | Fraction]
Quartiles = Mapping[int, Row]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A KLL sketch of this size has a rank error of about 0.01%, and brackets extend ten times that on
# each side. A rank outside its bracket fails the job rather than producing a wrong value.
SKETCH_SIZE = 8_192
BRACKET_MARGIN = 0.001
# If the brackets can contain more values than this in total, ranking is distributed across tasks.
MAX_RUNS_PER_TASK = 1_000_000


class Quantile(NamedTuple):
    """The ``value`` at zero-based position ``level * (size - 1)``; all fields are None if no data.

    ``lower`` and ``upper`` are the data values at the floor and ceiling of that position. No data
    value lies between them, so they allow comparisons with the quantile without rounding error.
    """

    value: Decimal | float | None = None
    lower: Decimal | float | None = None
    upper: Decimal | float | None = None

    def is_below(self, data: Column) -> Column:
        """Check whether the quantile is strictly less than a value from its source data."""
        return data > F.lit(self.lower)

    def is_above(self, data: Column) -> Column:
        """Check whether the quantile is strictly greater than a value from its source data."""
        return data < F.lit(self.upper)


def quantiles(series: Series, levels: Levels) -> DataFrame:
    """Return each non-empty series' ``size`` and one ``Quantile`` struct per level.

    Quantiles are in the series' internal scaled units.
    """
    return _quantiles_with_sketches(series, levels)[0]


def collect_quartiles(series: Series) -> Quartiles:
    """Collect each series' quartiles and ``spreads`` to the driver for reuse across operators."""
    quartiles_df, sketches = _quantiles_with_sketches(series, QUARTILES)
    return {
        n: Row(**sketches[n].asDict() | row.asDict())
        for n, row in collect_by_series(quartiles_df).items()
    }


def column_quantiles(
    table: DataFrame, column: str, levels: Levels
) -> dict[str, Quantile]:
    """Return the named quantiles of one column, as thresholds that a later scan can push down."""
    return table_quantiles(table, [column], levels)[column]


def table_quantiles(
    table: DataFrame, columns: Sequence[str], levels: Levels
) -> dict[str, dict[str, Quantile]]:
    """Compute ``column_quantiles`` for multiple columns in the same two scans."""
    series = Series.of_columns(table, columns)
    thresholds = {column: dict.fromkeys(levels, Quantile()) for column in columns}
    for series_id, row in collect_by_series(quantiles(series, levels)).items():
        scale_factor = (
            Decimal(10) ** -series.places[series_id] if series.is_exact else 1
        )
        for name in levels:
            thresholds[columns[series_id]][name] = Quantile(
                *(v * scale_factor for v in row[name])
            )
    return thresholds


def quantile_bin_levels(num_bins: int) -> Levels:
    """Return the quantile levels bounding ``num_bins`` equal-frequency bins, including 0 and 1."""
    return {f"edge_{i}": Fraction(i, num_bins) for i in range(num_bins + 1)}


def label_quantile_bins(
    table: DataFrame,
    column: str,
    labels: Sequence[str],
    precomputed: Mapping[str, Quantile] | None = None,
) -> Column:
    """Label each value in a column with its quantile bin.

    Each bin includes its upper edge. Equal values always share a bin, so bins can differ in size or
    be empty. Duplicate edges would make the labels meaningless and raise ``ValueError``.
    The table is not scanned if ``precomputed`` provides the quantiles at ``quantile_bin_levels``.
    """
    levels = quantile_bin_levels(len(labels))
    precomputed = precomputed or column_quantiles(table, column, levels)
    edges = [precomputed[name] for name in levels]
    if edges[0].value is not None and len({edge.value for edge in edges}) < len(edges):
        edges_str = ", ".join(f"{float(edge.value):g}" for edge in edges)
        raise ValueError(
            f"{column} has no {len(labels)} distinct classes; the edges are {edges_str}"
        )
    value = F.col(column)
    return F.coalesce(
        *[
            F.when(~edge.is_below(value), label)
            for edge, label in zip(edges[1:], labels)
        ]
    )


def describe(series: Series, quartiles: Quartiles | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, quartiles and max of each series."""
    quartiles = quartiles or collect_quartiles(series)

    def build_stat_col(name: str) -> Column:
        scaled = {
            n: r[name].value if name in QUARTILES else r[name]
            for n, r in quartiles.items()
        }
        non_null = {
            series_id: value for series_id, value in scaled.items() if value is not None
        }
        return series.as_double(series.constant(non_null, DoubleType())).alias(name)

    sizes = series.constant({n: row.size for n, row in quartiles.items()}, LongType())
    stat_cols = map(build_stat_col, ["mean", "std", "minimum", *QUARTILES, "maximum"])
    summary_df = series.numbers().select(
        SERIES, F.zeroifnull(sizes).alias("row_count"), *stat_cols
    )
    return series.labelled(summary_df)


def _quantiles_with_sketches(
    series: Series, levels: Levels
) -> tuple[DataFrame, dict[int, Row]]:
    fractions = {name: Fraction(str(level)) for name, level in levels.items()}
    if not all(0 <= level <= 1 for level in fractions.values()):
        raise ValueError(f"Quantile levels must lie between 0 and 1: {dict(levels)}")
    sketches = _collect_sketches(series, list(fractions.values()))
    sizes = {series_id: sketch.size for series_id, sketch in sketches.items()}
    max_runs = sum(sizes.values()) * len(levels) * 3 * BRACKET_MARGIN
    runs_df = _rank_runs(_count_runs(series, sketches, len(levels)), max_runs)
    quantiles_df = runs_df.groupBy(SERIES).agg(
        F.sum("size").alias("size"),
        *[
            _quantile(series, sizes, level).alias(name)
            for name, level in fractions.items()
        ],
    )
    return quantiles_df, sketches


def _collect_sketches(series: Series, levels: list[Fraction]) -> dict[int, Row]:
    """Collect each series' size, moments, min, max and the bracket bounds for every level."""
    ranks = [level + sign * BRACKET_MARGIN for level in levels for sign in (-1, 1)]
    double_value = F.col(VALUE).cast("double")
    partials_df = series.rows.groupBy(SERIES, task_group()).agg(
        F.kll_sketch_agg_double(double_value, SKETCH_SIZE).alias("sketch"),
        F.count("*").alias("size"),
        F.avg(double_value).alias("mean"),
        F.var_pop(double_value).alias("variance"),
        F.min(VALUE).alias("minimum"),
        F.max(VALUE).alias("maximum"),
    )
    merged_sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    bounds = [
        (
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(rank))
            if 0 < rank < 1
            else F.lit(math.inf if rank > 0 else -math.inf)
        )
        for rank in ranks
    ]
    stats_df = partials_df.groupBy(SERIES).agg(
        F.array(*bounds).alias("ends"),
        F.collect_list(F.struct("size", "mean", "variance")).alias("parts"),
        (F.sum(F.col("size") * F.col("mean")) / F.sum("size")).alias("mean"),
        F.sum("size").alias("size"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )
    sum_squares = F.aggregate(
        "parts",
        F.lit(0.0),
        lambda acc, part: acc
        + part.size * (part.variance + (part.mean - F.col("mean")) ** 2),
    )
    variation = F.when(F.col("minimum") < F.col("maximum"), sum_squares).otherwise(0)
    std = F.sqrt(F.try_divide(variation, F.col("size") - 1))
    return collect_by_series(stats_df.withColumn("std", std).drop("parts"))


def _count_runs(
    series: Series, sketches: Mapping[int, Row], num_brackets: int
) -> DataFrame:
    """Group each series into runs: one per distinct value in a bracket, one per gap outside."""
    bounds = [
        series.constant(
            {n: row.ends[index] for n, row in sketches.items()}, DoubleType()
        )
        for index in range(2 * num_brackets)
    ]
    double_value = F.col(VALUE).cast("double")
    brackets_entered = sum((double_value >= low).cast("int") for low in bounds[::2])
    brackets_passed = sum((double_value > high).cast("int") for high in bounds[1::2])
    value_key = F.when(F.col("entered") > F.col("passed"), F.col(VALUE)).otherwise(0)
    return (
        series.rows.withColumns(
            {"entered": brackets_entered, "passed": brackets_passed}
        )
        .groupBy(SERIES, "entered", "passed", value_key.alias("single"))
        .agg(
            F.count("*").alias("size"),
            F.min(VALUE).alias("first"),
            F.max(VALUE).alias("last"),
        )
    )


def _rank_runs(runs_df: DataFrame, max_runs: float) -> DataFrame:
    """Add ``end``, the cumulative count of values up to and including each run."""
    if max_runs > MAX_RUNS_PER_TASK:
        return running_totals(runs_df, ["first"], {"end": F.col("size")}, by=[SERIES])
    window = Window.partitionBy(SERIES).orderBy("first")
    return runs_df.coalesce(1).withColumn("end", F.sum("size").over(window))


def _quantile(series: Series, sizes: Mapping[int, int], level: Fraction) -> Column:
    positions = {series_id: level * (size - 1) for series_id, size in sizes.items()}
    lower, upper = (
        _value_at_rank(
            series.constant({n: round_fn(p) for n, p in positions.items()}, LongType())
        )
        for round_fn in (math.floor, math.ceil)
    )
    weights = {
        series_id: float(position % 1) for series_id, position in positions.items()
    }
    if series.is_exact:
        weight = series.constant(weights, DecimalType(11, 10))
        value = lower * (1 - weight) + upper * weight
    else:
        value = lower + (upper - lower) * series.constant(weights, DoubleType())
    return F.struct(value.alias("value"), lower.alias("lower"), upper.alias("upper"))


def _value_at_rank(rank: Column) -> Column:
    """Return an aggregate over ranked runs that selects the value at a zero-based rank."""
    start = F.col("end") - F.col("size")
    end = F.col("end") - 1
    value = (
        F.when((rank == start) | (F.col("first") == F.col("last")), F.col("first"))
        .when(rank == end, F.col("last"))
        .otherwise(
            F.raise_error("A quantile lies outside its bracket; did the values change?")
        )
    )
    return F.max(F.when(rank.between(start, end), value))
