"""Compare profit margins between the top and low sales cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyhouse.functions.money import as_money
from tallyhouse.operators.boxplot import trim_outliers
from tallyhouse.operators.density import density_curves
from tallyhouse.operators.histograms import auto_histogram
from tallyhouse.operators.inference import mean_confidence_intervals, welch_test
from tallyhouse.operators.quantiles import (
    Quantile,
    Quartiles,
    column_quantiles,
    quantiles,
    collect_quartiles,
)
from tallyhouse.operators.series import VALUE, Series, collect_by_series

# Revenue quantiles for the low cohort's upper bound and the top cohort's lower bound.
LOW_LEVEL, TOP_LEVEL = 0.25, 0.75
MIN_DENSITY = 1e-15

TOP, LOW = "top", "low"


def cohort_cutoffs(
    summary: DataFrame, low_level: float = LOW_LEVEL, top_level: float = TOP_LEVEL
) -> dict[str, Quantile]:
    """Compute the revenue cutoff for each cohort."""
    return column_quantiles(
        summary, "totalsalesdollars", {LOW: low_level, TOP: top_level}
    )


def sales_cohorts(
    summary: DataFrame, cutoffs: dict[str, Quantile] | None = None
) -> DataFrame:
    """Return the rows in each ``cohort``. Cutoffs are inclusive, so a row can be in both."""
    sales = F.col("totalsalesdollars")
    cutoffs = cutoffs or cohort_cutoffs(summary)
    memberships = F.array(
        F.when(~cutoffs[TOP].is_above(sales), TOP),
        F.when(~cutoffs[LOW].is_below(sales), LOW),
    )
    return summary.select(
        F.explode(memberships).alias("cohort"),
        "vendornumber",
        "brand",
        sales,
        "profitmargin",
    ).dropna(subset=["cohort"])


def margin_quartiles(cohorts: DataFrame) -> Quartiles:
    """Collect each cohort's margin quartiles and spread for reuse across charts."""
    return collect_quartiles(_margin_series(cohorts))


def margin_histogram(
    cohorts: DataFrame, quartiles: Quartiles | None = None
) -> DataFrame:
    """Compute a unit-area histogram of each cohort's margins with automatic binning."""
    return auto_histogram(_margin_series(cohorts), quartiles)


def margin_density(cohorts: DataFrame, quartiles: Quartiles | None = None) -> DataFrame:
    """Estimate the density curve of each cohort's margins."""
    density = F.when(F.col("density") < MIN_DENSITY, 0.0).otherwise(F.col("density"))
    curves = density_curves(_margin_series(cohorts), spreads=quartiles)
    return curves.select("cohort", "grid_point", "x", density.alias("density"))


def margin_confidence_intervals(
    df: DataFrame, by: str = "cohort", confidence: float = 0.95
) -> DataFrame:
    """Compute the mean margin and its confidence interval for each value of the ``by`` column."""
    intervals = mean_confidence_intervals(
        df.dropna(subset=[by]), "profitmargin", by, confidence
    )
    return intervals.withColumnRenamed("mean", "mean_margin")


def margin_welch_test(cohorts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compare the mean margins of the top and low cohorts using Welch's t-test."""
    return welch_test(cohorts, "profitmargin", "cohort", TOP, LOW, alpha)


def spread_test(cohorts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Test whether the spread of margins differs between the cohorts.

    Spread is the mean absolute deviation from the cohort median. A t-test on these deviations
    (Brown and Forsythe, 1974) is robust to the long tails of the margin distribution.
    """
    margins = _margin_series(cohorts)
    medians = collect_by_series(quantiles(margins, {"median": 0.5}))
    median = margins.constant(
        {i: row.median.value for i, row in medians.items()}, DoubleType()
    )
    abs_deviation = margins.as_double(F.abs(F.col(VALUE) - median))
    deviations = margins.labelled(margins.rows.withColumn("distance", abs_deviation))
    result = welch_test(deviations, "distance", "cohort", TOP, LOW, alpha)
    return result.withColumnsRenamed(
        {f"{name}_mean": f"{name}_spread" for name in (TOP, LOW)}
    )


def trimmed_margins(cohorts: DataFrame) -> DataFrame:
    """Compute cohort margin stats after iterative trimming, to check if outliers cause the gap."""
    return trim_outliers(_margin_series(cohorts)).select(
        "cohort",
        F.col("passes").alias("rounds"),
        "kept_count",
        "removed_count",
        as_money(F.col("minimum")).alias("min_margin"),
        as_money(F.col("maximum")).alias("max_margin"),
        F.col("mean").alias("mean_margin"),
    )


def _margin_series(cohorts: DataFrame) -> Series:
    return Series.of_groups(cohorts, "profitmargin", "cohort", [TOP, LOW])
