"""Statistics for the summary charts, covering all sixteen numeric columns including the keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import fixed_label
from tallyhouse.operators import boxplot
from tallyhouse.operators.density import density_curves
from tallyhouse.operators.histograms import histogram
from tallyhouse.operators.ordering import top_n
from tallyhouse.operators.quantiles import Quartiles
from tallyhouse.operators.series import VALUE, Series
from tallyhouse.plans.summary.build import is_profitable
from tallyhouse.plans.summary.totals import PRODUCT_KEYS

DEFAULT_BINS = 30
CATEGORICAL_COLUMNS = ["vendorname", "description"]
MIN_CURVE_HEIGHT = 1e-9


def build_scoped_series(summary: DataFrame) -> Series:
    """Build a series per numeric column and ``scope`` (all rows and profitable rows)."""
    return Series.of_scopes(
        summary, {"all": F.lit(True), "profitable": is_profitable()}
    )


def scope_means(series: Series, scope: str) -> dict[str, float]:
    """Return the mean of each non-empty column in one scope of ``build_scoped_series``."""
    return {
        series.labels["column_name"][series_id]: stats.mean
        / 10 ** series.places[series_id]
        for series_id, stats in series.spreads.items()
        if series.labels["scope"][series_id] == scope
    }


def histograms(series: Series, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute an equal-width histogram for each series from ``build_scoped_series``."""
    return histogram(series, bins).drop("density")


def curves(series: Series, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute a density curve for each of the ``histograms``, with ``height`` in rows per bin."""
    height = F.col("density") * F.col("size") * F.col("span") / bins
    return density_curves(series).select(
        "scope",
        "column_name",
        "grid_point",
        "x",
        F.when(height < MIN_CURVE_HEIGHT, 0.0).otherwise(height).alias("height"),
    )


def box_stats(summary: DataFrame, quartiles: Quartiles | None = None) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric column."""
    return boxplot.box_stats(Series.of_columns(summary), quartiles=quartiles).drop(
        "row_count"
    )


def outliers(summary: DataFrame, quartiles: Quartiles | None = None) -> DataFrame:
    """Return values outside their column's whiskers, with vendor, brand and purchase price."""
    context_cols = [*PRODUCT_KEYS, "purchaseprice"]
    return boxplot.find_outliers(
        Series.of_columns(summary, keep=context_cols), quartiles=quartiles
    ).select(
        "column_name",
        *context_cols,
        F.col(VALUE).cast("decimal(21,2)").alias("outlier_value"),
        "side",
    )


def strongest_correlations(matrix: DataFrame, limit: int = 10) -> DataFrame:
    """Return the pairs of measures with the highest absolute correlation.

    The two key columns are excluded because they are not measures. Absolute correlations equal to
    nine decimal places are treated as ties.
    """
    a = F.col("column_a")
    b = F.col("column_b")
    r = F.col("r")
    pairs = matrix.filter(
        (a < b) & r.isNotNull() & ~a.isin(PRODUCT_KEYS) & ~b.isin(PRODUCT_KEYS)
    )
    top_pairs = top_n(pairs, limit, [F.round(F.abs(r), 9).desc(), a, b])
    return top_pairs.withColumn("r_label", fixed_label(r))
