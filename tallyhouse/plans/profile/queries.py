"""Queries that profile the summary and sales lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import correlation, frequencies
from tallyhouse.operators.quantiles import describe
from tallyhouse.operators.series import Series
from tallyhouse.plans.profile import distributions, sketches
from tallyhouse.plans.summary.stored import load_profitable_summary, load_stored_summary
from tallyhouse.sources.raw import SALES, read_raw


def describe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric summary column."""
    return describe(Series.of_columns(load_stored_summary(spark, data_dir)))


def summary_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of each numeric summary column, for all and profitable rows."""
    return distributions.histograms(
        distributions.build_scoped_series(load_stored_summary(spark, data_dir))
    )


def summary_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve to overlay on each summary histogram."""
    return distributions.curves(
        distributions.build_scoped_series(load_stored_summary(spark, data_dir))
    )


def summary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric summary column."""
    return distributions.box_stats(load_stored_summary(spark, data_dir))


def summary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary values outside their column's box plot whiskers."""
    return distributions.outliers(load_stored_summary(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable rows per vendor name and per description."""
    return frequencies.value_counts(
        load_profitable_summary(spark, data_dir), distributions.CATEGORICAL_COLUMNS
    )


def top_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vendor names and ten descriptions most frequent among profitable rows."""
    return frequencies.most_frequent(
        load_profitable_summary(spark, data_dir), distributions.CATEGORICAL_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns over profitable rows."""
    return correlation.correlation_matrix(load_profitable_summary(spark, data_dir))


def strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs of measures with the highest absolute correlation."""
    return distributions.strongest_correlations(correlation_matrix(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each sales line measure."""
    return sketches.measure_percentiles(*read_raw(spark, data_dir, SALES))


def approx_distinct_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products each vendor sold, per month and overall."""
    return sketches.estimate_distinct_brands(*read_raw(spark, data_dir, SALES))


def approx_frequent_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products estimated to account for at least 0.1% of all sales lines."""
    return sketches.frequent_brands(*read_raw(spark, data_dir, SALES))
