"""Confidence intervals and two-sample t-tests, computed from counts, means and variances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.spread import sample_variance
from tallyhouse.functions.student_t import critical_value, two_sided_p

# Smaller p-values are reported as 0 because doubles lose precision near underflow.
MIN_P_VALUE = 1e-300


def mean_confidence_intervals(
    df: DataFrame, column: str, by: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a column's ``mean`` and two-sided Student's t confidence interval per group.

    Nulls are ignored. Groups with a single value have no interval.
    """
    value = F.col(column)
    grouped = df.filter(value.isNotNull()).groupBy(by)
    moments_df = grouped.agg(
        F.count("*").alias("row_count"),
        _mean(value).alias("mean"),
        sample_variance(value).alias("variance"),
    )
    size, mean = F.col("row_count"), F.col("mean")
    margin = critical_value(size - 1, confidence) * F.sqrt(F.col("variance") / size)
    return moments_df.select(
        by,
        size,
        mean,
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def welch_test(
    df: DataFrame, column: str, by: str, group_a: str, group_b: str, alpha: float = 0.05
) -> DataFrame:
    """Run Welch's two-sided t-test for equal means of two groups, returning exactly one row.

    The result includes ``<group>_count`` and ``<group>_mean`` for both groups. The test columns are
    null if either group has fewer than two values or both have zero variance.
    """
    samples = {
        group: F.when(F.col(by) == group, F.col(column)) for group in (group_a, group_b)
    }
    agg_fns = {"count": F.count, "mean": _mean, "variance": sample_variance}
    moments_df = df.agg(
        *[
            agg_fn(sample).alias(f"{group}_{name}")
            for name, agg_fn in agg_fns.items()
            for group, sample in samples.items()
        ]
    )
    size_a, size_b, mean_a, mean_b, variance_a, variance_b = map(
        F.col, moments_df.columns
    )
    se_squared_a = variance_a / size_a
    se_squared_b = variance_b / size_b
    se_squared = se_squared_a + se_squared_b
    is_testable = (size_a > 1) & (size_b > 1) & (variance_a + variance_b > 0)
    dof = se_squared**2 / (
        se_squared_a**2 / (size_a - 1) + se_squared_b**2 / (size_b - 1)
    )
    p = F.col("p_value")
    return (
        moments_df.select(
            size_a,
            size_b,
            mean_a,
            mean_b,
            F.when(is_testable, (mean_a - mean_b) / F.sqrt(se_squared)).alias(
                "t_statistic"
            ),
            F.when(is_testable, dof).alias("degrees_of_freedom"),
        )
        .withColumn(
            "p_value", two_sided_p(F.col("t_statistic"), F.col("degrees_of_freedom"))
        )
        .withColumn("p_value", F.when(p < MIN_P_VALUE, 0.0).otherwise(p))
        .withColumn("significant", p < alpha)
    )


def _mean(value: Column) -> Column:
    """Return a mean aggregate that, unlike ``avg``, does not round decimals to six places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))
