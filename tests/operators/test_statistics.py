"""Tests for correlations, value counts, confidence intervals and Welch's t-test."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators.correlation import correlation_matrix
from tallyhouse.operators.frequencies import most_frequent, value_counts
from tallyhouse.operators.inference import mean_confidence_intervals, welch_test
from tests.helpers import assert_rows_equal, replicate_with_skew, make_df

TOP = [30, 32, 29, 31, 33]
LOW = [38, 45, 36, 50, 41, 42]


def make_samples_df(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return make_df(spark, "name string, x int", rows)


@pytest.mark.parametrize("with_gaps", [False, True])
def test_correlation_matrix_matches_pandas(spark, with_gaps):
    rng = np.random.default_rng(4)
    x = rng.normal(size=500)
    pdf = pd.DataFrame(
        {"x": x, "noisy": x + rng.normal(size=500), "far": 1e9 - 3 * x, "constant": 0.1}
    )
    if with_gaps:
        pdf = pdf.assign(gappy=np.where(x > 0.3, x**2, np.nan), absent=np.nan)
    expected = [
        (a, b, None if np.isnan(r) else r) for (a, b), r in pdf.corr().unstack().items()
    ]
    actual = correlation_matrix(spark.createDataFrame(pdf).repartition(5)).collect()
    assert_rows_equal(actual, expected, rel=1e-6)
    correlations = {(a, b): r for a, b, r in actual}
    assert all(
        r == correlations[b, a] and abs(r or 0) <= 1
        for (a, b), r in correlations.items()
    )
    assert correlations["noisy", "noisy"] == 1


@pytest.mark.parametrize("rows", [[], [(1, 2)]])
def test_correlations_are_null_with_fewer_than_two_rows(spark, rows):
    actual = correlation_matrix(make_df(spark, "a int, b int", rows))
    assert_rows_equal(actual, [(a, b, None) for a in "ab" for b in "ab"])


def test_frequencies_include_empty_strings_and_exclude_nulls(spark):
    df = make_df(
        spark, "a string, b string", [("x", ""), ("X", ""), ("x", None), ("w", "y")]
    )
    counts = [("a", "x", 2), ("a", "X", 1), ("a", "w", 1), ("b", "", 2), ("b", "y", 1)]
    assert_rows_equal(value_counts(df, ["a", "b"]), counts)
    assert_rows_equal(most_frequent(df, ["a"], 2), [("a", 1, "x", 2), ("a", 2, "X", 1)])


def test_mean_confidence_intervals(spark):
    df = make_samples_df(
        spark, top=[*TOP, None], low=LOW, single=[4], flat=[2, 2], none=[None]
    )
    expected = [
        ("top", 5, 31.0, 29.036757, 32.963243),
        ("low", 6, 42.0, 36.731875, 47.268125),
        ("single", 1, 4.0, None, None),
        ("flat", 2, 2.0, 2.0, 2.0),
    ]
    assert_rows_equal(mean_confidence_intervals(df, "x", "name"), expected, rel=1e-7)


def test_swapping_groups_negates_t_statistic_and_preserves_p_value(spark):
    df = make_samples_df(spark, top=TOP, low=[*LOW, None], other=[1000])
    actual = welch_test(df, "x", "name", "top", "low").first()
    swapped = welch_test(df, "x", "name", "low", "top", alpha=0.001).first()
    assert actual[:7] == pytest.approx(
        (5, 6, 31, 42, -5.073922, 6.152346, 0.002117), abs=1e-6
    )
    assert (swapped.t_statistic, swapped.p_value) == pytest.approx(
        (5.073922, actual.p_value)
    )
    assert (actual.significant, swapped.significant) == (True, False)


@pytest.mark.parametrize(
    "top, low", [([], []), ([1, 2], []), ([1], [2, 3]), ([1, 1], [2, 2])]
)
def test_welch_test_returns_nulls_for_too_few_values_or_zero_variance(spark, top, low):
    (actual,) = welch_test(
        make_samples_df(spark, top=top, low=low), "x", "name", "top", "low"
    ).collect()
    assert actual[:2] == (len(top), len(low))
    assert actual[4:] == (None,) * 4


def test_rounding_error_in_merged_variances_is_treated_as_zero(spark):
    constant_groups = [
        ("top", 0.89),
        ("low", 0.23),
        *((str(n), n / 100) for n in range(1, 50)),
    ]
    df = replicate_with_skew(make_df(spark, "name string, x double", constant_groups))
    assert welch_test(df, "x", "name", "top", "low").first()[4:] == (None,) * 4
    assert all(
        row.ci_low == row.ci_high
        for row in mean_confidence_intervals(df, "x", "name").collect()
    )


def test_tiny_p_value_underflows_to_zero(spark):
    df = make_samples_df(spark, top=[0, 1] * 500, low=[1000, 1001] * 500)
    assert welch_test(df, "x", "name", "top", "low").first()[-2:] == (0.0, True)
