"""Tests for histograms against NumPy and kernel density estimates against direct summation."""

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.operators.density import density_curves
from tallyhouse.operators.histograms import auto_histogram, choose_bin_count, histogram
from tallyhouse.operators.series import Series
from tests.helpers import make_df

RNG = np.random.default_rng(8)
SAMPLES = {
    "bell": RNG.normal(30, 5, 3000),
    "long_tail": RNG.lognormal(0, 3, 3000),
    "far_outlier": np.append(RNG.random(2000), 1e6),
    "mostly_zero": np.where(RNG.random(500) < 0.9, 0, RNG.random(500)),
    "two_values": np.array([1.0, 4.0]),
}


def make_series(spark, values, data_type="double") -> Series:
    return Series.of_columns(
        make_df(spark, f"x {data_type}", [(value,) for value in values])
    )


def to_sorted_pandas(df, sort_key):
    return df.toPandas().sort_values(sort_key)


@pytest.mark.parametrize("values", [*SAMPLES.values(), np.array([7.0] * 3)])
@pytest.mark.parametrize("bins", [30, "auto"])
def test_histograms_match_numpy(spark, values, bins):
    series = make_series(spark, [*values, None, float("nan")])
    actual = to_sorted_pandas(
        auto_histogram(series) if bins == "auto" else histogram(series, bins), "bin"
    )
    counts, edges = np.histogram(values, bins)
    assert actual.row_count.tolist() == counts.tolist()
    assert [*actual.bin_low, actual.bin_high.iloc[-1]] == pytest.approx(edges)
    assert actual.density.tolist() == pytest.approx(
        np.histogram(values, bins, density=True)[0]
    )


def test_decimal_on_bin_edge_falls_in_upper_bin(spark):
    values = [Decimal("0.10") + Decimal("0.07") * step for step in range(31)]
    actual = to_sorted_pandas(
        histogram(make_series(spark, values, "decimal(18,2)"), 30), "bin"
    )
    assert actual.row_count.tolist() == [1] * 29 + [2]


def test_full_int64_range_does_not_overflow(spark):
    actual = to_sorted_pandas(
        histogram(make_series(spark, [-(2**63), -1, 0, 2**63 - 1], "long"), 2), "bin"
    )
    assert actual.row_count.tolist() == [2, 2]


def test_bin_count_does_not_round_up_at_exact_roots():
    assert choose_bin_count(1000, Fraction(6), Fraction(1)) == 30
    assert choose_bin_count(1001, Fraction(6), Fraction(1)) == 31
    assert choose_bin_count(1024, Fraction(1), Fraction(1)) == 11
    assert choose_bin_count(100, Fraction(1), Fraction(0)) == 20


@pytest.mark.parametrize("name", SAMPLES)
def test_density_matches_brute_force_gaussian_kde(spark, name):
    values = SAMPLES[name]
    actual = to_sorted_pandas(
        density_curves(make_series(spark, [*values, None])), "grid_point"
    )
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert actual.x.tolist() == pytest.approx(grid)
    assert actual.density.tolist() == pytest.approx(expected, rel=1e-10, abs=1e-40)


@pytest.mark.parametrize("values", [[], [None], [3.0], [3.0, 3.0]])
def test_density_is_empty_with_fewer_than_two_distinct_values(spark, values):
    assert density_curves(make_series(spark, values)).collect() == []


def test_histogram_is_empty_for_empty_or_all_null_input(spark):
    assert histogram(make_series(spark, [None]), 30).collect() == []
    assert auto_histogram(make_series(spark, [])).collect() == []
