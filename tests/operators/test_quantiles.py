from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import quantiles as module
from tallyhouse.operators.quantiles import (
    column_quantiles,
    describe,
    label_quantile_bins,
    quantiles,
)
from tallyhouse.operators.series import Series, collect_by_series
from tests.helpers import assert_rows_equal, make_df

LEVELS = {"low": 0, "p15": 0.15, "near": 0.1501, "half": 0.5, "p85": 0.85, "high": 1}
SIZES = ["Small", "Medium", "Large"]


def make_single_column_df(spark, values, data_type="long"):
    return make_df(spark, f"x {data_type}", [(value,) for value in values])


def test_quantiles_interpolate_between_adjacent_values(spark):
    levels = {"a": 0.15, "b": 0.25, "c": 0.5}
    actual = column_quantiles(
        make_single_column_df(spark, [10, None, 1, 3, 2]), "x", levels
    )
    assert [quantile.value for quantile in actual.values()] == [
        Decimal("1.45"),
        1.75,
        2.5,
    ]
    assert (actual["c"].lower, actual["c"].upper) == (2, 3)


@pytest.mark.parametrize("runs_per_task", [1, 10**6])
def test_quantiles_are_exact_for_edge_case_distributions(
    spark, many_partitions, monkeypatch, runs_per_task
):
    monkeypatch.setattr(module, "MAX_RUNS_PER_TASK", runs_per_task)
    rng, size = np.random.default_rng(3), 60_000
    pandas_df = pd.DataFrame(
        {
            "long_tail": rng.lognormal(0, 4, size),
            "hot_value": np.where(rng.random(size) < 0.34, 0.0, rng.normal(size=size)),
            "sorted": np.arange(size, dtype=float),
            "two_values": np.arange(size) % 2 * 1.0,
            "constant": np.full(size, 7.0),
            "sparse": np.where(np.arange(size) < 11, rng.random(size), np.nan),
        }
    )
    series = Series.of_columns(spark.createDataFrame(pandas_df).repartition(7))
    actual = collect_by_series(quantiles(series, LEVELS))
    for series_id, name in enumerate(pandas_df):
        expected = pandas_df[name].quantile(list(LEVELS.values())).tolist()
        values = [actual[series_id][level].value for level in LEVELS]
        assert values == pytest.approx(expected, rel=1e-12)


def test_quantiles_match_numpy_across_series_lengths(spark):
    sizes = [*range(1, 42), 999, 1000, 1001, module.SKETCH_SIZE, module.SKETCH_SIZE + 1]
    rows = [(str(size), i * i) for size in sizes for i in range(size)]
    df = make_df(spark, "size string, x long", rows)
    actual = collect_by_series(
        quantiles(Series.of_groups(df, "x", "size", [*map(str, sizes)]), LEVELS)
    )
    for series_id, size in enumerate(sizes):
        expected = np.quantile(np.arange(size) ** 2, list(LEVELS.values()))
        values = [float(actual[series_id][level].value) for level in LEVELS]
        assert values == pytest.approx(expected, rel=1e-12)


def test_preserves_order_of_integers_beyond_double_precision(spark):
    values = [2**62 + offset for offset in (4, 0, 1, 3)]
    median = column_quantiles(
        make_single_column_df(spark, values), "x", {"median": 0.5}
    )["median"]
    assert median == (2**62 + 2, 2**62 + 1, 2**62 + 3)


def test_value_equal_to_quantile_is_neither_above_nor_below(spark):
    df = make_single_column_df(spark, range(21))
    cutoff = column_quantiles(df, "x", {"cutoff": 0.15})["cutoff"]
    assert df.where(cutoff.is_above(F.col("x"))).count() == 3
    assert df.where(cutoff.is_below(F.col("x"))).count() == 17


def test_rejects_levels_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(make_single_column_df(spark, [1]), "x", {"median": 50})


@pytest.mark.parametrize(
    "values", [[1, 2, 2, 2, 3, 4], [-5, 0, 9], list(range(101)), [1, 2]]
)
def test_quantile_bins_match_pandas_qcut(spark, values):
    df = make_single_column_df(spark, values)
    binned_df = df.select("x", label_quantile_bins(df, "x", SIZES))
    assert_rows_equal(binned_df, zip(values, pd.qcut(values, 3, labels=SIZES)))


@pytest.mark.parametrize(
    "values, sizes", [([-5, 0, 3, 9], (2, 1, 1)), (list(range(100)), (34, 33, 33))]
)
def test_value_on_bin_edge_falls_in_lower_bin(spark, values, sizes):
    # pandas cannot be the reference here: it computes the bin edge 33 as 32.99999999999999.
    df = make_single_column_df(spark, values)
    binned_df = df.select("x", label_quantile_bins(df, "x", SIZES))
    assert_rows_equal(binned_df, zip(values, np.repeat(SIZES, sizes)))


def test_quantile_bins_require_distinct_edges(spark):
    with pytest.raises(ValueError, match="no 3 distinct classes"):
        label_quantile_bins(
            make_single_column_df(spark, [1, 1, 1, 1, 3, 4]), "x", SIZES
        )


def test_describe_covers_numeric_columns_with_few_or_no_values(spark):
    rows = [("text", x, 5.0 if x == 1 else None, None) for x in (1, 2, 3, 4, 100)]
    df = make_df(spark, "label string, x int, single double, absent long", rows)
    expected = [
        ("x", 5, 22.0, 43.617657, 1.0, 2.0, 3.0, 4.0, 100.0),
        ("single", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("absent", 0, *[None] * 7),
    ]
    assert_rows_equal(describe(Series.of_columns(df)), expected, rel=1e-7)
