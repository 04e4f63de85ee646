import numpy as np
import pytest

from tallyhouse.operators.boxplot import box_stats, find_outliers, trim_outliers
from tallyhouse.operators.series import Series
from tests.helpers import assert_rows_equal, to_decimals, make_df


def make_grouped_series(spark, groups: dict, data_type: str) -> Series:
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(
        spark, f"name string, x {data_type}", [*rows, (None, None), ("other", None)]
    )
    return Series.of_groups(df, "x", "name", list(groups))


def test_whiskers_end_on_data_points_but_never_inside_the_box(spark):
    series = make_grouped_series(
        spark, {"tail": [1, 2, 3, 4, 100], "gap": [0, 0, 0, 100], "none": []}, "int"
    )
    assert_rows_equal(
        box_stats(series),
        [
            ("tail", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1),
            ("gap", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 0, 1),
        ],
    )


def test_decimal_on_iqr_fence_is_not_an_outlier(spark):
    groups = {
        "on": to_decimals(-0.2, 0.1, 0.2, 0.3, 0.6),
        "past": to_decimals(-0.21, 0.1, 0.2, 0.3, 0.61),
    }
    outliers_df = find_outliers(make_grouped_series(spark, groups, "decimal(18,2)"))
    assert_rows_equal(
        outliers_df, zip(["past", "past"], to_decimals(-0.21, 0.61), ["low", "high"])
    )


def test_tolerance_ignores_floating_point_error(spark):
    series = make_grouped_series(
        spark, {"near": [0.0, 1.0, 2.0, 3.0, 6 + 1e-12]}, "double"
    )
    assert find_outliers(series).count() == 1
    assert find_outliers(series, tolerance=1e-9).count() == 0


@pytest.mark.parametrize("data_type", ["long", "double"])
def test_trim_outliers_matches_iterative_reference(spark, many_partitions, data_type):
    rng = np.random.default_rng(2)
    groups = {
        "both_tails": (rng.standard_cauchy(3000) * 20).round(),
        "doubling": 2.0 ** np.arange(24),
        "mostly_equal": np.array([5.0] * 9 + [4, 6]),
        "single": np.array([3.0]),
    }
    expected = []
    for name, values in groups.items():
        inliers, passes = values, 0
        while True:
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            inlier_mask = (inliers >= q1 - 1.5 * (q3 - q1)) & (
                inliers <= q3 + 1.5 * (q3 - q1)
            )
            if inlier_mask.all():
                break
            inliers, passes = inliers[inlier_mask], passes + 1
        counts = len(inliers), len(values) - len(inliers)
        expected.append(
            (name, *counts, inliers.min(), inliers.max(), inliers.mean(), passes)
        )

    typed_groups = {
        name: values.astype(data_type).tolist() for name, values in groups.items()
    }
    assert_rows_equal(
        trim_outliers(
            make_grouped_series(spark, typed_groups | {"none": []}, data_type)
        ),
        expected,
    )
