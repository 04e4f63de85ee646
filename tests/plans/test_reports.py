"""Test report edge cases, and check reports that SQL cannot express against Python references."""

import math
from decimal import Decimal
from statistics import median, quantiles

import pytest
from tallyhouse.plans.definitions import build_sql_query
from tallyhouse.plans.reports import (
    brands,
    cohorts,
    cutoffs,
    order_sizes,
    queries,
    stock,
    vendors,
)
from tallyhouse.plans.summary.build import SUMMARY_SCHEMA
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    to_decimals,
    make_summary_df,
    t_tail,
)


def compute_expected_margins(key, table, input_dir):
    """Return the profit margins for each non-null group key, computed with DuckDB."""
    statement = (
        f"SELECT {key}, list(profitmargin) FROM ({build_sql_query(table)}) GROUP BY ALL"
    )
    return dict(
        connect_duckdb(input_dir).sql(statement).filter(f"{key} IS NOT NULL").fetchall()
    )


def compute_mean_and_squared_standard_error(values):
    mean = sum(values) / len(values)
    sum_of_squares = sum((value - mean) ** 2 for value in values)
    return float(mean), float(sum_of_squares / max(len(values) - 1, 1) / len(values))


@pytest.mark.parametrize(
    "query, key, table",
    [
        (queries.cohort_margin_intervals, "cohort", "sales_cohorts"),
        (queries.vendor_margin_intervals, "vendorname", "profitable_summary"),
    ],
)
def test_margin_intervals_use_95_percent_confidence(spark, any_dir, query, key, table):
    groups = compute_expected_margins(key, table, any_dir)
    actual = query(spark, any_dir).collect()
    assert sorted(row[key] for row in actual) == sorted(groups)
    for name, size, mean_margin, low, high in actual:
        mean, se_squared = compute_mean_and_squared_standard_error(groups[name])
        assert (size, mean_margin) == (len(groups[name]), pytest.approx(mean))
        if se_squared == 0:
            assert low == high == (None if size == 1 else mean_margin)
        else:
            assert mean - low == pytest.approx(high - mean)
            assert t_tail(
                (high - mean) / math.sqrt(se_squared), size - 1
            ) == pytest.approx(0.05)


def distances_from_median(values):
    median_value = median(values)
    return [abs(value - median_value) for value in values]


@pytest.mark.parametrize(
    "query, sample",
    [
        (queries.cohort_margin_test, list),
        (queries.cohort_spread_test, distances_from_median),
    ],
)
def test_cohort_tests_match_welch_formulas(spark, any_dir, query, sample):
    margins = compute_expected_margins("cohort", "sales_cohorts", any_dir)
    groups = {name: sample(values) for name, values in margins.items()}
    (top_mean, top_se_sq), (low_mean, low_se_sq) = (
        compute_mean_and_squared_standard_error(groups[name]) for name in ("top", "low")
    )
    sizes = len(groups["top"]), len(groups["low"])
    t = (top_mean - low_mean) / math.sqrt(top_se_sq + low_se_sq)
    dof = (top_se_sq + low_se_sq) ** 2 / (
        top_se_sq**2 / (sizes[0] - 1) + low_se_sq**2 / (sizes[1] - 1)
    )
    p = t_tail(t, dof)
    (actual,) = query(spark, any_dir).collect()
    assert actual[:-1] == pytest.approx(
        (*sizes, top_mean, low_mean, t, dof, p), rel=1e-7, abs=0
    )
    assert actual.significant == (p < 0.05)


def test_trimmed_margins_match_python_reference(spark, any_dir):
    expected = []
    for name, margins in compute_expected_margins(
        "cohort", "sales_cohorts", any_dir
    ).items():
        trimmed, iterations = margins, 0
        while True:
            q1, _, q3 = quantiles(trimmed, method="inclusive")
            scaled_iqr = (q3 - q1) * Decimal("1.5")
            inliers = [
                margin
                for margin in trimmed
                if q1 - scaled_iqr <= margin <= q3 + scaled_iqr
            ]
            if inliers == trimmed:
                break
            trimmed, iterations = inliers, iterations + 1
        counts = len(trimmed), len(margins) - len(trimmed)
        expected.append(
            (
                name,
                iterations,
                *counts,
                min(trimmed),
                max(trimmed),
                float(sum(trimmed) / len(trimmed)),
            )
        )
    assert_rows_equal(queries.trimmed_cohort_margins(spark, any_dir), expected)


def test_equal_thresholds_assign_rows_to_both_cohorts(spark):
    summary_df = make_summary_df(
        spark, *[{"totalsalesdollars": sales} for sales in (1, 5, 5, 5, 9)]
    )
    actual = cohorts.sales_cohorts(summary_df).select("cohort", "totalsalesdollars")
    assert_rows_equal(actual, [("low", 1), *[("low", 5), ("top", 5)] * 3, ("top", 9)])


def test_mean_margin_equal_to_cutoff_is_not_flagged_as_opportunity(spark):
    low_sales_rows = [
        {"description": "small", "profitmargin": margin} for margin in (0.1, 0.2, 0.3)
    ]
    high_sales_row = {
        "description": "large",
        "profitmargin": 0.2,
        "totalsalesdollars": 99,
    }
    for margin, expected in [(0.2, []), (0.19, ["small"])]:
        summary_df = make_summary_df(
            spark, *low_sales_rows, high_sales_row | {"profitmargin": margin}
        )
        actual = brands.rank_opportunities(
            brands.flag_opportunities(brands.brand_totals(summary_df))
        )
        assert [row.description for row in actual.collect()] == expected


def test_cutoff_labels_round_half_to_even(spark):
    summary_df = make_summary_df(
        spark,
        {"description": "a", "totalsalesdollars": 1000, "profitmargin": 64.88},
        {"description": "b", "totalsalesdollars": 1000.3, "profitmargin": 64.98},
    )
    labels = dict(
        cutoffs.report_cutoffs(summary_df).select("cutoff_name", "label").collect()
    )
    assert (labels["brand_low_sales"], labels["brand_high_margin"]) == (
        "1,000.04",
        "64.96",
    )


@pytest.mark.parametrize(
    "spends, shares, total",
    [
        ([1, 1, 1], [33.33, 33.33, 33.33, 0.01], 99.99),
        ([1, 3], [25, 75], 100),
        ([4, 1, 1], [66.67, 16.67, 16.67], 100.01),
        ([1, -1], [None, None], None),
    ],
)
def test_concentration_adds_remainder_row_only_when_shares_sum_below_100(
    spark, spends, shares, total
):
    rows = [
        {"vendorname": f"V{i}", "totalpurchasedollars": x} for i, x in enumerate(spends)
    ]
    actual = vendors.concentration(vendors.scorecard(make_summary_df(spark, *rows)))
    expected = [
        (rank, *to_decimals(share, total)) for rank, share in enumerate(shares, 1)
    ]
    assert_rows_equal(
        actual.select("place", "contribution_pct", "top_ten_pct"), expected
    )


def test_bulk_pricing_includes_empty_order_size_buckets(spark):
    rows = [
        {"totalpurchasequantity": n, "totalpurchasedollars": 12}
        for n in (0, 2, 2, 2, 3, 4)
    ]
    actual = order_sizes.bulk_pricing(
        order_sizes.classify_order_sizes(make_summary_df(spark, *rows))
    )
    assert_rows_equal(
        actual, [("Small", 1, 4, 6.0), ("Medium", 2, 0, None), ("Large", 3, 2, 3.5)]
    )


def test_oversold_rows_reduce_total_unsold_capital(spark):
    summary_df = make_summary_df(
        spark,
        {"totalpurchasequantity": 501},
        {"totalsalesquantity": 2001, "vendorname": None},
    )
    assert_rows_equal(stock.unsold_capital(summary_df), [(-1500, "$-1.50K")])
    assert_rows_equal(
        stock.unsold_capital_by_vendor(summary_df), [(1, "V", 500, "$500")]
    )
