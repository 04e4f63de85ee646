"""Model tests covering holdout accuracy, brute-force comparisons and data leakage."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.definitions import build_sql_query
from tallyhouse.plans.models import (
    demand,
    discounts,
    order_quantity,
    queries,
    segments,
    slow_movers,
)
from tallyhouse.plans.reports.brands import brand_totals
from tallyhouse.plans.summary.stored import load_stored_summary
from tallyhouse.sources.raw import INVOICES, PURCHASES, SALES, read_raw
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    make_raw_df,
    replicate_with_skew,
    make_summary_df,
)

JANUARY = date(2024, 1, 1)
OCTOBER = date(2024, 10, 1)


def run_reference_sql(input_dir, query_name):
    return connect_duckdb(input_dir).sql(build_sql_query(query_name))


def make_purchase_row(vendor, brand, quantity, dollars, cost=10):
    return str(vendor), None, str(brand), None, str(cost), str(quantity), str(dollars)


def make_sale_row(brand, units, day):
    return "1", str(brand), str(units), None, None, None, None, str(day)


def test_discount_elasticity_controls_for_product_price(spark):
    flat_price_rows = [
        make_purchase_row(1, 1, 1, 90),
        make_purchase_row(1, 1, 2, 180),
        make_purchase_row(1, 2, 500, 500),
        make_purchase_row(1, 2, -5, -5),
    ]
    discounted_rows = [
        make_purchase_row(2, 1, 1, 100),
        make_purchase_row(2, 1, 4, 200),
        make_purchase_row(2, 1, 16, 400),
    ]
    constant_size_rows = [
        make_purchase_row(3, 1, 7, 10),
        make_purchase_row(3, 1, 7, 20),
        make_purchase_row(3, 1, 7, 30),
    ]
    actual = discounts.fit_discount_elasticities(
        make_raw_df(
            spark, PURCHASES, flat_price_rows + discounted_rows + constant_size_rows
        )
    )
    assert_rows_equal(actual, [(1, 3, 2, 0.0, 1.0), (2, 3, 1, -0.5, 2**-0.5)])


def test_constant_order_size_yields_no_elasticity_on_skewed_data(spark):
    orders = [
        make_purchase_row(size, 1, size, dollars)
        for size in range(2, 60)
        for dollars in (10, 20, 40)
    ]
    purchases_df = replicate_with_skew(make_raw_df(spark, PURCHASES, orders))
    assert discounts.fit_discount_elasticities(purchases_df).collect() == []


def test_segments_are_compact_converged_and_deterministic(spark, any_dir):
    actual = (
        queries.brand_segments(spark, any_dir)
        .toPandas()
        .set_index("description")
        .sort_index()
    )
    brands_pdf = (
        run_reference_sql(any_dir, "brand_performance")
        .df()
        .set_index("description")
        .sort_index()
    )
    unscaled = np.column_stack(
        [np.log(brands_pdf.totalsalesdollars), brands_pdf.profitmargin]
    )
    features = actual[segments.FEATURES]
    assert features.to_numpy() == pytest.approx(
        (unscaled - unscaled.mean(0)) / unscaled.std(0, ddof=1)
    )

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert sorted(set(actual.segment)) == [0, 1, 2, 3]
    assert compute_inertia(actual.segment) <= compute_inertia(
        [features.sales_z > 0, features.margin_z > 0]
    )
    centroids = features.groupby(actual.segment).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == actual.segment).mean() >= 0.99
    rerun_df = queries.brand_segments(spark, any_dir).select("description", "segment")
    assert dict(rerun_df.collect()) == actual.segment.to_dict()


def test_single_product_has_zero_z_scores(spark):
    actual = segments.segment_brands(brand_totals(make_summary_df(spark, {})))
    assert_rows_equal(actual, [("D", 0.0, 0.0, 0)])


def test_constant_features_have_zero_z_scores(spark):
    product_df = make_summary_df(spark, {"profitmargin": 0.23, "totalsalesdollars": 30})
    actual = segments.segment_brands(replicate_with_skew(product_df))
    assert set(actual.select(*segments.FEATURES).collect()) == {(0.0, 0.0)}


def test_slow_mover_classifier_meets_holdout_auc_and_calibration_thresholds(
    spark, data_root
):
    scores_pdf = queries.slow_mover_classifier(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    assert scores_pdf.slow_probability.between(0, 1).all()
    holdout_pdf = scores_pdf[scores_pdf.held_out]
    n_positive = holdout_pdf.is_slow.sum()
    n_negative = (~holdout_pdf.is_slow).sum()
    rank_sum = holdout_pdf.slow_probability.rank()[holdout_pdf.is_slow].sum()
    assert len(holdout_pdf) >= 2000
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.6
    assert holdout_pdf.slow_probability.mean() == pytest.approx(
        holdout_pdf.is_slow.mean(), abs=0.03
    )


def test_holdout_labels_do_not_leak_into_scores(spark, any_dir):
    summary_df = load_stored_summary(spark, any_dir)
    scores_df = slow_movers.score_slow_movers(summary_df)
    expected = run_reference_sql(any_dir, "vendor_summary").select(
        "vendornumber, brand, purchaseprice, stockturnover < 1, brand % 5 = 0"
    )
    assert_rows_equal(scores_df.drop("slow_probability"), expected.fetchall())

    turnover = F.col("stockturnover")
    flipped_turnover = F.when(F.col("brand") % 5 == 0, 2 - turnover).otherwise(turnover)
    rescored_df = slow_movers.score_slow_movers(
        summary_df.withColumn("stockturnover", flipped_turnover)
    )
    assert_rows_equal(rescored_df.drop("is_slow"), scores_df.drop("is_slow"), rel=1e-6)


@pytest.mark.parametrize("brands", [[5, 10], [1, 2, 5]])
def test_scoring_handles_empty_or_single_class_training_set(spark, brands):
    scores_df = slow_movers.score_slow_movers(
        make_summary_df(spark, *[{"brand": b} for b in brands])
    )
    assert [0 < row.slow_probability < 1 for row in scores_df.collect()] == [
        True
    ] * len(brands)


def test_forecast_outperforms_previous_month_baseline(spark, data_dir):
    forecast_pdf = queries.brand_demand_forecast(spark, data_dir).toPandas()
    errors = (
        forecast_pdf[["forecast_units", "september_units"]]
        .sub(forecast_pdf.october_units, axis=0)
        .abs()
    )
    assert len(forecast_pdf) >= 1000
    assert errors.forecast_units.sum() <= 0.8 * errors.september_units.sum()


def test_forecast_covers_brands_with_history_and_ignores_future_data(spark, any_dir):
    forecasts = queries.brand_demand_forecast(spark, any_dir).collect()
    monthly_units_sql = f"""
        SELECT brand,
            coalesce(sum(salesquantity) FILTER (strftime(salesdate, '%Y-%m') = '2024-09'), 0),
            coalesce(sum(salesquantity) FILTER (strftime(salesdate, '%Y-%m') = '2024-10'), 0)
        FROM ({build_sql_query("valid_sales")}) WHERE salesquantity IS NOT NULL
        GROUP BY ALL HAVING bool_or(salesdate BETWEEN '2024-01-01' AND '2024-09-30')"""
    assert_rows_equal(
        [row[:3] for row in forecasts],
        connect_duckdb(any_dir).sql(monthly_units_sql).fetchall(),
    )
    assert all(0 <= row.forecast_units < math.inf for row in forecasts)

    (sales_df,) = read_raw(spark, any_dir, SALES)
    history_only_df = demand.forecast_month(
        sales_df.where("salesdate < '2024-10'"), JANUARY, OCTOBER
    )
    assert_rows_equal(
        history_only_df.select("brand", "forecast_units"),
        [(row[0], row[3]) for row in forecasts],
    )


def test_forecasts_for_steady_new_rare_and_returned_products(spark):
    days = [JANUARY + timedelta(offset) for offset in range((OCTOBER - JANUARY).days)]
    rows = [make_sale_row(1, 2, day) for day in days] + [
        make_sale_row(2, 2, day) for day in days[-45:]
    ]
    rows += [
        make_sale_row(3, 9, days[100]),
        *[make_sale_row(4, -1, day) for day in days],
        make_sale_row(5, 1, OCTOBER),
    ]
    forecast_df = demand.forecast_month(
        make_raw_df(spark, SALES, rows), JANUARY, OCTOBER
    )
    forecasts = dict(forecast_df.select("brand", "forecast_units").collect())
    assert forecasts == pytest.approx({1: 62, 2: 62, 3: 0, 4: 0}, rel=0.01)


def test_recommended_order_size_minimizes_total_cost(spark, any_dir):
    purchases_pdf = (
        run_reference_sql(any_dir, "valid_purchases")
        .filter("quantity > 0 AND dollars > 0")
        .df()
    )
    purchases_pdf["listed"] = purchases_pdf.quantity * purchases_pdf.purchaseprice
    units_sold = defaultdict(
        int,
        {
            row[:2]: row[2]
            for row in run_reference_sql(any_dir, "sales_totals").fetchall()
        },
    )
    freight = defaultdict(
        int, run_reference_sql(any_dir, "freight_by_vendor").fetchall()
    )
    order_counts = purchases_pdf.vendornumber.value_counts()
    recommendations = {
        row[:2]: row
        for row in queries.order_size_recommendation(spark, any_dir).collect()
    }

    products = purchases_pdf.groupby(["vendornumber", "brand"])
    assert len(recommendations) == products.ngroups
    for (vendor, brand), orders in products:
        row, annual_demand = recommendations[vendor, brand], max(
            units_sold[vendor, brand] or 0, 0
        )
        if annual_demand == 0:
            assert (row.recommended_quantity, row.advice) == (0, "stop")
            continue
        sizes = np.arange(1, annual_demand + 1)
        price_factors = np.ones(annual_demand)
        for size, tier in orders.groupby("quantity"):
            tier_factor = tier.dollars.sum() / tier.listed.sum()
            price_factors[size - 1 :] = price_factors[size - 1 :].clip(max=tier_factor)
        unit_costs = price_factors * orders.listed.sum() / orders.quantity.sum()
        ordering_cost = max(float(freight[vendor] or 0), 0) / order_counts[vendor]
        costs = (
            annual_demand * unit_costs
            + ordering_cost * annual_demand / sizes
            + 0.25 * unit_costs * sizes / 2
        )
        assert costs[row.recommended_quantity - 1] == pytest.approx(
            costs.min(), rel=1e-9
        )


def test_bulk_discount_is_recommended_only_with_sufficient_demand(spark):
    purchase_rows = [
        make_purchase_row(1, brand, *order)
        for brand in (1, 2, 3)
        for order in [(2, 20), (48, 456)]
    ]
    sales_df = make_raw_df(
        spark, SALES, [make_sale_row(1, 1000, OCTOBER), make_sale_row(2, 60, OCTOBER)]
    )
    actual = order_quantity.recommend_order_sizes(
        make_raw_df(spark, PURCHASES, purchase_rows),
        sales_df,
        make_raw_df(spark, INVOICES, [("1", "3")]),
    )
    expected = [(1, 48, "order more"), (2, 5, "order less"), (3, 0, "stop")]
    assert_rows_equal(
        actual.select("brand", "recommended_quantity", "advice"), expected
    )
