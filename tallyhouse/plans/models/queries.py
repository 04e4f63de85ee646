"""Queries that fit and apply each model to the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models import (
    demand,
    discounts,
    order_quantity,
    segments,
    slow_movers,
)
from tallyhouse.plans.reports.brands import brand_totals
from tallyhouse.plans.summary.stored import load_profitable_summary, load_stored_summary
from tallyhouse.sources.raw import INVOICES, PURCHASES, SALES, read_raw


def bulk_discount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's elasticity of unit cost to order size, controlling for product."""
    return discounts.fit_discount_elasticities(*read_raw(spark, data_dir, PURCHASES))


def brand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profitable products into four segments by sales and margin."""
    return segments.segment_brands(
        brand_totals(load_profitable_summary(spark, data_dir))
    )


def slow_mover_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each summary row's probability of selling fewer units than were purchased."""
    return slow_movers.score_slow_movers(load_stored_summary(spark, data_dir))


def brand_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast each product's unit sales for the ``as_of`` month from the prior nine months.

    Includes actuals for the target and previous months, in columns named like ``october_units``.
    """
    (sales,) = read_raw(spark, data_dir, SALES)
    forecast = demand.forecast_month(sales, _subtract_months(as_of, 9), month=as_of)
    months = {"previous_units": _subtract_months(as_of, 1), "actual_units": as_of}
    return forecast.withColumnsRenamed(
        {c: f"{day:%B}_units".lower() for c, day in months.items()}
    )


def order_size_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an order size per vendor and product, balancing discounts and holding costs."""
    tables = read_raw(spark, data_dir, PURCHASES, SALES, INVOICES)
    return order_quantity.recommend_order_sizes(*tables)


def _subtract_months(day: date, months: int) -> date:
    year_offset, month_index = divmod(day.month - 1 - months, 12)
    return date(day.year + year_offset, month_index + 1, 1)
