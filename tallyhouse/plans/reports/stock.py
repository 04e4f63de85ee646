"""Reports on slow-moving stock and the capital tied up in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import dollar_label
from tallyhouse.functions.money import exact_mean, money_sum
from tallyhouse.operators.ordering import top_n
from tallyhouse.plans.reports.vendors import vendor_totals
from tallyhouse.plans.summary.build import is_profitable

CAPITAL_COLUMN = "unsold_capital"


def unsold_value() -> Column:
    """Return a summary row's units purchased minus units sold, at cost. Negative if oversold."""
    return (F.col("totalpurchasequantity") - F.col("totalsalesquantity")) * F.col(
        "purchaseprice"
    )


def stock_aggregates(turnover_threshold: int = 1) -> dict[str, Column]:
    """Return named aggregates: unsold capital, and mean turnover and count of slow-moving rows."""
    low_turnover = F.when(
        F.col("stockturnover") < turnover_threshold, F.col("stockturnover")
    )
    return {
        "mean_turnover": exact_mean(low_turnover),
        "row_count": F.count(low_turnover),
        CAPITAL_COLUMN: _sum_unsold_capital(),
    }


def slow_moving_vendors(
    summary: DataFrame, turnover_threshold: int = 1, limit: int = 10
) -> DataFrame:
    """Return the vendors with the lowest mean turnover, using only rows below the threshold."""
    slow_moving_df = summary.filter(F.col("stockturnover") < turnover_threshold)
    return slow_moving_vendors_from_totals(
        vendor_totals(slow_moving_df, **stock_aggregates(turnover_threshold)), limit
    )


def slow_moving_vendors_from_totals(
    vendor_metrics: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute ``slow_moving_vendors`` from precomputed per-vendor ``stock_aggregates``."""
    turnover_df = vendor_metrics.filter("row_count > 0").select(
        "vendorname", "mean_turnover", "row_count"
    )
    return top_n(turnover_df, limit, ["mean_turnover", "vendorname"])


def unsold_capital(summary: DataFrame) -> DataFrame:
    """Return the total ``unsold_value`` as a single row with a display label."""
    return _with_capital_label(summary.agg(_sum_unsold_capital()))


def unsold_capital_by_vendor(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the vendors with the most capital in unsold stock."""
    return top_unsold_capital_from_totals(
        vendor_totals(summary, **stock_aggregates()), limit
    )


def top_unsold_capital_from_totals(
    vendor_metrics: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute ``unsold_capital_by_vendor`` from precomputed per-vendor ``stock_aggregates``."""
    capital_df = vendor_metrics.select("vendorname", CAPITAL_COLUMN)
    return _with_capital_label(
        top_n(capital_df, limit, [F.desc(CAPITAL_COLUMN), "vendorname"])
    )


def unprofitable_stock(summary: DataFrame) -> DataFrame:
    """Aggregate the 'never_sold' and 'no_profit' stock other reports omit, per vendor number."""
    stock_state = F.when(F.col("totalsalesquantity") <= 0, "never_sold").otherwise(
        "no_profit"
    )
    return (
        summary.filter(~is_profitable())
        .groupBy("vendornumber", stock_state.alias("stock_state"))
        .agg(
            F.count_distinct("brand").alias("brand_count"),
            money_sum("totalpurchasedollars").alias("totalpurchasedollars"),
            money_sum("grossprofit").alias("grossprofit"),
            _sum_unsold_capital(),
        )
    )


def _sum_unsold_capital() -> Column:
    return money_sum(unsold_value()).alias(CAPITAL_COLUMN)


def _with_capital_label(capital_df: DataFrame) -> DataFrame:
    return capital_df.withColumn("capital_label", dollar_label(F.col(CAPITAL_COLUMN)))
