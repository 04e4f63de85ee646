"""Discount cost and sales lift from selling below the list price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents, coalesce_zero, to_cents
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.plans.summary.lines import valid_sales
from tallyhouse.session import materialize
from tallyhouse.sources.raw import PRICES


def promotion_lift(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare promotion days with regular days for each listed brand that had a promotion.

    On a promotion day, the brand's unit-weighted mean price is below its highest ``list_price``.
    ``discount`` is the revenue shortfall against that price on those days. ``lift`` is the ratio of
    the brand's share of all units sold on promotion days to its share on regular days, which
    controls for seasonality; it is null if there are no regular days. Returns are excluded.
    """
    units = F.col("salesquantity")
    is_promo = F.col("discount") > 0
    daily_sales_df = materialize(
        valid_sales(sales, "salesdate", "salesprice_cents", "salesquantity")
        .filter(units > 0)
        .groupBy("brand", "salesdate")
        .agg(
            F.sum(units).alias("units"),
            F.sum(units * F.col("salesprice_cents")).alias("paid"),
        )
    )
    daily_totals_df = daily_sales_df.groupBy("salesdate").agg(
        F.sum("units").alias("traffic")
    )
    list_prices_df = prices.select(PRICES.value("brand"), PRICES.value("price"))
    max_prices_df = list_prices_df.groupBy("brand").agg(
        F.max("price").alias("list_price")
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    def market_share(condition: Column) -> Column:
        return sum_if("units", condition) / sum_if("traffic", condition)

    return (
        join_aggregates(daily_sales_df, daily_totals_df, "salesdate")
        .join(max_prices_df, "brand")
        .withColumn(
            "discount", F.col("units") * to_cents(F.col("list_price")) - F.col("paid")
        )
        .groupBy("brand", "list_price")
        .agg(
            F.count_if(is_promo).alias("promo_days"),
            F.count_if(~is_promo).alias("regular_days"),
            sum_if("units", is_promo).alias("promo_units"),
            coalesce_zero(sum_if("units", ~is_promo)).alias("regular_units"),
            from_cents(sum_if("discount", is_promo)).alias("discount"),
            (market_share(is_promo) / market_share(~is_promo)).alias("lift"),
        )
        .filter(F.col("promo_days") > 0)
    )
