"""Reconcile the summary with the raw lines to find dropped, duplicated and late-arriving data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import as_money, cents_sum, from_cents, coalesce_zero
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.plans.summary.lines import (
    arrived_before,
    parse_purchases,
    valid_purchases,
    valid_sales,
)
from tallyhouse.plans.summary.totals import (
    PRODUCT_KEYS,
    count_price_rows,
    distinct_prices_with_counts,
    sales_totals,
)


def classify_purchases(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Total all purchase lines and dollars by their outcome (``fate``) in the summary.

    A line is rejected ('bad_vendor', 'bad_brand', 'bad_price'), 'unlisted', 'counted_once', or
    'multiplied' by duplicate price rows. ``summary_dollars`` sums to the summary's spend.
    """
    totals_df = (
        parse_purchases(purchases)
        .groupBy("reject_reason", "brand_text")
        .agg(F.count("*").alias("lines"), F.sum("dollars_cents").alias("cents"))
    )
    match_count = F.col("list_rows")
    match_status = F.when(match_count == 1, "counted_once").when(
        match_count > 1, "multiplied"
    )
    summary_cents = F.when(
        F.col("reject_reason").isNull(), F.col("cents") * match_count
    )
    return (
        totals_df.join(count_price_rows(prices), "brand_text", "left")
        .groupBy(
            F.coalesce("reject_reason", match_status, F.lit("unlisted")).alias("fate")
        )
        .agg(
            F.sum("lines").alias("line_count"),
            cents_sum("cents").alias("input_dollars"),
            cents_sum(summary_cents).alias("summary_dollars"),
        )
    )


def find_misstated_sales(sales: DataFrame, summary: DataFrame) -> DataFrame:
    """Find products whose sales the summary omits or duplicates, and the revenue difference."""
    row_counts_df = summary.groupBy(*PRODUCT_KEYS).agg(
        F.count("*").alias("summary_rows")
    )
    row_count = coalesce_zero("summary_rows")
    revenue = as_money(coalesce_zero("totalsalesdollars"))
    return (
        sales_totals(sales)
        .join(row_counts_df, PRODUCT_KEYS, "left")
        .filter(row_count != 1)
        .select(
            *PRODUCT_KEYS,
            row_count.alias("summary_rows"),
            revenue.alias("revenue"),
            as_money(revenue * (row_count - 1)).alias("misstated_dollars"),
        )
    )


def find_price_conflicts(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Find duplicate ``brand_text`` keys in the price list and the summary spend they add."""
    duplicates_df = (
        distinct_prices_with_counts(prices)
        .groupBy("brand_text")
        .agg(
            F.sum("copies").alias("list_rows"),
            F.count("*").alias("variants"),
            F.min("actualprice").alias("min_price"),
            F.max("actualprice").alias("max_price"),
        )
        .filter(F.col("list_rows") > 1)
    )
    purchase_totals_df = (
        valid_purchases(purchases)
        .groupBy("brand_text")
        .agg(F.count("*").alias("lines"), F.sum("dollars_cents").alias("cents"))
    )
    return duplicates_df.join(purchase_totals_df, "brand_text", "left").select(
        *duplicates_df.columns,
        coalesce_zero("lines").alias("purchase_lines"),
        from_cents(coalesce_zero("cents") * (F.col("list_rows") - 1)).alias(
            "extra_dollars"
        ),
    )


def find_restated_products(
    purchases: DataFrame, prices: DataFrame, sales: DataFrame, cutoff: date | datetime
) -> DataFrame:
    """Find products 'added' to or 'changed' in the summary by rows arriving at or after ``cutoff``.

    Both versions come from one scan of each table, by summing with and without the late rows.
    """
    is_on_time = arrived_before(cutoff)

    def sum_before_and_after(cents_col: str, prefix: str) -> list[Column]:
        before = F.sum(F.when(is_on_time, F.col(cents_col)))
        return [
            before.alias(f"{prefix}_before"),
            F.sum(cents_col).alias(f"{prefix}_after"),
        ]

    spend_cols = ["spend_before", "spend_after"]
    revenue_cols = ["revenue_before", "revenue_after"]
    grouped = valid_purchases(purchases).groupBy(*PRODUCT_KEYS, "brand_text")
    totals_df = grouped.agg(
        F.max(is_on_time).alias("existed"),
        *sum_before_and_after("dollars_cents", "spend"),
    )
    spend_df = (
        join_aggregates(totals_df, count_price_rows(prices), "brand_text", how="inner")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.max("existed").alias("existed"),
            *[
                F.sum(F.col(name) * F.col("list_rows")).alias(name)
                for name in spend_cols
            ],
        )
    )
    revenue_df = (
        valid_sales(sales)
        .groupBy(*PRODUCT_KEYS)
        .agg(*sum_before_and_after("salesdollars_cents", "revenue"))
    )

    existed = F.col("existed")
    spend_before, spend_after, revenue_before, revenue_after = (
        from_cents(coalesce_zero(name)) for name in spend_cols + revenue_cols
    )
    return (
        spend_df.join(revenue_df, PRODUCT_KEYS, "left")
        .filter(
            ~existed | (spend_before != spend_after) | (revenue_before != revenue_after)
        )
        .select(
            *PRODUCT_KEYS,
            F.when(existed, "changed").otherwise("added").alias("change_kind"),
            F.when(existed, spend_before).alias("spend_before"),
            spend_after.alias("spend_after"),
            F.when(existed, revenue_before).alias("revenue_before"),
            revenue_after.alias("revenue_after"),
        )
    )
