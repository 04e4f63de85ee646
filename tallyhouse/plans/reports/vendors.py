"""Spend distribution across vendors. Vendors are grouped by name, not by vendor number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import dollar_label, percent_label
from tallyhouse.functions.money import as_money, money_sum, share
from tallyhouse.operators.ordering import (
    pareto_curve,
    is_preceding_share_below,
    top_n,
    with_row_number,
)

PARETO_PERCENT = 80
OTHER_VENDORS_LABEL = "Other Vendors"

SPEND = "totalpurchasedollars"
PROFIT = "grossprofit"
SALES = "totalsalesdollars"
SHARE_COLUMN = "contribution_pct"


def vendor_totals(rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate spend, profit, revenue and any named ``extra_aggs`` per vendor."""
    aggs = {name: money_sum(name) for name in (SPEND, PROFIT, SALES)} | extra_aggs
    by_vendor = rows.dropna(subset=["vendorname"]).groupBy("vendorname")
    return by_vendor.agg(*[expr.alias(name) for name, expr in aggs.items()])


def purchase_contribution(rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return ``vendor_totals`` with each vendor's spend share, ranked by descending spend."""
    ranked_df = with_row_number(
        vendor_totals(rows, **extra_aggs), [F.desc(SPEND), "vendorname"]
    )
    total_df = _total_spend(ranked_df)
    return _with_spend_share(
        ranked_df, F.lit(total_df.first()[0]).cast(total_df.schema[0].dataType)
    )


def scorecard(rows: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top vendors by revenue with totals, share of total spend and display labels."""
    return scorecard_from_contribution(
        _with_spend_share(vendor_totals(rows), _total_spend(rows).scalar()), limit
    )


def scorecard_from_contribution(contribution: DataFrame, limit: int = 10) -> DataFrame:
    """Build the ``scorecard`` from ``purchase_contribution`` output without re-aggregating."""
    vendor_metrics = contribution.select(
        "vendorname", SALES, SPEND, PROFIT, SHARE_COLUMN
    )
    labels = {"sales_label": SALES, "purchase_label": SPEND, "profit_label": PROFIT}
    return top_n(vendor_metrics, limit, [F.desc(SALES), "vendorname"]).withColumns(
        {
            label: dollar_label(F.col(amount_column))
            for label, amount_column in labels.items()
        }
    )


def pareto(top_vendors: DataFrame, percent: int = PARETO_PERCENT) -> DataFrame:
    """Compute the running total of a ``scorecard``'s rounded spend shares, by revenue rank."""
    sorted_vendors = F.sort_array(
        F.collect_list(F.struct("place", "vendorname", SPEND, SHARE_COLUMN))
    )
    prefix_shares = F.slice(f"leaders.{SHARE_COLUMN}", 1, F.col("place"))
    cumulative = F.aggregate(
        prefix_shares, as_money(F.lit(0)), lambda acc, x: as_money(acc + x)
    )
    return (
        top_vendors.agg(sorted_vendors.alias("leaders"))
        .select(F.inline("leaders"), "leaders")
        .withColumns(
            {"cumulative_pct": cumulative, f"reaches_{percent}": cumulative >= percent}
        )
        .drop("leaders")
    )


def concentration(top_vendors: DataFrame) -> DataFrame:
    """Return a ``scorecard``'s spend shares, plus a final "Other Vendors" row for any remainder."""
    columns = ["place", "vendorname", SHARE_COLUMN]
    combined_share = as_money(F.sum(SHARE_COLUMN))
    remainder = F.struct(
        (F.max("place") + 1).alias("place"),
        F.lit(OTHER_VENDORS_LABEL).alias("vendorname"),
        as_money(100 - combined_share).alias(SHARE_COLUMN),
    )
    top_slices = F.collect_list(F.struct(*columns))
    slices = F.when(
        combined_share < 100, F.array_append(top_slices, remainder)
    ).otherwise(top_slices)
    return (
        top_vendors.agg(slices.alias("slices"), combined_share.alias("top_ten_pct"))
        .select(F.inline("slices"), "top_ten_pct")
        .select(
            *columns,
            percent_label(F.col(SHARE_COLUMN)).alias("share_label"),
            "top_ten_pct",
        )
    )


def spend_pareto(rows: DataFrame, percent: int = PARETO_PERCENT) -> DataFrame:
    """Compute the all-vendor spend Pareto curve; the vendor crossing ``percent`` is flagged too."""
    vendor_spend = vendor_totals(rows).select("vendorname", SPEND)
    cumulative = F.col("cumulative")
    return pareto_curve(vendor_spend, SPEND, "vendorname").select(
        "place",
        "vendorname",
        SPEND,
        as_money(cumulative).alias("cumulative_dollars"),
        (cumulative.cast("double") / F.col("cumulative_total") * 100).alias(
            "cumulative_pct"
        ),
        is_preceding_share_below(SPEND, percent).alias(f"in_first_{percent}"),
    )


def _total_spend(rows: DataFrame) -> DataFrame:
    return rows.dropna(subset=["vendorname"]).agg(F.sum(SPEND))


def _with_spend_share(vendor_metrics: DataFrame, total_spend: Column) -> DataFrame:
    return vendor_metrics.withColumn(SHARE_COLUMN, share(F.col(SPEND), total_spend))
