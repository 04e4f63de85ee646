"""Net profit after freight and tax, freight allocation per product, and monthly trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    UNITS,
    as_money,
    cents_sum,
    from_cents,
    coalesce_zero,
    percentage,
    to_cents,
)
from tallyhouse.operators.joins import join_aggregates, union_by_name
from tallyhouse.operators.ordering import running_totals
from tallyhouse.operators.sums import sum_by_key
from tallyhouse.plans.summary.lines import valid_invoices, valid_purchases, valid_sales
from tallyhouse.plans.summary.totals import PRODUCT_KEYS, freight_totals
from tallyhouse.session import materialize

# Hash each vendor's products into this many buckets so that a large vendor does not skew one task.
_PRODUCT_BUCKETS = 1024

_AMOUNT_COLUMNS = ["revenue", "spend", "excise", "freight"]
_AMOUNT_ALIASES = {
    "salesdollars_cents": "revenue",
    "dollars_cents": "spend",
    "excisetax_cents": "excise",
    "freight_cents": "freight",
    "salesdate": "day",
    "receivingdate": "day",
    "invoicedate": "day",
}


def net_profit(
    purchases: DataFrame, sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute net profit (revenue less spend, excise tax and freight) and margin per vendor."""
    lines_df = _union_lines(
        valid_purchases(purchases), valid_sales(sales), valid_invoices(invoices)
    )
    totals_df = lines_df.groupBy("vendornumber").agg(
        *[cents_sum(name).alias(name) for name in _AMOUNT_COLUMNS]
    )
    return _with_net_profit(totals_df)


def product_net_profit(
    purchases: DataFrame, sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute ``net_profit`` per product bought or sold, with freight as in ``allocate_freight``.

    A vendor's rows always sum to the vendor's totals: if no product has positive spend, the
    unallocated freight is reported in a row with a null brand.
    """
    lines_df = _union_lines(
        valid_purchases(purchases), valid_sales(sales), valid_invoices(invoices)
    )
    totals_df = materialize(
        sum_by_key(lines_df.drop("day"), PRODUCT_KEYS).fillna(0, _AMOUNT_COLUMNS)
    )
    products_df = totals_df.filter(F.isnotnull("brand")).drop("freight")
    vendors_df = totals_df.filter(F.isnull("brand") & (F.col("freight") != 0))
    freight_df = vendors_df.select(
        "vendornumber", from_cents("freight").alias("freightcost")
    )
    vendors_with_spend_df = (
        products_df.filter(F.col("spend") > 0).select("vendornumber").distinct()
    )
    combined_df = union_by_name(
        [
            _with_allocated_freight(products_df, freight_df),
            vendors_df.join(vendors_with_spend_df, "vendornumber", "anti"),
        ]
    )
    return _with_net_profit(
        combined_df.select(
            *PRODUCT_KEYS, *[from_cents(n).alias(n) for n in _AMOUNT_COLUMNS]
        )
    )


def monthly_trend(
    purchases: DataFrame, sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Total each vendor's amounts by month of receipt, sale or invoice, excluding undated rows.

    ``revenue_change`` is relative to the previous calendar month, or null if that month has no row.
    """
    month = F.col("month_start")
    revenue = F.col("revenue")
    vendor_window = Window.partitionBy("vendornumber").orderBy(month)
    is_consecutive = F.add_months(F.lag(month).over(vendor_window), 1) == month
    revenue_change = F.when(
        is_consecutive, revenue - F.lag(revenue).over(vendor_window)
    )
    dated_df = _union_lines(
        valid_purchases(purchases, "receivingdate"),
        valid_sales(sales, "salesdate"),
        valid_invoices(invoices).dropna(subset=["invoicedate"]),
    )
    return (
        dated_df.groupBy("vendornumber", F.trunc("day", "month").alias("month_start"))
        .agg(*[cents_sum(name).alias(name) for name in ("spend", "revenue", "freight")])
        .withColumn("gross_profit", as_money(revenue - F.col("spend")))
        .withColumn("revenue_change", as_money(revenue_change))
    )


def allocate_freight(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Allocate each vendor's freight to its products with positive spend, pro rata by spend.

    Each allocation is off by less than a cent, and a vendor's allocations sum to its freight.
    """
    spend_df = (
        valid_purchases(purchases)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.sum("dollars_cents").alias("spend"))
    )
    return _with_allocated_freight(
        spend_df.filter(F.col("spend") > 0), freight_totals(invoices)
    ).select(
        *PRODUCT_KEYS,
        from_cents("spend").alias("spend"),
        as_money(coalesce_zero("freightcost")).alias("vendor_freight"),
        from_cents("freight").alias("allocated_freight"),
    )


def _with_allocated_freight(products_df: DataFrame, freight_df: DataFrame) -> DataFrame:
    """Add the vendor's ``freightcost`` and each product's allocation in cents as ``freight``.

    The cumulative allocation is truncated to whole cents, and each product gets its increment.
    """
    weight = F.greatest("spend", F.lit(0))
    bucket = F.pmod(F.xxhash64("brand"), _PRODUCT_BUCKETS)
    cumulative_df = running_totals(
        products_df, ["brand"], {"spent": weight}, ["vendornumber"], bucket
    )

    def prorate_freight(cumulative_spend: Column) -> Column:
        numerator = to_cents(F.col("freightcost")).cast(UNITS) * cumulative_spend
        return F.call_function(
            "div", numerator, F.nullifzero("spent_total").cast(UNITS)
        )

    allocated_cents = prorate_freight(F.col("spent")) - prorate_freight(
        F.col("spent") - weight
    )
    joined_df = join_aggregates(cumulative_df, freight_df, "vendornumber")
    return joined_df.withColumn("freight", coalesce_zero(allocated_cents))


def _with_net_profit(totals_df: DataFrame) -> DataFrame:
    revenue, spend, excise, freight = map(F.col, _AMOUNT_COLUMNS)
    profit = as_money(revenue - spend - excise - freight)
    return totals_df.withColumns(
        {"net_profit": profit, "net_margin": percentage(profit, revenue)}
    )


def _union_lines(*dfs: DataFrame) -> DataFrame:
    """Union typed line items from several sources so they are aggregated in a single shuffle."""
    columns = [*PRODUCT_KEYS, *_AMOUNT_ALIASES]
    projected_dfs = [
        df.select([name for name in columns if name in df.columns]) for df in dfs
    ]
    return union_by_name(df.withColumnsRenamed(_AMOUNT_ALIASES) for df in projected_dfs)
