"""Purchase, sales and freight totals, each aggregated before any join.

Partial sums keep their input column names, so sums from several batches can be re-aggregated.
A second step converts them to the summary's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents
from tallyhouse.operators.sums import sum_by_key
from tallyhouse.plans.summary.lines import (
    parse_prices,
    valid_invoices,
    valid_purchases,
    valid_sales,
)

PRODUCT_KEYS = ["vendornumber", "brand"]
NAMED_PRODUCT_KEYS = ["vendornumber", "vendorname", "brand", "description"]

PURCHASE_KEYS = [*NAMED_PRODUCT_KEYS, "purchaseprice_cents", "brand_text"]
PURCHASE_MEASURES = ["quantity", "dollars_cents"]
SALES_MEASURES = [
    "salesquantity",
    "salesdollars_cents",
    "salesprice_cents",
    "excisetax_cents",
]


def purchase_totals(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum units and dollars by vendor, name, brand, description, cost, list price and volume.

    Volume is grouped by its raw string, so two rows can have the same seven keys. A total is null
    if none of its input rows has a parseable value.
    """
    valid_df = valid_purchases(purchases).select(*PURCHASE_KEYS, *PURCHASE_MEASURES)
    return with_list_prices(
        sum_by_key(valid_df, PURCHASE_KEYS), distinct_prices_with_counts(prices)
    )


def sales_totals(sales: DataFrame) -> DataFrame:
    """Sum units, revenue, unit prices and excise tax by vendor and brand."""
    sums = sum_by_key(
        valid_sales(sales).select(*PRODUCT_KEYS, *SALES_MEASURES), PRODUCT_KEYS
    )
    return sums.select(*PRODUCT_KEYS, *sales_columns())


def freight_totals(invoices: DataFrame) -> DataFrame:
    """Sum invoiced freight by vendor, net of credits. Invoices are not deduplicated."""
    freight = from_cents(F.sum("freight_cents")).alias("freightcost")
    return valid_invoices(invoices).groupBy("vendornumber").agg(freight)


def sales_columns() -> list[Column]:
    """Return expressions that map summed ``SALES_MEASURES`` to the summary's names and types."""
    return [
        F.col("salesquantity").alias("totalsalesquantity"),
        from_cents("salesdollars_cents").alias("totalsalesdollars"),
        from_cents("salesprice_cents").alias("totalsalesprice"),
        from_cents("excisetax_cents").alias("totalexcisetax"),
    ]


def with_list_prices(
    sums: DataFrame, price_counts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Join sums by ``PURCHASE_KEYS`` to ``distinct_prices_with_counts``, adding ``extra_aggs``.

    A price row that appears twice doubles the totals. Multiplying by the duplicate count avoids
    join fan-out, so a heavily duplicated row costs nothing extra.
    """
    unit_cost = from_cents("purchaseprice_cents").alias("purchaseprice")
    copies = F.col("copies")
    return (
        sums.join(price_counts, "brand_text")
        .groupBy(*NAMED_PRODUCT_KEYS, unit_cost, "actualprice", "volume", "volume_text")
        .agg(
            F.sum(F.col("quantity") * copies).alias("totalpurchasequantity"),
            from_cents(F.sum(F.col("dollars_cents") * copies)).alias(
                "totalpurchasedollars"
            ),
            *extra_aggs,
        )
        .drop("volume_text")
    )


def distinct_prices_with_counts(prices: DataFrame) -> DataFrame:
    """Deduplicate the price list, recording each row's occurrence count in ``copies``."""
    parsed_df = parse_prices(prices)
    return parsed_df.groupBy(*parsed_df.columns).agg(F.count("*").alias("copies"))


def count_price_rows(prices: DataFrame) -> DataFrame:
    """Count price rows per ``brand_text``, the factor by which the summary multiplies purchases."""
    return (
        parse_prices(prices).groupBy("brand_text").agg(F.count("*").alias("list_rows"))
    )
