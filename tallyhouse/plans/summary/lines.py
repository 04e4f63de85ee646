"""Parse raw text rows into typed line items and apply the validation rules.

Each amount has two columns: a decimal for display and ``<name>_cents`` for aggregation.
Column pruning ensures that Spark reads and computes only the ones a query uses.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.raw import INVOICES, PRICES, PURCHASES, SALES
from tallyhouse.sources.warehouse import Warehouse

TYPED_SALES_TABLE = "typed_sales"

SALES_AMOUNTS = ["salesdollars", "salesprice", "excisetax"]
SALES_LINE_COLUMNS = [
    "vendornumber",
    "brand",
    "salesquantity",
    *SALES_AMOUNTS,
    "store",
    "salesdate",
]


def parse_purchases(purchases: DataFrame) -> DataFrame:
    """Parse all purchases and add a ``reject_reason``, which is null for valid rows.

    ``brand_text`` is the raw brand string, used as the join key to the price list.
    """
    price = F.col("purchaseprice_cents")
    reject_reason = (
        F.when(F.col("vendornumber").isNull(), "bad_vendor")
        .when(F.col("brand").isNull(), "bad_brand")
        .when(price.isNull() | (price <= 0), "bad_price")
    )
    parsed_df = purchases.select(
        *map(PURCHASES.value, PURCHASES.columns),
        *map(PURCHASES.cents, ["purchaseprice", "dollars"]),
        F.col("brand").alias("brand_text"),
    )
    return _prevent_filter_pushdown(
        parsed_df, "vendornumber", "brand", "purchaseprice_cents"
    ).withColumns({"vendorname": F.trim("vendorname"), "reject_reason": reject_reason})


def valid_purchases(purchases: DataFrame, *required_columns: str) -> DataFrame:
    """Return purchases with a positive price and non-null vendor, brand and ``required_columns``."""
    valid_df = (
        parse_purchases(purchases)
        .filter(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )
    return (
        _drop_unparseable(valid_df, *required_columns) if required_columns else valid_df
    )


def paid_orders(purchases: DataFrame) -> DataFrame:
    """Return valid purchases with a unit cost: no returns, free goods or unparseable amounts."""
    orders = valid_purchases(purchases, "quantity", "dollars_cents")
    return orders.filter((F.col("quantity") > 0) & (F.col("dollars_cents") > 0))


def parse_prices(prices: DataFrame) -> DataFrame:
    """Parse the price list, dropping rows with an unparseable brand and keeping duplicates."""
    return prices.filter(PRICES.value("brand").isNotNull()).select(
        F.col("brand").alias("brand_text"),
        PRICES.value("price").alias("actualprice"),
        F.col("volume").alias("volume_text"),
        PRICES.value("volume"),
    )


def join_purchases_to_prices(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join valid purchases to prices on ``brand_text``, one row per matching price row.

    Both sides come directly from a shuffle, so Spark can split a skewed brand across many tasks.
    """
    return valid_purchases(purchases).join(parse_prices(prices), "brand_text")


def valid_sales(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Return parsed sales with non-null vendor, brand and ``required_columns``."""
    parsed_df = sales.select(
        *map(SALES.value, SALES.columns), *map(SALES.cents, SALES_AMOUNTS)
    )
    renamed_df = parsed_df.withColumnRenamed("vendorno", "vendornumber")
    return _drop_unparseable(renamed_df, "vendornumber", "brand", *required_columns)


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the raw sales rows that ``valid_sales`` drops, with their ``reject_reason``."""
    reject_reason = F.when(SALES.value("vendorno").isNull(), "bad_vendor").when(
        SALES.value("brand").isNull(), "bad_brand"
    )
    return sales.withColumn("reject_reason", reject_reason).dropna(
        subset=["reject_reason"]
    )


def valid_invoices(invoices: DataFrame) -> DataFrame:
    """Return parsed invoices with a non-null vendor."""
    parsed_df = invoices.select(
        *map(INVOICES.value, INVOICES.columns), INVOICES.cents("freight")
    )
    return parsed_df.dropna(subset=["vendornumber"])


def arrived_before(cutoff: date | datetime) -> Column:
    """Build a predicate that is true if ``arrived`` is null or before a wall-clock cutoff."""
    arrived = F.col("arrived")
    return arrived.isNull() | (
        arrived < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def store_typed_sales(
    warehouse: Warehouse, sales: DataFrame, table: str = TYPED_SALES_TABLE
) -> DataFrame:
    """Atomically overwrite the typed sales table and ``<table>_quarantine``; return the former."""
    typed_df = valid_sales(sales).select(*SALES_LINE_COLUMNS)
    with warehouse.transaction() as transaction:
        transaction.replace_all(
            {table: typed_df, f"{table}_quarantine": rejected_sales(sales)}
        )
    return warehouse.read(table)


def _drop_unparseable(df: DataFrame, *columns: str) -> DataFrame:
    return _prevent_filter_pushdown(df, *columns).dropna(subset=columns)


def _prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Wrap columns in a generator to block predicate pushdown on them.

    Spark would otherwise push a filter below the projection and parse the text twice. That gains
    nothing, because a filter on parsed text cannot be used for data skipping.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(F.inline(F.array(F.struct(*columns))), *other_columns)
