"""Financial and inventory queries over the line items in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.ledgers import finance, inventory, promotions, sourcing
from tallyhouse.sources.raw import INVOICES, PRICES, PURCHASES, SALES, read_raw


def vendor_net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's profit after freight and excise tax."""
    return finance.net_profit(*read_raw(spark, data_dir, PURCHASES, SALES, INVOICES))


def product_net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's profit after excise tax and allocated freight."""
    return finance.product_net_profit(
        *read_raw(spark, data_dir, PURCHASES, SALES, INVOICES)
    )


def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each vendor's freight to its products in whole cents, preserving the total."""
    return finance.allocate_freight(*read_raw(spark, data_dir, PURCHASES, INVOICES))


def monthly_vendor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's monthly spend, revenue, freight and gross profit."""
    return finance.monthly_trend(*read_raw(spark, data_dir, PURCHASES, SALES, INVOICES))


def running_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily running balance of units purchased less units sold."""
    return inventory.running_balance(*read_raw(spark, data_dir, PURCHASES, SALES))


def cost_of_goods_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly COGS, profit and closing stock at moving average cost."""
    return inventory.cost_of_goods_sold(*read_raw(spark, data_dir, PURCHASES, SALES))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's discount cost and sales lift on days it sold below list price."""
    return promotions.promotion_lift(*read_raw(spark, data_dir, SALES, PRICES))


def unsold_stock_ageing(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Return unsold lots with their value and their age at ``as_of`` (default: year end)."""
    return inventory.stock_ageing(*read_raw(spark, data_dir, PURCHASES, SALES), as_of)


def brand_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by its position on the cumulative revenue curve."""
    return inventory.abc_classes(*read_raw(spark, data_dir, SALES))


def cheapest_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order quantity with the lowest unit cost per vendor and product, and the saving."""
    return sourcing.cheapest_quantities(*read_raw(spark, data_dir, PURCHASES))


def cheapest_source_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest vendor and the potential saving for each product with multiple vendors."""
    return sourcing.cheapest_sources(*read_raw(spark, data_dir, PURCHASES))
