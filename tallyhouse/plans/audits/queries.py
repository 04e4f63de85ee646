"""Audit queries over the raw tables and summary in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.audits import names, quality, reconciliation
from tallyhouse.plans.summary.stored import load_stored_summary
from tallyhouse.sources.raw import PRICES, PURCHASES, RAW_TABLES, SALES, read_raw


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw numeric and date column for values that the summary would silently drop."""
    return quality.quality_profile(
        zip(RAW_TABLES, read_raw(spark, data_dir, *RAW_TABLES))
    )


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total purchase lines and dollars by whether the summary drops, counts or duplicates them."""
    return reconciliation.classify_purchases(
        *read_raw(spark, data_dir, PURCHASES, PRICES)
    )


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that the summary omits or duplicates."""
    (sales,) = read_raw(spark, data_dir, SALES)
    return reconciliation.find_misstated_sales(
        sales, load_stored_summary(spark, data_dir)
    )


def price_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate brands in the price list and the extra spend they add to the summary."""
    return reconciliation.find_price_conflicts(
        *read_raw(spark, data_dir, PURCHASES, PRICES)
    )


def late_row_restatement(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Find products whose spend or revenue changed since a period close (default: year end)."""
    return reconciliation.find_restated_products(
        *read_raw(spark, data_dir, PURCHASES, PRICES, SALES), as_of
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor name and description variants that split reports, and the preferred spelling."""
    return names.find_spelling_variants(*read_raw(spark, data_dir, PURCHASES))


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor numbers that are linked by shared or changed names."""
    return names.group_linked_vendors(*read_raw(spark, data_dir, PURCHASES))
