"""Queries for a data directory's summary and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ordering import top_n, with_row_number
from tallyhouse.plans.summary import build, lines, stored, totals
from tallyhouse.session import get_work_folder
from tallyhouse.sources.csv_export import export_csv, read_export
from tallyhouse.sources.raw import INVOICES, PRICES, PURCHASES, SALES, read_raw


def typed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases as typed values, with a ``reject_reason`` on invalid rows."""
    typed_df = lines.parse_purchases(*read_raw(spark, data_dir, PURCHASES))
    return typed_df.select(*PURCHASES.required, "receivingdate", "reject_reason")


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed sales table, quarantining rows without a vendor or brand."""
    warehouse = stored.output_warehouse(spark, data_dir)
    return lines.store_typed_sales(warehouse, *read_raw(spark, data_dir, SALES))


def priced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid purchase lines joined to their list price and volume."""
    return lines.join_purchases_to_prices(
        *read_raw(spark, data_dir, PURCHASES, PRICES)
    ).select(
        *totals.PRODUCT_KEYS,
        "purchaseprice",
        "quantity",
        "dollars",
        "actualprice",
        "volume",
    )


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchased units and dollars by vendor, product and price."""
    return totals.purchase_totals(*read_raw(spark, data_dir, PURCHASES, PRICES))


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units, revenue, unit prices and excise tax by vendor and product."""
    return totals.sales_totals(*read_raw(spark, data_dir, SALES))


def freight_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoiced freight by vendor."""
    return totals.freight_totals(*read_raw(spark, data_dir, INVOICES))


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored summary from the four raw tables, and return its rows."""
    return build.read_summary(
        stored.ensure_summary_warehouse(spark, data_dir, rebuild=True)
    )


def profitable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary rows with positive profit, margin and units sold."""
    return stored.load_profitable_summary(spark, data_dir)


def summary_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full summary with row numbers in descending order of spend."""
    return with_row_number(
        stored.load_stored_summary(spark, data_dir), build.spend_order()
    )


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten summary rows by spend."""
    return top_n(stored.load_stored_summary(spark, data_dir), 10, build.spend_order())


def export_summary_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the summary as CSV, by default to the work folder, and return the exported rows."""
    path = path or get_work_folder(spark)
    export_csv(stored.load_stored_summary(spark, data_dir), path, inputs=[data_dir])
    return read_export(spark, path, build.SUMMARY_SCHEMA)
