"""Build the summary: spend, sales, freight, profit, margin and turnover per vendor and product.

The grain is one row per vendor, product, vendor name, description, purchase price and list price.
Each row carries the product's total sales and the vendor's total freight, so summing those columns
across rows double-counts them. ``plans.audits`` quantifies the overcount, and ``plans.ledgers``
provides totals that count each line item once.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tallyhouse.functions.money import (
    MONEY,
    UNITS,
    as_money,
    coalesce_zero,
    percentage,
    ratio,
)
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.plans.summary import ledger, totals
from tallyhouse.session import checked_arithmetic
from tallyhouse.sources.raw import RAW_TABLES
from tallyhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

SUMMARY_TABLE = "final_summary"

# The stored columns of the summary, in order.
SUMMARY_SCHEMA = (
    StructType()
    .add("vendornumber", LongType())
    .add("vendorname", StringType())
    .add("brand", LongType())
    .add("description", StringType())
    .add("purchaseprice", MONEY)
    .add("actualprice", MONEY)
    .add("volume", LongType())
    .add("totalpurchasequantity", LongType())
    .add("totalpurchasedollars", MONEY)
    .add("totalsalesquantity", LongType())
    .add("totalsalesdollars", MONEY)
    .add("totalsalesprice", MONEY)
    .add("totalexcisetax", MONEY)
    .add("freightcost", MONEY)
    .add("grossprofit", MONEY)
    .add("profitmargin", MONEY)
    .add("stockturnover", MONEY)
    .add("salestopurchaseratio", MONEY)
)


def summarize(
    purchases: DataFrame, prices: DataFrame, sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build the summary from the four raw tables, excluding sales of never-purchased products."""
    return assemble_summary(
        totals.purchase_totals(purchases, prices),
        totals.sales_totals(sales),
        totals.freight_totals(invoices),
    )


def summarize_ledger(ledger_df: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Summarize a ledger using ``distinct_prices_with_counts`` output, adding ``last_delivery``."""
    last_delivery = F.greatest("last_purchase", "last_sale").alias(ledger.LAST_DELIVERY)
    return assemble_summary(
        ledger.ledger_purchase_totals(ledger_df, list_prices),
        ledger.ledger_sales_totals(ledger_df),
        ledger.ledger_freight_totals(ledger_df),
        last_delivery,
    )


def assemble_summary(
    purchase_totals: DataFrame,
    sales_totals: DataFrame,
    freight_totals: DataFrame,
    *extra_columns: Column,
) -> DataFrame:
    """Join the three totals and derive the summary columns, followed by any ``extra_columns``.

    Numeric nulls are filled with 0 only in the final step, so a product with no parseable spend
    shows a profit of 0 rather than its revenue.
    """
    joined_df = join_aggregates(
        join_aggregates(purchase_totals, sales_totals, *totals.PRODUCT_KEYS),
        freight_totals,
        "vendornumber",
    )
    revenue = as_money(coalesce_zero("totalsalesdollars"))
    spend = F.col("totalpurchasedollars")
    units_sold = coalesce_zero("totalsalesquantity").cast(UNITS)
    metrics_df = joined_df.withColumns(
        {
            "grossprofit": revenue - spend,
            "profitmargin": percentage(revenue - spend, revenue),
            "stockturnover": ratio(units_sold, F.col("totalpurchasequantity")),
            "salestopurchaseratio": ratio(revenue, spend),
        }
    )
    output_columns = [
        (
            F.col(field.name)
            if field.dataType == StringType()
            else coalesce_zero(field.name).cast(field.dataType).alias(field.name)
        )
        for field in SUMMARY_SCHEMA
    ]
    return metrics_df.select(*output_columns, *extra_columns)


def rebuild_summary(
    warehouse: Warehouse,
    table: str = SUMMARY_TABLE,
    raw: list[DataFrame] | None = None,
    source: str | None = None,
    mergeable: bool = True,
) -> DataFrame:
    """Overwrite the stored summary and return it. On failure, the existing table is unchanged.

    ``raw`` holds the purchases, prices, sales and invoices, and defaults to the warehouse's raw
    tables. Rows merged or streamed into the summary are separate from these and are preserved. If
    ``mergeable`` is set, the ledger totals are also stored so that later deliveries can be merged.
    ``source`` is stored with the table as lineage metadata.
    """
    start_time = time.monotonic()
    with checked_arithmetic(warehouse.spark), warehouse.transaction() as transaction:
        inputs = raw or [raw_table.read_from(transaction) for raw_table in RAW_TABLES]
        if mergeable or ledger.SummaryTables(table).prices in transaction:
            row_count = _rebuild_with_totals(transaction, table, inputs, source)
        else:
            row_count = transaction.replace(table, summarize(*inputs), source)
    log.info(
        "Rebuilt %s with %d rows in %.2f s",
        table,
        row_count,
        time.monotonic() - start_time,
    )
    return warehouse.read(table)


def _rebuild_with_totals(
    transaction: Transaction, table: str, raw: list[DataFrame], source: str | None
) -> int:
    tables, (purchases, prices, sales, invoices) = ledger.SummaryTables(table), raw
    base_ledger = ledger.aggregate_ledger_lines(
        ledger.ledger_lines(purchases, sales, invoices)
    )
    transaction.replace_all(
        {
            tables.base: base_ledger,
            tables.prices: totals.distinct_prices_with_counts(prices),
        }
    )
    summary = summarize_ledger(
        tables.read_ledger(transaction), transaction.read(tables.prices)
    )
    if tables.changes in transaction:
        changes = transaction.table(tables.changes)
        transaction.tables[tables.changes] = changes.without(changes.folders)
    view_sql = f"SELECT * EXCEPT ({ledger.LAST_DELIVERY}) FROM {{{tables.rebuilt}}}"
    transaction.define(table, view_sql, source)
    # A concurrent merge claims the same version, so only one of the two transactions can commit.
    tables.claim_version(transaction)
    return transaction.replace(tables.rebuilt, summary)


def read_summary(warehouse: Warehouse, table: str = SUMMARY_TABLE) -> DataFrame:
    """Read the ``SUMMARY_SCHEMA`` columns from a stored table, which must exist."""
    return warehouse.read(table).select(*SUMMARY_SCHEMA.names)


def is_profitable() -> Column:
    """Return a predicate for positive profit, margin and units sold, as stored after rounding."""
    has_profit = (F.col("grossprofit") > 0) & (F.col("profitmargin") > 0)
    return has_profit & (F.col("totalsalesquantity") > 0)


def filter_profitable(summary: DataFrame) -> DataFrame:
    """Filter the summary to the profitable rows used by the business reports."""
    return summary.filter(is_profitable())


def spend_order() -> list[Column]:
    """Return the summary sort order: spend descending, with all other columns as tiebreakers."""
    tiebreakers = [
        name for name in SUMMARY_SCHEMA.names if name != "totalpurchasedollars"
    ]
    return [F.desc("totalpurchasedollars"), *map(F.asc, tiebreakers)]
