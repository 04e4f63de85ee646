"""Additive totals from which the summary can be recomputed for any set of products.

The summary itself is not additive: it fills nulls and omits sales and freight with no matching
purchase yet. The ledger preserves all of these and tags each row with its ``kind``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sums import sum_by_key
from tallyhouse.plans.summary import totals
from tallyhouse.plans.summary.lines import valid_invoices, valid_purchases, valid_sales
from tallyhouse.sources.warehouse import Snapshot, Transaction

LAST_DELIVERY = "last_delivery"


class SummaryTables:
    """Names of the backing tables for a stored summary."""

    def __init__(self, summary: str) -> None:
        summary = summary.lower()
        self.base = (
            f"{summary}_base"  # The ledger of the raw tables, as of the last rebuild.
        )
        self.delivered = (
            f"{summary}_totals"  # The ledger of all deliveries and streamed batches.
        )
        self.prices = f"{summary}_prices"  # The current price list.
        self.rebuilt = f"{summary}_rebuilt"  # The summary as of the last rebuild.
        self.changes = (
            f"{summary}_changes"  # Product and freight changes since the last rebuild.
        )

    def read_ledger(self, snapshot: Snapshot) -> DataFrame:
        """Read the union of the base and delivery ledgers, skipping any that do not exist."""
        existing_tables = [
            name for name in (self.base, self.delivered) if name in snapshot
        ]
        return union_by_name(map(snapshot.read, existing_tables))

    def claim_version(self, transaction: Transaction) -> int:
        """Claim and return the summary's next version number, committed with the transaction."""
        version = transaction.batches.get(self.changes, [[0, 0]])[-1][1] + 1
        transaction.record_batch(self.changes, version)
        return version


def ledger_lines(
    purchases: DataFrame, sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Union the valid line items of three raw tables or streams. Freight has a null brand."""
    lines_by_kind = {
        "bought": valid_purchases(purchases).select(
            *totals.PURCHASE_KEYS, *totals.PURCHASE_MEASURES
        ),
        "sold": valid_sales(sales).select(*totals.PRODUCT_KEYS, *totals.SALES_MEASURES),
        "shipped": valid_invoices(invoices).select("vendornumber", "freight_cents"),
    }
    return union_by_name(
        df.withColumn("kind", F.lit(kind)) for kind, df in lines_by_kind.items()
    )


def aggregate_ledger_lines(
    lines: DataFrame, delivery_id: int | None = None
) -> DataFrame:
    """Aggregate ``ledger_lines`` into totals, tagged with an optional delivery ID."""
    return folded(lines.withColumn(LAST_DELIVERY, F.lit(delivery_id).cast("int")))


def folded(ledger: DataFrame) -> DataFrame:
    """Compact a ledger to one row per key, summing measures and keeping the highest delivery ID."""
    return sum_by_key(ledger, ["kind", *totals.PURCHASE_KEYS], latest=[LAST_DELIVERY])


def ledger_purchase_totals(ledger: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Compute ``purchase_totals`` and ``last_purchase`` using ``distinct_prices_with_counts``."""
    last_purchase = F.max(LAST_DELIVERY).alias("last_purchase")
    return totals.with_list_prices(
        ledger.filter("kind = 'bought'"), list_prices, last_purchase
    )


def ledger_sales_totals(ledger: DataFrame) -> DataFrame:
    """Compute ``sales_totals`` and ``last_sale`` from a ledger."""
    sales_df = ledger.filter("kind = 'sold'").select(
        *totals.PRODUCT_KEYS, *totals.SALES_MEASURES, LAST_DELIVERY
    )
    product_totals = sum_by_key(sales_df, totals.PRODUCT_KEYS, latest=[LAST_DELIVERY])
    last_sale = F.col(LAST_DELIVERY).alias("last_sale")
    return product_totals.select(
        *totals.PRODUCT_KEYS, *totals.sales_columns(), last_sale
    )


def ledger_freight_totals(ledger: DataFrame) -> DataFrame:
    """Compute ``freight_totals`` from a ledger."""
    freight = from_cents(F.sum("freight_cents")).alias("freightcost")
    return ledger.filter("kind = 'shipped'").groupBy("vendornumber").agg(freight)
