"""Update the stored summary incrementally, writing only the affected products.

Each delivery's totals are appended to a ledger. The affected products are recomputed from their
ledger rows and appended as a new version. Freight updates are one row per vendor. The summary is
then a merge-on-read view: the last rebuild, overlaid with each product's latest version and each
vendor's latest freight. Previously processed raw rows are never rescanned.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregates, union_by_name
from tallyhouse.operators.sums import sum_by_key
from tallyhouse.plans.summary import ledger
from tallyhouse.plans.summary.build import (
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
    summarize_ledger,
)
from tallyhouse.plans.summary.ledger import LAST_DELIVERY, SummaryTables
from tallyhouse.plans.summary.totals import PRODUCT_KEYS, distinct_prices_with_counts
from tallyhouse.session import checked_arithmetic, materialize
from tallyhouse.sources.upsert import (
    DEFAULT_BUCKETS,
    upsert_merge_on_read,
    hash_buckets,
    distinct_keys_with_broadcast_hint,
)
from tallyhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

_PRODUCT_FREIGHT_PARTITION_EXPR = "int(brand IS NULL)"
# A change row with a null brand is vendor freight. A product row with a null cost is a tombstone.
_CURRENT_SUMMARY_SQL = """
WITH versions AS (
    SELECT vendornumber AS vendor, brand AS product, max(version) AS latest
    FROM {{{changes}}} GROUP BY ALL
), newest AS (
    SELECT * FROM {{{changes}}}
    JOIN versions ON vendornumber = vendor AND brand <=> product AND version = latest
), freight AS (
    SELECT vendornumber AS vendor, max_by(freightcost, version) AS newest_freight
    FROM {{{changes}}} WHERE brand IS NULL GROUP BY ALL
), products AS (
    SELECT {columns} FROM {{{rebuilt}}}
    ANTI JOIN versions ON vendornumber <=> vendor AND brand <=> product
    UNION ALL
    SELECT {columns} FROM newest WHERE purchaseprice IS NOT NULL
)
SELECT {shown} FROM products LEFT JOIN freight ON vendornumber <=> vendor
"""


def merge_delivery(
    warehouse: Warehouse,
    delivery_id: int,
    purchases: DataFrame,
    prices: DataFrame,
    sales: DataFrame,
    invoices: DataFrame,
    table: str = SUMMARY_TABLE,
    num_buckets: int = DEFAULT_BUCKETS,
) -> bool:
    """Merge a delivery of new raw rows exactly once; return False if it was already merged.

    Deliveries extend a rebuilt summary or create a new one, and may arrive out of order. ``prices``
    is the full price list for a new summary; after that, only ``reprice_summary`` or a rebuild
    changes the list. The summary also gains a ``last_delivery`` column: the highest delivery ID
    with a purchase for the row or a sale of its product.
    """
    feed = f"{table}_deliveries"
    with checked_arithmetic(warehouse.spark), warehouse.transaction() as transaction:
        if transaction.has_batch(feed, delivery_id):
            log.info(
                "Skipping delivery %d: it is already part of %s", delivery_id, table
            )
            return False
        lines = ledger.ledger_lines(purchases, sales, invoices)
        merge_lines(transaction, lines, prices, table, num_buckets, delivery_id)
        transaction.record_batch(feed, delivery_id)
    return True


def reprice_summary(
    warehouse: Warehouse, prices: DataFrame, table: str = SUMMARY_TABLE
) -> bool:
    """Apply a complete new price list to all purchases; return False if the list is unchanged.

    Only products whose entries differ are recomputed. The list and summary are updated atomically.
    """
    tables = SummaryTables(table)
    with checked_arithmetic(warehouse.spark), warehouse.transaction() as transaction:
        retracted_prices = transaction.read(tables.prices).withColumn(
            "copies", -F.col("copies")
        )
        new_prices = materialize(distinct_prices_with_counts(prices))
        differences = sum_by_key(
            new_prices.unionByName(retracted_prices), new_prices.drop("copies").columns
        )
        changed_brands = distinct_keys_with_broadcast_hint(
            differences.filter("copies != 0").select("brand_text")
        )
        if changed_brands.isEmpty():
            log.info("The price list of %s is unchanged", table)
            return False
        transaction.replace(tables.prices, new_prices)
        affected_df = tables.read_ledger(transaction).join(
            changed_brands, "brand_text", "semi"
        )
        _append_new_versions(
            transaction,
            table,
            affected_df,
            transaction.read(table).columns,
            may_vanish=True,
        )
    return True


def with_previous_price(summary: DataFrame, previous_summary: DataFrame) -> DataFrame:
    """Add ``previous_price``, each product's highest list price in ``previous_summary``."""
    previous_prices = previous_summary.groupBy(*PRODUCT_KEYS).agg(
        F.max("actualprice").alias("previous_price")
    )
    return join_aggregates(summary, previous_prices, *PRODUCT_KEYS)


def merge_lines(
    transaction: Transaction,
    lines: DataFrame,
    prices: DataFrame,
    table: str,
    num_buckets: int,
    delivery_id: int | None = None,
) -> None:
    """Merge ``ledger_lines`` into a summary's totals; recompute affected products and freight."""
    tables = SummaryTables(table)
    bucket_expr = hash_buckets(num_buckets, *PRODUCT_KEYS)
    if tables.prices not in transaction:
        if table in transaction:
            raise ValueError(
                f"Table {table} has no totals behind it to merge into; rebuild it"
            )
        transaction.replace(tables.prices, distinct_prices_with_counts(prices))
    batch_totals = materialize(ledger.aggregate_ledger_lines(lines, delivery_id))
    upsert_merge_on_read(
        transaction, tables.delivered, batch_totals, bucket_expr, ledger.folded
    )
    output_columns = SUMMARY_SCHEMA.names + (
        [] if delivery_id is None else [LAST_DELIVERY]
    )
    _append_new_versions(
        transaction, table, batch_totals, output_columns, may_vanish=False
    )


def _append_new_versions(
    transaction: Transaction,
    table: str,
    affected_df: DataFrame,
    output_columns: list[str],
    may_vanish: bool,
) -> None:
    """Append a new version of the products and freight referenced by the affected ledger rows."""
    tables = SummaryTables(table)
    # Product rows include their vendor's freight, which the ledger stores under a null brand.
    brands = F.explode(F.array("brand", F.lit(None))).alias("brand")
    affected_keys = distinct_keys_with_broadcast_hint(
        affected_df.select("vendornumber", brands)
    )
    totals = materialize(
        join_aggregates(
            tables.read_ledger(transaction), affected_keys, *PRODUCT_KEYS, how="semi"
        )
    )
    price_keys = distinct_keys_with_broadcast_hint(totals.select("brand_text"))
    list_prices = transaction.read(tables.prices).join(price_keys, "brand_text", "semi")
    recomputed_df = summarize_ledger(totals, list_prices)
    if tables.rebuilt not in transaction:
        transaction.replace(tables.rebuilt, recomputed_df.limit(0))

    version = tables.claim_version(transaction)
    tombstones = [affected_keys.dropna()] if may_vanish else []
    changes = union_by_name(
        [recomputed_df, ledger.ledger_freight_totals(totals), *tombstones]
    ).withColumn("version", F.lit(version))
    upsert_merge_on_read(
        transaction,
        tables.changes,
        changes,
        _PRODUCT_FREIGHT_PARTITION_EXPR,
        _filter_latest_versions,
    )

    freight_expr = "coalesce(newest_freight, freightcost) AS freightcost"
    view_sql = _CURRENT_SUMMARY_SQL.format(
        **vars(tables),
        columns=", ".join(output_columns),
        shown=", ".join(
            freight_expr if name == "freightcost" else name for name in output_columns
        ),
    )
    transaction.define(table, view_sql)


def _filter_latest_versions(changes: DataFrame) -> DataFrame:
    latest_versions = changes.groupBy(*PRODUCT_KEYS).agg(
        F.max("version").alias("version")
    )
    return join_aggregates(
        changes, latest_versions, *PRODUCT_KEYS, "version", how="semi"
    )
