"""Streaming freight totals per vendor, with deduplication of resent invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import as_money
from tallyhouse.operators.sums import sum_by_key
from tallyhouse.plans.summary.lines import valid_invoices
from tallyhouse.session import materialize
from tallyhouse.sources.upsert import (
    DEFAULT_BUCKETS,
    upsert_merge_on_read,
    hash_buckets,
    distinct_keys_with_broadcast_hint,
)
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feeds import start_feed

FREIGHT_TABLE = "vendor_freight"

_INVOICE_KEYS = ["vendornumber", "invoicenumber"]
_CURRENT_TOTALS_SQL = """
SELECT vendornumber, sum(invoices) AS invoice_count, sum(rows - invoices) AS repeats_dropped,
    cast(if(sum(priced) > 0, sum(freight), NULL) AS DECIMAL(18, 2)) AS freightcost
FROM {{{changes}}}
GROUP BY vendornumber
"""


def maintain_vendor_freight(
    warehouse: Warehouse,
    invoices: DataFrame,
    table: str = FREIGHT_TABLE,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each vendor's deduplicated invoice count, dropped duplicate count and freight.

    Rows are deduplicated by vendor and invoice number, keeping the earliest arrival and breaking
    ties by lowest freight. That row may be processed last, which ``dropDuplicates`` cannot handle,
    so each batch's top-ranked row per invoice is stored in ``<table>_invoices``. A row without an
    invoice number always counts as a separate invoice.

    Each batch looks up only its own invoices in that table and appends per-vendor deltas to
    ``<table>_changes``. The output table is a view that sums those deltas.
    """
    state_table = f"{table}_invoices"
    changes = f"{table}_changes"
    vendor_bucket = hash_buckets(buckets, "vendornumber")
    stream = valid_invoices(invoices).select(
        "vendornumber",
        F.nullif("invoicenumber", F.lit("")).alias("invoicenumber"),
        F.lit(1).cast("long").alias("rows"),
        "arrived",
        "freight",
    )

    def merge_batch(transaction: Transaction, rows: DataFrame) -> None:
        incoming_df = materialize(_deduplicate_invoices(rows))
        existing_df = incoming_df.limit(0)
        if state_table in transaction:
            keys_df = distinct_keys_with_broadcast_hint(
                incoming_df.select(*_INVOICE_KEYS)
            )
            existing_df = _deduplicate_invoices(
                transaction.read(state_table).join(keys_df, _INVOICE_KEYS, "semi")
            )
        deltas_df = _to_signed_deltas(
            _deduplicate_invoices(existing_df.union(incoming_df)), 1
        ).union(_to_signed_deltas(existing_df, -1))
        upsert_merge_on_read(
            transaction,
            changes,
            _aggregate_by_vendor(deltas_df),
            vendor_bucket,
            _aggregate_by_vendor,
        )
        upsert_merge_on_read(
            transaction,
            state_table,
            incoming_df.dropna(subset=_INVOICE_KEYS),
            vendor_bucket,
            _deduplicate_invoices,
        )
        transaction.define(table, _CURRENT_TOTALS_SQL.format(changes=changes))

    return start_feed(warehouse, table, stream, merge_batch, every)


def _deduplicate_invoices(rows: DataFrame) -> DataFrame:
    """Keep the earliest row per invoice, and sum each vendor's unnumbered rows into one."""
    earliest = F.min(
        F.struct(F.isnull("arrived"), "arrived", F.isnull("freight"), "freight")
    )
    freight = F.when(F.isnull("invoicenumber"), F.sum("freight")).otherwise(
        earliest["freight"]
    )
    return rows.groupBy(*_INVOICE_KEYS).agg(
        F.sum("rows").alias("rows"),
        earliest["arrived"].alias("arrived"),
        as_money(freight).alias("freight"),
    )


def _to_signed_deltas(invoices_df: DataFrame, sign: int) -> DataFrame:
    """Convert deduplicated invoices to vendor total deltas. A ``sign`` of -1 retracts them."""
    measures = {
        "invoices": F.when(F.isnull("invoicenumber"), F.col("rows")).otherwise(1),
        "rows": F.col("rows"),
        "priced": F.isnotnull("freight").cast("long"),
        "freight": F.col("freight"),
    }
    return invoices_df.select(
        "vendornumber", *[(expr * sign).alias(name) for name, expr in measures.items()]
    )


def _aggregate_by_vendor(changes: DataFrame) -> DataFrame:
    return sum_by_key(changes, ["vendornumber"]).withColumn(
        "freight", as_money(F.col("freight"))
    )
