"""Incrementally update the summary from streams of purchases, sales and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.summary.build import SUMMARY_TABLE
from tallyhouse.plans.summary.incremental import merge_lines
from tallyhouse.plans.summary.ledger import ledger_lines
from tallyhouse.sources.upsert import DEFAULT_BUCKETS
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feeds import start_feed


def maintain_summary(
    warehouse: Warehouse,
    purchases: DataFrame,
    prices: DataFrame,
    sales: DataFrame,
    invoices: DataFrame,
    table: str = SUMMARY_TABLE,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch into the stored summary, so it reflects all rows processed so far.

    The three streams are unioned, so each batch advances all of them in a single commit.
    ``prices`` only initializes a new summary; an existing summary keeps its current price list.
    """

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        merge_lines(transaction, batch_df, prices, table, buckets)

    return start_feed(
        warehouse, table, ledger_lines(purchases, sales, invoices), merge_batch, every
    )
