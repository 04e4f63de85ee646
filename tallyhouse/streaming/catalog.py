"""Registry of streaming jobs, for starting one by name from the command line or a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.raw import (
    INVOICES,
    PRICES,
    PURCHASES,
    RAW_TABLES,
    SALES,
    RawTable,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import alerts, freight, sales, summary
from tallyhouse.streaming.feeds import read_raw_stream

JOBS = {
    "summary": (summary.maintain_summary, RAW_TABLES),
    "weekly-sales": (sales.maintain_weekly_sales, [SALES]),
    "selling-spells": (sales.maintain_selling_spells, [SALES]),
    "freight": (freight.maintain_vendor_freight, [INVOICES]),
    "price-alerts": (alerts.raise_price_alerts, [PURCHASES, PRICES]),
}


def start_job(
    warehouse: Warehouse, name: str, folder: str, **options
) -> StreamingQuery:
    """Start a job on the Parquet files that arrive under ``<folder>/<raw table>``.

    The price list is a static table read from the warehouse. ``options`` are passed to the job.
    """

    def read_input(table: RawTable) -> DataFrame:
        if table is PRICES:
            return table.read_from(warehouse.snapshot())
        return read_raw_stream(warehouse.spark, f"{folder}/{table.name}", table)

    start_query, tables = JOBS[name]
    return start_query(warehouse, *map(read_input, tables), **options)
