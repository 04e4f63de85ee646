"""Stream files from a folder, and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import checked_arithmetic
from tallyhouse.sources.raw import RawTable
from tallyhouse.sources.warehouse import Transaction, Warehouse, check_table_name

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1_000


def read_raw_stream(
    spark: SparkSession,
    folder: str,
    table: RawTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a stream of Parquet files arriving in a folder or its subfolders."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder), recursiveFileLookup=True)


def start_feed(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start processing a stream's micro-batches, resuming from the named feed's checkpoint.

    The query triggers at an interval such as ``every="5 minutes"``, or by default processes all
    available data and stops. Spark replays a batch if it was interrupted before committing it. The
    batch ID is committed atomically with the table changes, so a replay is detected and skipped.
    """
    feed = check_table_name(name)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with checked_arithmetic(
            batch_df.sparkSession
        ), warehouse.transaction() as transaction:
            if transaction.has_batch(feed, batch_id):
                log.info(
                    "Skipping batch %d of %s: it is already applied", batch_id, feed
                )
                return
            process_batch(transaction, batch_df)
            transaction.record_batch(feed, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.root}/_feeds/{feed}")
        .trigger(**trigger)
        .start()
    )
