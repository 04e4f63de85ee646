"""Incrementally ingest CSV files from a landing folder into a raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import (
    CsvFile,
    CsvFileError,
    clean_names,
    records_of,
    text_columns,
)
from tallyhouse.sources.upsert import append_batch
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feeds import FILES_PER_BATCH, start_feed

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def load_arriving_files(
    warehouse: Warehouse,
    folder: str,
    table: str,
    header: Sequence[str],
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each new ``.csv`` file's records as string columns named by the cleaned ``header``.

    The stream only discovers new files; the batch CSV reader parses them, splitting large ones
    across tasks. A mismatched header or malformed record fails the query, and nothing from that
    micro-batch is loaded until the file is fixed and the query is restarted.
    """
    spark = warehouse.spark
    columns = clean_names(header)

    def open_and_validate(path: str) -> CsvFile:
        csv_file = CsvFile.open(spark, path)
        if list(map(str.lower, csv_file.columns)) != list(map(str.lower, columns)):
            raise CsvFileError(path, f"the header is {csv_file.columns}, not {columns}")
        return csv_file

    def append_files(transaction: Transaction, batch_df: DataFrame) -> None:
        if csv_files := run_concurrently(
            spark, open_and_validate, [row.path for row in batch_df.collect()]
        ):
            observation = Observation()
            malformed_path = F.when(F.col("malformed"), F.col("path"))
            records = records_of(csv_files).observe(
                observation, F.min(malformed_path).alias("faulty")
            )
            append_batch(transaction, table, records.select(*text_columns(columns)))
            if observation.get["faulty"]:
                raise CsvFileError(
                    observation.get["faulty"], "it has a malformed record"
                )

    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        pathGlobFilter="*.[cC][sS][vV]", maxFilesPerTrigger=files_per_batch
    )
    paths = reader.load(str(folder)).filter("length > 0").select("path")
    return start_feed(warehouse, table, paths, append_files, every)
