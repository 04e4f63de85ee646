"""The main job: ingest folders of CSV files and rebuild the stored summary."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.plans.loading.loader import ColumnTypes, load_folders
from tallyhouse.plans.summary.build import SUMMARY_TABLE, rebuild_summary
from tallyhouse.sources.warehouse import Warehouse


def ingest_and_summarize(
    warehouse: Warehouse,
    folders: Iterable[str],
    extension: str = ".csv",
    column_types: ColumnTypes | None = None,
    encoding: str = "UTF-8",
    table: str = SUMMARY_TABLE,
) -> DataFrame:
    """Load the files in ``folders`` into tables, then rebuild and return the summary.

    The summary requires ``purchases``, ``purchase_prices``, ``sales`` and ``vendor_invoice``, from
    this run or a previous one. If a table or column is missing, the job fails after the load and
    keeps the previous summary. The job is idempotent and safe to rerun after an interruption.
    """
    load_folders(warehouse, folders, extension, column_types, encoding)
    return rebuild_summary(warehouse, table)
