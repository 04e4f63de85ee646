"""Locate a data directory's stored summary, so that reports can reuse it without rebuilding.

A warehouse stores its own summary. For a plain folder of Parquet tables, the summary is cached in
the application's work folder and rebuilt whenever a source table changes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.summary.build import (
    SUMMARY_TABLE,
    filter_profitable,
    read_summary,
    rebuild_summary,
)
from tallyhouse.session import get_work_folder
from tallyhouse.sources import files
from tallyhouse.sources.raw import RAW_TABLES, read_raw
from tallyhouse.sources.warehouse import Warehouse


def location_key(spark: SparkSession, data_dir: str) -> str:
    """Return a short hash of a data directory's fully qualified path."""
    return hashlib.sha256(files.qualify_path(spark, data_dir).encode()).hexdigest()[:16]


def output_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return the warehouse that stores tables derived from a data directory."""
    source_warehouse = Warehouse(spark, data_dir)
    if source_warehouse.table_names():
        return source_warehouse
    return Warehouse(
        spark, get_work_folder(spark, f"warehouse-{location_key(spark, data_dir)}")
    )


def ensure_summary_warehouse(
    spark: SparkSession, data_dir: str, rebuild: bool = False
) -> Warehouse:
    """Return the ``output_warehouse``, rebuilding its summary on request or if missing or stale."""
    warehouse = output_warehouse(spark, data_dir)
    snapshot = warehouse.snapshot()
    is_source_warehouse = warehouse.root == files.qualify_path(spark, data_dir)
    fingerprint = None if is_source_warehouse else _fingerprint(spark, data_dir)
    if (
        rebuild
        or SUMMARY_TABLE not in snapshot
        or snapshot.table(SUMMARY_TABLE).source != fingerprint
    ):
        raw_dfs = read_raw(spark, data_dir, *RAW_TABLES)
        rebuild_summary(
            warehouse, raw=raw_dfs, source=fingerprint, mergeable=is_source_warehouse
        )
    return warehouse


def load_stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rows of a data directory's stored summary."""
    return read_summary(ensure_summary_warehouse(spark, data_dir))


def load_profitable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profitable rows of a data directory's stored summary."""
    return filter_profitable(load_stored_summary(spark, data_dir))


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    return ", ".join(
        files.fingerprint_path(spark, table.parquet_path(data_dir))
        for table in RAW_TABLES
    )
