"""Load the valid records of a CSV file and quarantine the malformed ones."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from tallyhouse.plans.loading.loader import LoadedTable
from tallyhouse.sources.csv_files import CsvFile, text_columns
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_with_quarantine(
    warehouse: Warehouse, path: str, encoding: str = "UTF-8"
) -> tuple[LoadedTable, LoadedTable]:
    """Overwrite the file's ``<stem>`` and ``<stem>_quarantine`` tables in one transaction.

    Each record is written to exactly one table. Malformed records are stored in full with their
    ``source_path``, both as text (``rejected_record``) and as raw bytes (``rejected_bytes``) in
    case of encoding errors. Unparseable numbers do not make a record malformed.
    """
    source = CsvFile.open(warehouse.spark, path, encoding)
    file = source.file
    records = source.records()
    is_malformed = F.col("malformed")
    bad_records = records.filter(is_malformed).select("path", "record", "bytes")
    outputs = {
        file.stem: records.filter(~is_malformed).select(*text_columns(source.columns)),
        f"{file.stem}_quarantine": bad_records.toDF(
            "source_path", "rejected_record", "rejected_bytes"
        ),
    }
    with warehouse.transaction() as transaction:
        counts = transaction.replace_all(outputs, file.path)
    valid, rejected = (
        LoadedTable(name, file.path, count) for name, count in zip(outputs, counts)
    )
    if rejected.row_count:
        log.warning(
            "Set %d records of %s aside in %s", rejected.row_count, path, rejected.name
        )
    return valid, rejected
