"""Export a table as CSV files for other tools, and read such an export back.

An export consists of the ``part-<number>.csv`` files directly in its folder. New files are staged
first and then renamed into place, so a failed write job leaves the previous export intact.
"""

from __future__ import annotations

import csv
import io
import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
# Contains "complete", except while the folder may hold a mix of old and new export files.
STATUS_FILE = "_STATUS"

_COMPLETE_MARKER = b"complete\n"
_EXPORT_FILE_PATTERN = rf"part-[0-9]+\.csv|{STATUS_FILE}|_draft-[0-9a-f]+"
# Spark CSV options matching the loader's dialect: doubled quotes and no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame,
    path: str,
    inputs: Iterable[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> str:
    """Overwrite an export with UTF-8 CSV files, each with a header, and return its qualified path.

    Nulls and empty strings are both written as empty fields. Leftover files from a larger previous
    export are truncated to the header, not deleted. The folder is rejected if it holds anything but
    an export, or is inside one of the ``inputs``, where the next load would ingest it as new data.
    """
    spark = df.sparkSession
    target = files.qualify_path(spark, path)
    for folder in inputs:
        if f"{target}/".startswith(f"{files.qualify_path(spark, folder)}/"):
            raise ValueError(
                f"The export {path} would lie inside the input folder {folder}"
            )
    existing_parts = _parts(spark, target)
    status_path = f"{target}/{STATUS_FILE}"

    with files.draft_folder(spark, target) as staging_folder:
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
            staging_folder
        )
        staged_files = files.find_files(spark, staging_folder, ".csv")
        parts = {
            f"{target}/part-{n:05d}.csv": file.path
            for n, file in enumerate(staged_files)
        }
        files.write_bytes(spark, status_path, b"replacing\n")
        run_concurrently(
            spark, lambda part: files.publish(spark, parts[part], part), parts
        )
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    for stale_part in existing_parts - parts.keys():
        files.write_bytes(spark, stale_part, header.getvalue().encode())
    files.write_bytes(spark, status_path, _COMPLETE_MARKER)
    log.info("Exported to %s", target)
    return target


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a complete export with the given schema. Null and empty strings both become ''."""
    status_path = f"{path}/{STATUS_FILE}"
    if (
        not files.exists(spark, status_path)
        or files.read_bytes(spark, status_path) != _COMPLETE_MARKER
    ):
        raise FileNotFoundError(f"There is no complete export in {path}")
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, enforceSchema=False)
    return reader.csv(files.escape_glob(path), mode="FAILFAST").fillna("")


def _parts(spark: SparkSession, path: str) -> set[str]:
    """Return an export's part file paths. The status file identifies them as an export."""
    entries = files.list_folder(spark, path) if files.exists(spark, path) else []
    parts = {entry.path for entry in entries if entry.name.endswith(".csv")}
    has_status = any(entry.name == STATUS_FILE for entry in entries)
    if (parts and not has_status) or not all(
        re.fullmatch(_EXPORT_FILE_PATTERN, entry.name) for entry in entries
    ):
        raise FileExistsError(f"{path} holds something other than an export")
    return parts
