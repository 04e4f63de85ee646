"""The command line: load files, keep the summary current, and report or publish results."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.catalog import named_queries
from tallyhouse.plans.loading import loader, validation
from tallyhouse.plans.loading.ingest import ingest_and_summarize
from tallyhouse.plans.loading.price_list import merge_price_file
from tallyhouse.plans.loading.quarantine import load_with_quarantine
from tallyhouse.plans.reports.full_report import write_report
from tallyhouse.plans.summary import incremental
from tallyhouse.plans.summary.build import SUMMARY_TABLE, read_summary, rebuild_summary
from tallyhouse.session import build_session
from tallyhouse.sources.csv_export import export_csv
from tallyhouse.sources.database import BATCH_SIZE, Database
from tallyhouse.sources.raw import INVOICES, PRICES, PURCHASES, SALES, read_raw
from tallyhouse.sources.upsert import DEFAULT_BUCKETS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.catalog import JOBS, start_job
from tallyhouse.streaming.csv_load import load_arriving_files

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success and 1 on a failure, which is logged."""
    arguments = _build_parser().parse_args(argv)
    _configure_logging(arguments.log_level, arguments.log_file)
    try:
        spark = None if arguments.run is queries else build_session(arguments.master)
        return arguments.run(spark, arguments) or 0
    except Exception:
        log.exception("The command %s failed", arguments.command)
        return 1


def ingest(spark: SparkSession, given: Arguments) -> None:
    """Load the CSV files directly inside the folders, then rebuild the summary."""
    warehouse = Warehouse(spark, given.warehouse)
    ingest_and_summarize(
        warehouse,
        given.folders,
        given.extension,
        given.types,
        given.encoding,
        given.table,
    )


def load_tree(spark: SparkSession, given: Arguments) -> None:
    """Load the CSV files at any depth under a folder."""
    warehouse = Warehouse(spark, given.warehouse)
    loader.load_tree(
        warehouse, given.root, given.extension, given.types, given.encoding
    )


def load_damaged(spark: SparkSession, given: Arguments) -> None:
    """Load a file's sound records, and keep its malformed ones in a quarantine table."""
    load_with_quarantine(Warehouse(spark, given.warehouse), given.file, given.encoding)


def merge_prices(spark: SparkSession, given: Arguments) -> None:
    """Merge a partial, newer price list into the stored one."""
    merge_price_file(Warehouse(spark, given.warehouse), given.file)


def validate(spark: SparkSession, given: Arguments) -> int:
    """Check the CSV files under a folder without loading them; fail if any is rejected."""
    findings = validation.validate_files(
        spark, given.root, given.extension, given.encoding
    )
    _output_result(findings.orderBy("file_path"), given)
    return 0 if findings.filter("status = 'rejected'").isEmpty() else 1


def summarize(spark: SparkSession, given: Arguments) -> None:
    """Rebuild the summary from the loaded tables."""
    rebuild_summary(Warehouse(spark, given.warehouse), given.table)


def merge_delivery(spark: SparkSession, given: Arguments) -> None:
    """Merge a folder of new purchases, sales and invoices into the summary, exactly once."""
    warehouse = Warehouse(spark, given.warehouse)
    purchases, sales, invoices = read_raw(spark, given.data, PURCHASES, SALES, INVOICES)
    prices = PRICES.read_from(warehouse.snapshot())
    incremental.merge_delivery(
        warehouse,
        given.number,
        purchases,
        prices,
        sales,
        invoices,
        given.table,
        given.buckets,
    )


def reprice(spark: SparkSession, given: Arguments) -> None:
    """Bring a merged or streamed summary up to date with the stored price list."""
    warehouse = Warehouse(spark, given.warehouse)
    incremental.reprice_summary(
        warehouse, PRICES.read_from(warehouse.snapshot()), given.table
    )


def watch(spark: SparkSession, given: Arguments) -> None:
    """Keep a streaming job's tables current with the Parquet files that arrive in a folder."""
    options = {"every": given.every} | (
        {"buckets": given.buckets} if given.buckets else {}
    )
    warehouse = Warehouse(spark, given.warehouse)
    start_job(warehouse, given.job, given.folder, **options).awaitTermination()


def watch_csv(spark: SparkSession, given: Arguments) -> None:
    """Append each CSV file that arrives in a folder to a table."""
    warehouse = Warehouse(spark, given.warehouse)
    feed = load_arriving_files(
        warehouse, given.folder, given.name, given.header, given.every
    )
    feed.awaitTermination()


def report(spark: SparkSession, given: Arguments) -> None:
    """Write every profile and report table, and print the headline figures."""
    headline = write_report(
        Warehouse(spark, given.warehouse), given.output, given.table
    )
    headline.show(truncate=False, vertical=True)


def export(spark: SparkSession, given: Arguments) -> None:
    """Export the summary as CSV, to a folder that no table was loaded from."""
    warehouse = Warehouse(spark, given.warehouse)
    sources = [table.source for table in warehouse.snapshot().tables.values()]
    inputs = {
        source.rpartition("/")[0] for source in sources if source and "/" in source
    }
    print(export_csv(read_summary(warehouse, given.table), given.output, inputs))


def publish(spark: SparkSession, given: Arguments) -> None:
    """Replace a table of a relational database by the stored one, by default the summary."""
    rows = Warehouse(spark, given.warehouse).read(given.table)
    _create_database(spark, given).replace(given.table, rows, given.batch_size)


def fetch(spark: SparkSession, given: Arguments) -> None:
    """Replace a stored table by the one of that name in a relational database."""
    rows = _create_database(spark, given).read(given.name, given.split_by)
    with Warehouse(spark, given.warehouse).transaction() as transaction:
        transaction.replace(given.name, rows)


def query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query on a warehouse or on a folder of Parquet tables."""
    options = {"as_of": given.as_of} if given.as_of else {}
    _output_result(named_queries()[given.name](spark, given.data, **options), given)


def queries(_spark: None, _given: Arguments) -> None:
    """List the named queries with what each returns."""
    for name, function in named_queries().items():
        print(f"{name:30}{function.__doc__.splitlines()[0]}")


def sql(spark: SparkSession, given: Arguments) -> None:
    """Run a Spark SQL statement over the stored tables."""
    _output_result(Warehouse(spark, given.warehouse).sql(given.statement), given)


def tables(spark: SparkSession, given: Arguments) -> None:
    """List the stored tables with their source files, columns and sizes."""
    measured = validation.measure_tables(Warehouse(spark, given.warehouse))
    _output_result(measured.orderBy("table_name"), given)


def compact(spark: SparkSession, given: Arguments) -> None:
    """Gather the small files of appended tables, and print the folders that are no longer used."""
    warehouse = Warehouse(spark, given.warehouse)
    for name in warehouse.table_names():
        warehouse.compact(name)
    print(*warehouse.unused_folders(), sep="\n")


def _create_database(spark: SparkSession, given: Arguments) -> Database:
    properties = json.loads(given.properties.read_text()) if given.properties else {}
    return Database(spark, given.url, properties, given.connections)


def _output_result(result: DataFrame, given: Arguments) -> None:
    if given.csv:
        print(export_csv(result, given.csv))
    else:
        result.show(given.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--log-file", type=Path, help="also append the log to this file"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING"]
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Command, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=options, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    groups = [argparse.ArgumentParser(add_help=False) for _ in range(8)]
    stored, summary, finding, reading, typing, watching, database, result = groups
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    summary.add_argument(
        "--table", default=SUMMARY_TABLE, help="name of the summary table"
    )
    finding.add_argument(
        "--extension", default=".csv", help="ending of the files, in any case"
    )
    reading.add_argument("--encoding", default="UTF-8")
    typing.add_argument(
        "--types",
        type=json.loads,
        help='column types per table, as in {"stock": ["int", "date"]}',
    )
    watching.add_argument(
        "--every", help='keep running, as in "5 minutes"; else stop when done'
    )
    database.add_argument(
        "url", help="JDBC URL; the database's jar must be on Spark's class path"
    )
    database.add_argument(
        "--properties", type=Path, help="JSON file with user, password, etc."
    )
    database.add_argument("--connections", type=int, default=Database.connections)
    result.add_argument("--rows", type=int, default=50, help="how many rows to print")
    result.add_argument(
        "--csv", help="write all rows to this folder instead of printing some"
    )

    add(ingest, stored, summary, finding, reading, typing).add_argument(
        "folders", nargs="+"
    )
    add(load_tree, stored, finding, reading, typing).add_argument("root")
    add(load_damaged, stored, reading).add_argument("file")
    add(merge_prices, stored).add_argument("file")
    add(validate, finding, reading, result).add_argument("root")
    add(summarize, stored, summary)
    add(reprice, stored, summary)
    add(report, stored, summary).add_argument("output")
    add(export, stored, summary).add_argument("output")
    add(publish, stored, summary, database).add_argument(
        "--batch-size", type=int, default=BATCH_SIZE
    )
    add(sql, stored, result).add_argument("statement")
    add(tables, stored, result)
    add(compact, stored)

    fetching = add(fetch, stored, database)
    fetching.add_argument("name", help="name of the table")
    fetching.add_argument(
        "split_by", help="a column of numbers by which to read in parallel"
    )

    merging = add(merge_delivery, stored, summary)
    merging.add_argument(
        "number", type=int, help="a delivery with a known number is skipped"
    )
    merging.add_argument("data")
    merging.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="parts of the table"
    )

    streaming = add(watch, stored, watching)
    streaming.add_argument("job", choices=JOBS)
    streaming.add_argument(
        "folder", help="it has a subfolder for each raw table that streams in"
    )
    streaming.add_argument(
        "--buckets", type=int, help="for summary, selling-spells and freight"
    )

    appending = add(watch_csv, stored, watching)
    appending.add_argument("folder")
    appending.add_argument("name", help="name of the table")
    appending.add_argument(
        "header", nargs="+", help="the column names that every file must have"
    )

    add(queries)
    querying = add(query, result)
    querying.add_argument(
        "name", choices=named_queries(), metavar="name", help="see 'queries'"
    )
    querying.add_argument("data")
    querying.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day of a forecast, stock ageing or close",
    )
    return parser


def _configure_logging(level: str, file: Path | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if file:
        file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(file, encoding="utf-8"))
    layout = logging.Formatter("{asctime} {levelname} {name}: {message}", style="{")
    for handler in handlers:
        handler.setFormatter(layout)
    library = logging.getLogger("tallyhouse")
    library.handlers = handlers
    library.setLevel(level)
