"""Schemas, parsing rules and readers for the four raw tables.

Raw tables have no primary keys. Any value can be null or unparseable, and rows can be duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.money import MONEY
from tallyhouse.functions.parsing import read_as, read_cents
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Snapshot, Warehouse

INTEGER = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class MissingColumnError(LookupError):
    """Raised when a raw table is missing a column that the summary requires."""


@dataclass(frozen=True)
class RawTable:
    """A raw table's definition: its names and the parsed type of each column."""

    name: str
    file_stem: str
    required: Mapping[str, DataType]
    optional: Mapping[str, DataType] = field(default_factory=dict)

    @property
    def names(self) -> set[str]:
        return {self.name, self.file_stem}

    @property
    def columns(self) -> dict[str, DataType]:
        return {**self.required, **self.optional}

    @property
    def schema(self) -> StructType:
        """The storage schema: all strings, except for the arrival timestamp."""
        return StructType(
            [
                StructField(name, TIMESTAMP if data_type == TIMESTAMP else TEXT)
                for name, data_type in self.columns.items()
            ]
        )

    def value(self, column: str) -> Column:
        """Parse a column to its declared type, keeping its name. Unparseable values become null."""
        return read_as(F.col(column), self.columns[column]).alias(column)

    def cents(self, column: str) -> Column:
        """Parse an amount column to integer cents, aliased as ``<column>_cents``."""
        return read_cents(F.col(column)).alias(f"{column}_cents")

    def missing_from(self, column_names: Iterable[str]) -> list[str]:
        """Return the required columns missing from ``column_names``, ignoring case."""
        present = {name.lower() for name in column_names}
        return [name for name in self.required if name not in present]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast this table's columns by name, ignoring case, order and extra columns.

        An optional column may be spelled with underscores (``Sales_Date``), and is null if absent.
        """
        if missing := self.missing_from(df.columns):
            raise MissingColumnError(
                f"Table {self.name} lacks the columns {', '.join(missing)}"
            )
        column_map = {name.lower().replace("_", ""): name for name in df.columns}
        column_map |= {name.lower(): name for name in df.columns}
        return df.select(
            [
                (
                    F.col(column_map[column.name])
                    if column.name in column_map
                    else F.lit(None)
                )
                .cast(column.dataType)
                .alias(column.name)
                for column in self.schema
            ]
        )

    def parquet_path(self, folder: str) -> str:
        """Return this table's path in a folder of Parquet tables."""
        return f"{folder}/{self.name}.parquet"

    def read_from(self, snapshot: Snapshot) -> DataFrame:
        """Read this table from a warehouse snapshot, by table name or CSV file stem."""
        if len(self.names & snapshot.tables.keys()) > 1:
            raise ValueError(
                f"{snapshot.root} has both {self.name} and {self.file_stem}"
            )
        return self.conform(
            snapshot.read(self.name if self.name in snapshot else self.file_stem)
        )


PURCHASES = RawTable(
    name="purchases",
    file_stem="purchases",
    required={
        "vendornumber": INTEGER,
        "vendorname": TEXT,
        "brand": INTEGER,
        "description": TEXT,
        "purchaseprice": MONEY,
        "quantity": INTEGER,
        "dollars": MONEY,
    },
    optional={"receivingdate": DATE, "arrived": TIMESTAMP},
)
PRICES = RawTable(
    name="purchase_prices",
    file_stem="purchase_prices",
    required={"brand": INTEGER, "price": MONEY, "volume": INTEGER},
)
SALES = RawTable(
    name="store_sales",
    file_stem="sales",
    required={
        "vendorno": INTEGER,
        "brand": INTEGER,
        "salesquantity": INTEGER,
        "salesdollars": MONEY,
        "salesprice": MONEY,
        "excisetax": MONEY,
    },
    optional={"store": INTEGER, "salesdate": DATE, "arrived": TIMESTAMP},
)
INVOICES = RawTable(
    name="vendor_invoice",
    file_stem="vendor_invoice",
    required={"vendornumber": INTEGER, "freight": MONEY},
    optional={"invoicenumber": TEXT, "invoicedate": DATE, "arrived": TIMESTAMP},
)
RAW_TABLES = (PURCHASES, PRICES, SALES, INVOICES)


def read_raw(spark: SparkSession, data_dir: str, *tables: RawTable) -> list[DataFrame]:
    """Read raw tables from a warehouse, or from a folder that holds ``<table>.parquet``."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.tables:
        return [table.read_from(snapshot) for table in tables]
    paths = [files.escape_glob(table.parquet_path(data_dir)) for table in tables]
    raw_dfs = run_concurrently(spark, lambda path: spark.read.parquet(path), paths)
    return [table.conform(df) for table, df in zip(tables, raw_dfs)]
