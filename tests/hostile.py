"""Synthetic adversarial raw tables with a high rate of edge cases.

The data is skewed, with a third of the rows on one product. Low cardinality produces many ties, and
nulls, unparseable text, returns, inconsistently formatted keys and duplicate rows are all common.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.raw import RAW_TABLES

_EDGE_CASE_NAMES = [None, "", " ", "Other Vendors", "ACME", "Acme", " Acme ", "Acme\t"]
_EDGE_CASE_NAMES += ['A "B", C\nD', "É", "🍷"]
_UNPARSEABLE_VALUES = [None, "", " ", "n/a", "1,200", "$5", "NaN", "9" * 25]


def write_tables(output_dir: Path, table_rows: list[list[tuple]]) -> str:
    """Write the four raw tables as Parquet files, and return the output directory."""
    for table, rows in zip(RAW_TABLES, table_rows):
        records = [dict(zip(table.columns, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def generate_adversarial_rows(seed: int = 0) -> list[list[tuple]]:
    """Generate rows for the purchases, prices, sales and invoices tables."""
    rng = random.Random(seed)

    def maybe_corrupt(text: str, *variants: str) -> str | None:
        roll = rng.random()
        return (
            text
            if roll > 0.12
            else rng.choice(_UNPARSEABLE_VALUES if roll < 0.06 else variants)
        )

    def fuzz_integer(value: int) -> str | None:
        return maybe_corrupt(
            str(value), f"0{value}", f" {value}\t", f"+{value}", f"{value}.0"
        )

    def fuzz_amount(*choices: float) -> str | None:
        value = rng.choice(choices)
        return maybe_corrupt(
            f"{value:.2f}", f"{value + 0.005:.3f}", f"{value}e0", f"-{value}", "0.004"
        )

    def sample_product() -> tuple[int, int]:
        brand = 1 if rng.random() < 1 / 3 else rng.randrange(1, 300)
        return brand % 37 + (rng.random() < 0.1), brand

    def fuzz_name(key: int, default: str) -> str | None:
        return (
            rng.choice(_EDGE_CASE_NAMES)
            if key % 4 == 0 and rng.random() < 0.3
            else default
        )

    def sample_times() -> tuple[str | None, datetime | None]:
        event_date = date(2024, 1, 1) + timedelta(rng.randrange(366))
        arrived = datetime.combine(event_date, time()) + timedelta(
            rng.choice([0, 1, 1, 7, 8, 90])
        )
        raw_date = maybe_corrupt(
            str(event_date),
            "1900-01-01",
            "2024-02-30",
            f"{event_date} 00:00",
            "2031-12-31",
        )
        return raw_date, rng.choice([arrived] * 9 + [None, datetime(2025, 1, 1)])

    purchases, sales = [], []
    for _ in range(1500):
        (vendor, brand), units = sample_product(), rng.choice(
            [-2, 0, 1, 1, 2, 3, 6, 12]
        )
        unit_cost = rng.choice([1 + brand % 3] * 9 + [0.5])
        keys = (
            fuzz_integer(vendor),
            fuzz_name(vendor, f"V{vendor}"),
            fuzz_integer(brand),
            fuzz_name(brand, f"D{brand}"),
        )
        line_total = fuzz_amount(units * unit_cost, units * unit_cost * 0.75)
        purchases.append(
            (
                *keys,
                fuzz_amount(unit_cost),
                fuzz_integer(units),
                line_total,
                *sample_times(),
            )
        )
    for _ in range(2000):
        (vendor, brand), units = sample_product(), rng.choice([-1, 0, 1, 1, 2, 4])
        measures = (
            fuzz_integer(units),
            fuzz_amount(units * 8, units * 4),
            fuzz_amount(4, 8),
            fuzz_amount(0, 0.11),
        )
        sales.append(
            (
                fuzz_integer(vendor),
                fuzz_integer(brand),
                *measures,
                fuzz_integer(1),
                *sample_times(),
            )
        )
    prices = [
        (
            fuzz_integer(brand),
            fuzz_amount(2, 8),
            rng.choice(["750", "750", "0750", "Unknown", None]),
        )
        for brand in [*range(1, 290), *range(1, 30), 1, 1]
    ]
    invoice_numbers = [None, "", "F-1", "f-1", "F-2", "F-2 "]
    invoices = [
        (
            fuzz_integer(rng.randrange(45)),
            fuzz_amount(0, 0.01, 7.77, -20),
            rng.choice(invoice_numbers),
            *sample_times(),
        )
        for _ in range(200)
    ]
    tables = purchases, prices, sales, invoices
    return [rows + rng.sample(rows, len(rows) // 20) for rows in tables]
