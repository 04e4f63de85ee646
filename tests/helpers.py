"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import reduce
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.money import MONEY
from tallyhouse.plans.summary.build import SUMMARY_SCHEMA
from tallyhouse.sources.raw import RawTable

_SPARK_TYPES = {"varchar": "string", "integer": "int"}
_QUADRATURE = np.polynomial.legendre.leggauss(400)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows of values, filling missing trailing columns with null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_df(
    spark: SparkSession, table: RawTable, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame for one of the four raw tables from its leading column values."""
    return make_df(spark, table.schema, rows)


def make_summary_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a summary DataFrame by applying each dict of overrides to a profitable default row."""
    defaults = {field.name: 1 for field in SUMMARY_SCHEMA} | {
        "vendorname": "V",
        "description": "D",
    }
    values = [
        [
            (
                Decimal(str(record[field.name]))
                if field.dataType == MONEY
                else record[field.name]
            )
            for field in SUMMARY_SCHEMA
        ]
        for record in (defaults | row for row in rows)
    ]
    return make_df(spark, SUMMARY_SCHEMA, values)


def replicate_with_skew(df: DataFrame) -> DataFrame:
    """Replicate rows across skewed partitions, so merging their moments incurs rounding error."""
    explode_exprs = [
        F.explode(F.sequence(F.lit(1), F.lit(count))) for count in (3, 7, 11, 49)
    ]
    replicated_dfs = [
        df.withColumn("copy", expr).drop("copy") for expr in explode_exprs
    ]
    return reduce(lambda left, right: left.union(right), replicated_dfs)


def evaluate(
    spark: SparkSession, schema: str, rows: Iterable, expression: Column
) -> list:
    """Evaluate an expression for each row, in input order. Single-column rows may be scalars."""
    indexed_rows = [
        (i, *(row if isinstance(row, tuple) else (row,))) for i, row in enumerate(rows)
    ]
    df = make_df(spark, f"position int, {schema}", indexed_rows).repartition(2)
    return [value for _, value in sorted(df.select("position", expression).collect())]


def to_decimals(*amounts: object) -> list[Decimal | None]:
    """Convert amounts to decimals for comparison with Spark results."""
    return [None if amount is None else Decimal(str(amount)) for amount in amounts]


def t_tail(t: float, dof: float) -> float:
    """Compute the two-sided tail probability of Student's t by Gauss-Legendre quadrature."""
    nodes, weights = _QUADRATURE
    u = (nodes + 1) / 2
    x = abs(t) + (u / (1 - u)) ** 2
    jacobian = 2 * u / (1 - u) ** 3
    log_scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    density = np.exp(log_scale - (dof + 1) / 2 * np.log1p(x * x / dof))
    return float(np.sum(weights * density * jacobian) / math.sqrt(dof * math.pi))


def write_file(path: Path, text: str, encoding: str = "utf-8") -> str:
    """Write text without newline translation, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, rel=1e-9
) -> None:
    """Assert that rows match in any order: doubles within a tolerance, other values exactly."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_match(a, b, rel)
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, relation.types))
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        assert_rows_equal(df, relation.fetchall())


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (2, v) if v is not None and not isinstance(v, float) else (0, 0) for v in row
    ]
    float_keys = [(1, v) if isinstance(v, float) else (0, 0) for v in row]
    return exact_keys, float_keys


def _rows_match(left: tuple, right: tuple, rel: float) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=rel, abs_tol=1e-13)
            if isinstance(a, float) and isinstance(b, (float, int))
            else a == b
        )
        for a, b in zip(left, right)
    )
