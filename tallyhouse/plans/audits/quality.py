"""Data quality profiling: how many values in each raw numeric and date column can be parsed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY, coalesce_zero
from tallyhouse.functions.parsing import read_cents, read_date, read_integer
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.raw import DATE, INTEGER, RawTable


def quality_profile(tables: Iterable[tuple[RawTable, DataFrame]]) -> DataFrame:
    """Count the null, empty, parseable, malformed, negative and distinct values per column.

    Each table is scanned once. Identical strings are grouped first, so each is parsed only once.
    """
    return union_by_name(_profile_table(table, df) for table, df in tables)


def _profile_table(table: RawTable, df: DataFrame) -> DataFrame:
    names = [
        name for name, dtype in table.columns.items() if dtype in (INTEGER, MONEY, DATE)
    ]
    position, text, value, state = map(F.col, ["position", "text", "value", "state"])

    def has_type(*dtypes) -> Column:
        return position.isin(
            [i for i, name in enumerate(names) if table.columns[name] in dtypes]
        )

    # Parse money to cents and dates to epoch days so that all columns share one value type.
    parsed_value = (
        F.when(has_type(INTEGER), read_integer(text))
        .when(has_type(MONEY), read_cents(text))
        .otherwise(F.unix_date(read_date(text)))
    )
    parse_state = (
        F.when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(value.isNull(), "malformed")
        .otherwise("readable")
    )
    value_counts_df = (
        df.select(F.posexplode(F.array(*names)).alias("position", "text"))
        .groupBy(position, text)
        .count()
        .withColumn("value", parsed_value)
        .groupBy(position, parse_state.alias("state"), value)
        .agg(F.sum("count").alias("rows"))
    )

    conditions = {"row": F.lit(True)}
    conditions |= {
        name: state == name for name in ("null", "empty", "readable", "malformed")
    }
    conditions |= {"negative": has_type(INTEGER, MONEY) & (value < 0)}
    counts = {
        name: coalesce_zero(F.sum(F.when(cond, F.col("rows"))))
        for name, cond in conditions.items()
    }
    counts |= {"distinct": F.count(value)}
    all_positions_df = df.sparkSession.range(len(names), numPartitions=1).toDF(
        "position"
    )
    return (
        union_by_name([value_counts_df, all_positions_df])
        .groupBy(
            F.lit(table.name).alias("table_name"),
            F.lit(names)[position].alias("column_name"),
        )
        .agg(*[count.alias(f"{name}_count") for name, count in counts.items()])
    )
