"""Helpers for unions and for joins on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join per-key aggregates onto a DataFrame whose join keys may be skewed.

    Spark broadcasts the aggregates if their measured size is small. Otherwise it splits a skewed
    key across tasks, but only if both sides come directly from a shuffle, and a plain join would
    reuse the aggregate's partitioning instead. A null-safe join requires its own partitioning,
    which keeps skew handling available. As a result, null keys also match each other.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
