"""Mergeable aggregates that roll up from line items to tasks, batches and stored totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_GROUPS = 1024


def sum_by_key(
    df: DataFrame, keys: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    """Sum all non-key columns per key, preserving their names and types.

    Columns in ``latest`` use the maximum instead. A sum is null if all its inputs are null.
    """
    aggs = [
        (F.max if name in latest else F.sum)(name).cast(data_type).alias(name)
        for name, data_type in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs)


def task_group() -> Column:
    """Return a grouping key for merging sketches in two stages: per task group, then globally.

    Each task still builds a single sketch, but no single task has to merge all of them.
    """
    return (F.spark_partition_id() % TASK_GROUPS).alias("task_group")
