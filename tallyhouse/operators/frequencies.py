"""Value frequencies for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` of each non-null ``category`` per column in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category").dropna()
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("row_count")
    )


def most_frequent(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return each column's most frequent values, with their rank in ``place``.

    Ties are broken by ascending value. Spark applies the limit in each task before the shuffle, so
    no task ranks an entire column.
    """
    window = Window.partitionBy("column_name").orderBy(F.desc("row_count"), "category")
    return (
        value_counts(df, columns)
        .select(
            "column_name",
            F.row_number().over(window).alias("place"),
            "category",
            "row_count",
        )
        .filter(F.col("place") <= limit)
    )
