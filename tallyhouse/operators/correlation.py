"""Pairwise Pearson correlation across multiple columns."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.series import numeric_columns
from tallyhouse.operators.sums import sum_by_key

# Variation below this fraction of a column's sum of squares is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-11


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    means: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute ``r`` for every ordered pair of columns, using rows where both have a value.

    ``r`` is null if either column is constant or fewer than two such rows exist. Columns are
    mean-centred to preserve precision for large values, which costs an extra scan unless ``means``
    is provided. Each task pre-aggregates its rows to a few sums per pair to keep the shuffle small.
    """
    names = list(numeric_columns(df) if columns is None else columns)
    value_cols = [F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in names]
    col_means = (
        map(means.get, names) if means else df.select(*map(F.avg, value_cols)).first()
    )
    centred_df = df.select(
        [col - (mean or 0.0) for col, mean in zip(value_cols, col_means)]
    )

    all_pairs_df = df.sparkSession.range(len(names) ** 2, numPartitions=1).toDF("pair")
    sums_df = sum_by_key(
        union_by_name([_pair_sums(centred_df), all_pairs_df]), ["pair"]
    )
    co_moment = F.col("ab") - F.try_divide(F.col("a") * F.col("b"), "rows")
    r = F.try_divide(co_moment, _centred_norm("a") * _centred_norm("b"))

    # Only the upper triangle is computed; mirroring it makes the matrix exactly symmetric.
    index_a = F.floor(F.col("pair") / len(names))
    index_b = F.col("pair") % len(names)
    name_pair = F.array(F.lit(names)[index_a], F.lit(names)[index_b])
    cells_df = sums_df.filter(index_a <= index_b).select(
        F.explode(F.array_distinct(F.array(name_pair, F.reverse(name_pair)))).alias(
            "named"
        ),
        F.when((index_a == index_b) | (F.abs(r) > 1), F.signum(r))
        .otherwise(r)
        .alias("r"),
    )
    return cells_df.select(
        cells_df.named[0].alias("column_a"), cells_df.named[1].alias("column_b"), "r"
    )


def _pair_sums(df: DataFrame) -> DataFrame:
    """Compute partial aggregates per partition and ``pair`` of columns (a, b).

    These are the count, sums, sums of squares and sum of products over rows where both have values.
    """
    num_cols = len(df.columns)
    stat_names = ["rows", "a", "b", "aa", "bb", "ab"]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, num_cols, num_cols))
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            valid_mask = 1.0 - np.isnan(values)
            values = np.nan_to_num(values)
            counts += valid_mask @ valid_mask.T
            sums += values @ valid_mask.T
            squares += values**2 @ valid_mask.T
            products += values @ values.T
        totals = counts, sums, sums.T, squares, squares.T, products
        yield pa.record_batch(
            [np.arange(num_cols**2), *map(np.ravel, totals)], ["pair", *stat_names]
        )

    schema = ", ".join(["pair long", *(f"{name} double" for name in stat_names)])
    return df.toDF(*(f"column_{i}" for i in range(num_cols))).mapInArrow(
        sum_partition, schema
    )


def _centred_norm(side: str) -> Column:
    sum_squares = F.col(side * 2)
    variation = sum_squares - F.try_divide(F.col(side) * F.col(side), "rows")
    return F.sqrt(F.when(variation > sum_squares * _ROUNDING_TOLERANCE, variation))
