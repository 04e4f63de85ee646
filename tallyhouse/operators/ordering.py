"""Row numbers, top-N and running totals without sorting a whole table or group in one task.

Rows are split into contiguous slices of the sort order. Each slice is numbered or summed
independently, then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialize

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def row_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def top_n(df: DataFrame, n: int, order: Order) -> DataFrame:
    """Return the first ``n`` rows in sort order, with a one-based ``place`` column prepended.

    Each task retains at most ``n`` rows.
    """
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.select((row_in_partition() + 1).cast("int").alias("place"), "*")


def with_row_number(df: DataFrame, order: Order) -> DataFrame:
    """Prepend ``place``, a unique, consecutive, one-based row number in the given sort order."""
    # Salt with the source partition ID so that large groups of tied rows are also split up.
    salted_df = df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    sorted_df = salted_df.repartitionByRange(
        *order, _SLICE_COLUMN
    ).sortWithinPartitions(*order)
    sliced_df = materialize(
        sorted_df.withColumns(
            {_SLICE_COLUMN: F.spark_partition_id(), "_row": row_in_partition()}
        )
    )
    first_row_number = (
        _slice_offset(dict(sliced_df.groupBy(_SLICE_COLUMN).count().collect())) + 1
    )
    return sliced_df.select(
        (first_row_number + F.col("_row")).alias("place"), "*"
    ).drop(_SLICE_COLUMN, "_row")


def running_totals(
    df: DataFrame,
    order: Order,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
    slice_key: Column | None = None,
) -> DataFrame:
    """Add each amount's inclusive running total, and its overall total as ``<name>_total``.

    Totals reset for each ``by`` group, whose keys must not be null. ``slice_key`` is a coarse,
    non-null leading sort key, such as the month of a date, and should have at most a few thousand
    values per group. If omitted, range partitioning creates even slices at the cost of an extra
    shuffle.
    """
    if slice_key is None:
        df = df.repartitionByRange(*by, *order)
        slice_key = F.spark_partition_id()
    sliced_df = materialize(df.withColumn(_SLICE_COLUMN, slice_key))
    keys = [*by, _SLICE_COLUMN]

    # This window processes one row per slice, regardless of slice size.
    slice_window = Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *keys,
            *[
                F.coalesce(F.sum(n).over(preceding_window), F.lit(0)).alias(
                    f"_before_{n}"
                )
                for n in amounts
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts],
        )
    )

    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        n: F.col(f"_before_{n}") + F.sum(amount).over(row_window)
        for n, amount in amounts.items()
    }
    temp_cols = [_SLICE_COLUMN, *(f"_before_{name}" for name in amounts)]
    return sliced_df.join(offsets_df, keys).withColumns(sums).drop(*temp_cols)


def pareto_curve(df: DataFrame, amount_col: str, tie_breaker: str) -> DataFrame:
    """Rank rows with a positive amount in descending order and compute their cumulative sum.

    Adds ``place``, ``cumulative`` and ``cumulative_total``. ``amount_col`` must be an integer or
    decimal column. Rows are shuffled once, then summed within each partition.
    """

    @F.arrow_udf("long")
    def cumulative_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            yield (sums := pc.cumulative_sum_checked(batch, start=total))
            total = sums[-1]

    scale = getattr(df.schema[amount_col].dataType, "scale", 0)
    order = [F.desc(amount_col), tie_breaker]
    sorted_df = (
        df.filter(F.col(amount_col) > 0)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    scaled_cumsum = cumulative_sum((F.col(amount_col) * 10**scale).cast("long"))
    local_cols = {
        _SLICE_COLUMN: F.spark_partition_id(),
        "place": row_in_partition() + 1,
        "cumulative": scaled_cumsum,
    }
    sliced_df = materialize(sorted_df.withColumns(local_cols))
    slice_totals = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .agg(F.max("place"), F.max("cumulative"))
        .collect()
    )
    sizes, sums = ({row[0]: row[index] for row in slice_totals} for index in (1, 2))

    def to_amount(scaled_value: Column) -> Column:
        return scaled_value.cast("long") * (Decimal(10) ** -scale if scale else 1)

    return sliced_df.withColumns(
        {
            "place": _slice_offset(sizes) + F.col("place"),
            "cumulative": to_amount(_slice_offset(sums) + F.col("cumulative")),
            "cumulative_total": to_amount(F.lit(sum(sums.values()))),
        }
    ).drop(_SLICE_COLUMN)


def is_preceding_share_below(amount_col: str, percent: int) -> Column:
    """Check whether the preceding rows of a Pareto curve sum to under ``percent``% of the total."""
    threshold = F.col("cumulative_total") * (Decimal(percent) / 100)
    return F.col("cumulative") - F.col(amount_col) < threshold


def _slice_offset(totals: Mapping[int, int]) -> Column:
    """Return the combined total of all slices preceding the row's slice."""
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SLICE_COLUMN)
    ]
