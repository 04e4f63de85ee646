"""Unit cost by order size, to measure the effect of bulk purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import boxplot
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.quantiles import (
    Quantile,
    Quartiles,
    label_quantile_bins,
    collect_quartiles,
)
from tallyhouse.operators.series import VALUE, Series

ORDER_SIZE_LABELS = ["Small", "Medium", "Large"]
# Unit prices come from floating-point division, so values this close to a fence count as on it.
FENCE_TOLERANCE = 1e-9

UNIT_PRICE_COLUMN = "unit_purchase_price"
PURCHASE_QUANTITY_COLUMN = "totalpurchasequantity"
_DETAIL_COLUMNS = ["vendornumber", "brand", "purchaseprice", PURCHASE_QUANTITY_COLUMN]


def classify_order_sizes(
    summary: DataFrame, terciles: dict[str, Quantile] | None = None
) -> DataFrame:
    """Compute each summary row's unit cost and ``order_size`` (purchase quantity tercile).

    The unit cost is null when the quantity is zero. Raises an error if the quantities are too
    uniform to form three distinct terciles.
    """
    return summary.select(
        *_DETAIL_COLUMNS,
        "totalpurchasedollars",
        F.try_divide(
            F.col("totalpurchasedollars").cast("double"), PURCHASE_QUANTITY_COLUMN
        ).alias(UNIT_PRICE_COLUMN),
        label_quantile_bins(
            summary, PURCHASE_QUANTITY_COLUMN, ORDER_SIZE_LABELS, terciles
        ).alias("order_size"),
    )


def bulk_pricing(classified_df: DataFrame) -> DataFrame:
    """Return the row count and unweighted mean unit cost per order size, including empty sizes."""
    sizes_df = classified_df.sparkSession.range(
        1, len(ORDER_SIZE_LABELS) + 1, numPartitions=1
    ).select(
        F.lit(ORDER_SIZE_LABELS)[F.col("id") - 1].alias("order_size"),
        F.col("id").cast("int").alias("size_rank"),
    )
    prices_df = classified_df.select(
        "order_size", UNIT_PRICE_COLUMN, F.lit(True).alias("counts")
    )
    return (
        union_by_name([sizes_df, prices_df.dropna(subset=["order_size"])])
        .groupBy("order_size")
        .agg(
            F.max("size_rank").alias("size_rank"),
            F.count("counts").alias("row_count"),
            F.avg(UNIT_PRICE_COLUMN).alias("mean_unit_price"),
        )
    )


def price_quartiles(classified_df: DataFrame) -> Quartiles:
    """Collect unit cost quartiles per order size, for reuse across the box plot reports."""
    return collect_quartiles(_unit_price_series(classified_df))


def price_box_stats(
    classified_df: DataFrame, quartiles: Quartiles | None = None
) -> DataFrame:
    """Compute box plot statistics of the unit cost per order size."""
    return boxplot.box_stats(
        _unit_price_series(classified_df), FENCE_TOLERANCE, quartiles
    )


def price_outliers(
    classified_df: DataFrame, quartiles: Quartiles | None = None
) -> DataFrame:
    """Return unit cost outliers within each order size, such as premium items in small lots."""
    outliers_df = boxplot.find_outliers(
        _unit_price_series(classified_df), FENCE_TOLERANCE, quartiles
    )
    return outliers_df.select(
        "order_size", *_DETAIL_COLUMNS, F.col(VALUE).alias(UNIT_PRICE_COLUMN), "side"
    )


def _unit_price_series(classified_df: DataFrame) -> Series:
    return Series.of_groups(
        classified_df,
        UNIT_PRICE_COLUMN,
        "order_size",
        ORDER_SIZE_LABELS,
        keep=_DETAIL_COLUMNS,
    )
