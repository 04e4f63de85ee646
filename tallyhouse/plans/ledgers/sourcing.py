"""Potential savings from always buying in the cheapest quantity or from the cheapest vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import as_money, cents_sum, from_cents, ratio
from tallyhouse.plans.summary.lines import paid_orders
from tallyhouse.plans.summary.totals import PRODUCT_KEYS


def cheapest_quantities(purchases: DataFrame) -> DataFrame:
    """Find the cheapest order quantity for each vendor's product ordered in multiple quantities."""
    cheapest_df = _select_lowest_unit_cost(
        paid_orders(purchases), PRODUCT_KEYS, "quantity"
    )
    return cheapest_df.drop("choices").withColumnRenamed("best", "best_quantity")


def cheapest_sources(purchases: DataFrame) -> DataFrame:
    """Find the cheapest vendor for each brand purchased from multiple vendors."""
    cheapest_df = _select_lowest_unit_cost(
        paid_orders(purchases), ["brand"], "vendornumber"
    )
    return cheapest_df.withColumnsRenamed(
        {"choices": "vendor_count", "best": "best_vendor"}
    )


def _select_lowest_unit_cost(
    orders: DataFrame, keys: list[str], option_col: str
) -> DataFrame:
    """Select the ``option_col`` value with the lowest unit cost per key as ``best``.

    Unit costs are rounded to cents, and ties go to the smallest value. ``saving`` reprices all of
    the key's units at the best cost, so rounding can make it negative.
    """
    unit_cost = ratio(from_cents("cents"), F.col("units")).alias("cost")
    best_option = F.min(F.struct(unit_cost, option_col))
    return (
        orders.groupBy(*keys, option_col)
        .agg(F.sum("quantity").alias("units"), F.sum("dollars_cents").alias("cents"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("choices"),
            best_option[option_col].alias("best"),
            best_option["cost"].alias("best_unit_cost"),
            F.sum("units").alias("units"),
            cents_sum("cents").alias("spend"),
        )
        .filter(F.col("choices") > 1)
        .withColumn(
            "saving",
            as_money(F.col("spend") - F.col("units") * F.col("best_unit_cost")),
        )
    )
