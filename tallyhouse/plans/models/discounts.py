"""Estimate each vendor's elasticity of unit cost with respect to order quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.spread import has_multiple_values
from tallyhouse.plans.summary.lines import paid_orders
from tallyhouse.plans.summary.totals import PRODUCT_KEYS

# Slopes below this magnitude are rounding noise and are reported as 0.
MIN_SLOPE = 1e-6


def fit_discount_elasticities(purchases: DataFrame) -> DataFrame:
    """Regress log unit cost on log quantity per vendor, with product fixed effects.

    The fixed effects prevent cheap products bought in bulk from being mistaken for a discount.
    ``elasticity`` is the slope, and ``doubling_factor`` is the unit cost multiplier when the order
    quantity doubles. Vendors with no product ordered in two distinct quantities are excluded.
    """
    log_quantity = F.log("quantity")
    log_unit_cost = F.log(F.col("dollars_cents") / F.col("quantity"))
    product_stats = (
        paid_orders(purchases)
        .select(*PRODUCT_KEYS, log_quantity.alias("x"), log_unit_cost.alias("y"))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.when(has_multiple_values("x"), F.regr_sxx("y", "x")).alias("sxx"),
            F.when(has_multiple_values("x"), F.regr_sxy("y", "x")).alias("sxy"),
        )
    )
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    return (
        product_stats.groupBy("vendornumber")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("brand_count"),
            F.when(F.abs(slope) < MIN_SLOPE, 0.0).otherwise(slope).alias("elasticity"),
        )
        .dropna(subset=["elasticity"])
        .withColumn("doubling_factor", F.pow(2.0, "elasticity"))
    )
