"""Profile raw sales lines cheaply using fixed-size sketches, built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import UNITS, coalesce_zero
from tallyhouse.operators.sums import task_group
from tallyhouse.plans.summary.lines import SALES_AMOUNTS, valid_sales

MEASURES = ["salesquantity", *SALES_AMOUNTS]
PERCENTS = (15, 25, 50, 75, 85)


def measure_percentiles(
    sales: DataFrame, percents: Sequence[int] = PERCENTS, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate percentiles of each measure in one scan. Each estimate is an observed value.

    At the default size, the KLL sketch (Karnin, Lang and Liberty, 2016) has a rank error of at most
    about 0.02%. Inputs are integer units and cents, so unlike ``percentile_approx`` it does not
    round values.
    """
    probabilities = F.lit([percent / 100 for percent in percents])

    def build_sketch(measure: str) -> Column:
        integer_col = f"{measure}_cents" if measure in SALES_AMOUNTS else measure
        sketch = F.kll_sketch_agg_bigint(integer_col, sketch_size)
        return F.struct(
            F.count(integer_col).alias("size"), sketch.alias("sketch")
        ).alias(measure)

    def estimate_percentiles(measure: str) -> Column:
        count = coalesce_zero(F.sum(f"{measure}.size"))
        sketch = F.kll_merge_agg_bigint(f"{measure}.sketch", sketch_size)
        return F.struct(
            F.lit(measure).alias("column_name"),
            count.alias("value_count"),
            F.lit(100 if measure in SALES_AMOUNTS else 1).alias("steps"),
            F.when(
                count > 0, F.kll_sketch_get_quantile_bigint(sketch, probabilities)
            ).alias("found"),
        )

    estimate = (F.get("found", "index").cast(UNITS) / F.col("steps")).cast(
        "decimal(21,2)"
    )
    return (
        valid_sales(sales)
        .groupBy(task_group())
        .agg(*map(build_sketch, MEASURES))
        .agg(F.array(*map(estimate_percentiles, MEASURES)).alias("measures"))
        .select(F.inline("measures"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("index", "pct"))
        .select("column_name", "pct", "value_count", estimate.alias("estimate"))
    )


def estimate_distinct_brands(sales: DataFrame, size_bits: int = 14) -> DataFrame:
    """Estimate each vendor's distinct brand count per ``sales_month`` and overall ('all').

    A theta sketch keeps the ``2 ** size_bits`` smallest hashes. It is exact up to that cardinality,
    with about 0.8% error above it. Unlike HyperLogLog, it is unaffected by row order or duplicates.
    The overall sketch is the union of the monthly sketches, which avoids a second scan.
    """
    monthly_sketches = (
        valid_sales(sales)
        .groupBy("vendornumber", F.trunc("salesdate", "month").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg("brand", size_bits).alias("brands"),
        )
    )
    periods = F.explode(
        F.array(F.left(F.col("month").cast("string"), F.lit(7)), F.lit("all"))
    )
    return (
        monthly_sketches.withColumn("sales_month", periods)
        .dropna(subset=["sales_month"])
        .groupBy("vendornumber", "sales_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.theta_sketch_estimate(F.theta_union_agg("brands", size_bits)).alias(
                "brand_estimate"
            ),
        )
    )


def frequent_brands(sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Find brands that account for at least ``share`` of all sales lines, in one scan.

    Uses a frequent-items sketch (Misra and Gries, 1982). ``line_estimate`` never undercounts, so
    there are no false negatives, and it overcounts by at most ``share / 5`` of all lines.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"The share must lie between 0.0001 and 1, not {share}")
    group_capacity, merged_capacity, k = (
        F.lit(round(factor / share)) for factor in (20, 100, 2)
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col("brand"), group_capacity)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), merged_capacity)
    top_k = F.call_function("approx_top_k_estimate", merged, k)
    min_lines = F.col("total_lines") * F.lit(share).cast("decimal(12,10)")
    return (
        valid_sales(sales)
        .groupBy(task_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # Group by a constant so empty input yields no groups; merging zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("found"), F.sum("lines").alias("total_lines"))
        .select(F.inline("found").alias("brand", "line_estimate"), "total_lines")
        .filter(F.col("line_estimate") >= min_lines)
    )
