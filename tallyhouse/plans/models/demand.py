"""Forecast next month's unit sales per product to reduce overstock.

Most products sell only a few times a month, so the previous month alone is a noisy predictor. Sales
are modelled as a compound Poisson process instead: sales lines arrive at a daily rate, each with a
random quantity. The forecast is the median monthly total, which minimises the absolute error.
"""

from __future__ import annotations

import calendar
import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.plans.summary.lines import valid_sales

# A product is treated as newly launched if more than this many sales lines would have been expected
# before its first sale. Its rate is then estimated over the days since launch.
_LAUNCH_EVIDENCE_THRESHOLD = 6


def forecast_month(
    sales: DataFrame, history_start: date, month: date, half_life_days: float = 180
) -> DataFrame:
    """Forecast each brand's unit sales in ``month`` from its sales since ``history_start``.

    Sales lines are weighted by exponential decay with a half-life of ``half_life_days``. For
    evaluation, the result includes ``previous_units`` (prior month) and ``actual_units`` (target
    month). The forecast uses only data from before the target month. Runs in a single aggregation.
    """
    month = month.replace(day=1)
    history_days = (month - history_start).days
    month_days = calendar.monthrange(month.year, month.month)[1]
    if history_days < 1:
        raise ValueError(f"The history must start before {month}")
    decay = math.log(2) / half_life_days

    age, units = F.col("age"), F.col("salesquantity")
    valid_lines = valid_sales(sales, "salesdate", "salesquantity")
    lines = valid_lines.withColumn("age", F.datediff(F.lit(month), "salesdate"))
    in_history = age >= 1
    quantity = units.cast("double")
    weight = F.when(in_history, F.exp(-decay * (age - 0.5)))
    in_previous_month = in_history & (
        F.col("salesdate") >= F.add_months(F.lit(month), -1)
    )
    brand_stats = (
        lines.filter(age.between(1 - month_days, history_days))
        .groupBy("brand")
        .agg(
            coalesce_zero(F.sum(F.when(in_previous_month, units))).alias(
                "previous_units"
            ),
            coalesce_zero(F.sum(F.when(~in_history, units))).alias("actual_units"),
            F.count_if(in_history).alias("lines"),
            F.max(age).alias("first_age"),
            F.sum(weight).alias("moment_0"),
            F.sum(weight * quantity).alias("moment_1"),
            F.sum(weight * quantity * quantity).alias("moment_2"),
            F.sum(weight * quantity * quantity * quantity).alias("moment_3"),
        )
        .filter(F.col("lines") > 0)
    )

    expected_prior_lines = F.col("lines") * (1 - F.col("first_age") / history_days)
    active_days = F.when(
        expected_prior_lines > _LAUNCH_EVIDENCE_THRESHOLD, F.col("first_age")
    ).otherwise(history_days)
    # Assume at least a month of exposure to avoid extrapolating from a short launch spike.
    exposure = (
        -F.expm1(-decay * F.greatest(active_days, F.lit(min(month_days, history_days))))
        / decay
    )
    forecast = _estimate_median_total(month_days / exposure).alias("forecast_units")
    return brand_stats.select("brand", "previous_units", "actual_units", forecast)


def _estimate_median_total(scale: Column) -> Column:
    """Return the Cornish-Fisher approximation of the median, or 0 if P(no sales) >= 0.5."""
    skew_correction = coalesce_zero(F.try_divide("moment_3", 6 * F.col("moment_2")))
    median = F.greatest(F.col("moment_1") * scale - skew_correction, F.lit(0.0))
    return F.when(F.col("moment_0") * scale <= math.log(2), 0.0).otherwise(median)
