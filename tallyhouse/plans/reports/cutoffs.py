"""Cutoffs used by the opportunity report and the sales cohorts, formatted for display."""

from __future__ import annotations

from collections.abc import Mapping
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import dollar_label, fixed_label, grouped_label
from tallyhouse.operators.quantiles import Quantile
from tallyhouse.plans.reports import brands, cohorts
from tallyhouse.session import materialize, run_concurrently

_LABEL_FORMATTERS = {
    "brand_low_sales": grouped_label,
    "brand_high_margin": fixed_label,
    "cohort_low_sales": dollar_label,
    "cohort_top_sales": dollar_label,
}


def report_cutoffs(summary: DataFrame) -> DataFrame:
    """Compute the four named cutoffs with a display ``label``. Values are null for empty input."""
    jobs = [
        lambda: brands.opportunity_cutoffs(materialize(brands.brand_totals(summary))),
        lambda: cohorts.cohort_cutoffs(summary),
    ]
    return build_cutoff_table(
        summary.sparkSession, *run_concurrently(summary.sparkSession, call, jobs)
    )


def build_cutoff_table(
    spark: SparkSession,
    brand_cutoffs: tuple[Quantile, Quantile],
    cohort_cutoffs: Mapping[str, Quantile],
) -> DataFrame:
    """Build the ``report_cutoffs`` table from precomputed cutoffs."""

    def build_row(name: str, cutoff: Quantile) -> Column:
        # Cast to 12 decimal places to remove floating-point noise, so exact ties round correctly.
        value = F.lit(cutoff.value)
        fields = (
            F.lit(name),
            value.cast("double"),
            _LABEL_FORMATTERS[name](value.cast("decimal(30,12)")),
        )
        return F.struct(*fields).cast(
            "struct<cutoff_name: string, cutoff: double, label: string>"
        )

    cutoffs = [*brand_cutoffs, cohort_cutoffs[cohorts.LOW], cohort_cutoffs[cohorts.TOP]]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(build_row, _LABEL_FORMATTERS, cutoffs)))
    )
