"""Report top-selling products and candidates for promotion or repricing.

Products are keyed by description, so all sizes of the same drink are reported together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.labels import dollar_label
from tallyhouse.functions.money import exact_mean, money_sum
from tallyhouse.operators.ordering import top_n, with_row_number
from tallyhouse.operators.quantiles import Quantile, column_quantiles
from tallyhouse.session import run_concurrently

# An opportunity is a product below this sales quantile and above this margin quantile.
LOW_SALES_LEVEL, HIGH_MARGIN_LEVEL = 0.15, 0.85
# The sales vs. margin chart excludes products at or above this revenue, except opportunities.
CHART_SALES_LIMIT = 10_000

SALES_COLUMN = "totalsalesdollars"


def top_sellers(summary: DataFrame, group_col: str, limit: int = 10) -> DataFrame:
    """Return the top ``group_col`` values by revenue, with a short ``sales_label``."""
    totals = (
        summary.dropna(subset=[group_col])
        .groupBy(group_col)
        .agg(money_sum(SALES_COLUMN).alias(SALES_COLUMN))
    )
    return top_sellers_from_totals(totals, group_col, limit)


def top_sellers_from_totals(
    totals: DataFrame, group_col: str, limit: int = 10
) -> DataFrame:
    """Return ``top_sellers`` for a DataFrame already aggregated by ``group_col``."""
    top_rows = top_n(
        totals.select(group_col, SALES_COLUMN), limit, [F.desc(SALES_COLUMN), group_col]
    )
    return top_rows.withColumn("sales_label", dollar_label(F.col(SALES_COLUMN)))


def brand_totals(summary: DataFrame) -> DataFrame:
    """Aggregate total revenue and unweighted mean margin by product."""
    return (
        summary.dropna(subset=["description"])
        .groupBy("description")
        .agg(
            money_sum(SALES_COLUMN).alias(SALES_COLUMN),
            exact_mean("profitmargin").alias("profitmargin"),
        )
    )


def brand_performance(summary: DataFrame) -> DataFrame:
    """Return ``brand_totals`` with a zero-based ``sales_rank`` for each product."""
    ranked = with_row_number(
        brand_totals(summary), [F.desc(SALES_COLUMN), "description"]
    )
    return ranked.withColumn("sales_rank", F.col("place") - 1).drop("place")


def opportunity_cutoffs(
    brands: DataFrame,
    sales_level: float = LOW_SALES_LEVEL,
    margin_level: float = HIGH_MARGIN_LEVEL,
) -> tuple[Quantile, Quantile]:
    """Compute the sales and margin cutoffs. ``brands`` should be cheap to scan repeatedly."""
    sales_cutoff, margin_cutoff = run_concurrently(
        brands.sparkSession,
        lambda spec: column_quantiles(brands, spec[0], {"cutoff": spec[1]})["cutoff"],
        [(SALES_COLUMN, sales_level), ("profitmargin", margin_level)],
    )
    return sales_cutoff, margin_cutoff


def flag_opportunities(
    brands: DataFrame, cutoffs: tuple[Quantile, Quantile] | None = None
) -> DataFrame:
    """Add ``is_opportunity`` and both cutoff columns, using ``opportunity_cutoffs`` by default.

    Cutoffs are exclusive: a product whose sales or margin equals a cutoff is not flagged.
    """
    sales_cutoff, margin_cutoff = cutoffs or opportunity_cutoffs(brands)
    return brands.withColumns(
        {
            "is_opportunity": sales_cutoff.is_above(F.col(SALES_COLUMN))
            & margin_cutoff.is_below(F.col("profitmargin")),
            "sales_cutoff": F.lit(sales_cutoff.value).cast("double"),
            "margin_cutoff": F.lit(margin_cutoff.value).cast("double"),
        }
    )


def rank_opportunities(flagged: DataFrame) -> DataFrame:
    """Rank the flagged products by descending margin."""
    opportunities = flagged.filter("is_opportunity").drop("is_opportunity")
    return with_row_number(opportunities, [F.desc("profitmargin"), "description"])


def opportunity_map(
    flagged: DataFrame, sales_limit: int = CHART_SALES_LIMIT
) -> DataFrame:
    """Return the products to plot: those below ``sales_limit``, plus all opportunities."""
    should_plot = (F.col(SALES_COLUMN) < sales_limit) | F.col("is_opportunity")
    return flagged.filter(should_plot).drop("sales_rank")


def top_brands_per_vendor(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return each vendor's top-selling products, with their percentage of its total revenue.

    Each task applies the limit locally before the shuffle by vendor, so a vendor with millions of
    products does not cause skew.
    """
    group_cols = ["vendorname", "description"]
    valid_rows = summary.dropna(subset=group_cols)
    window = Window.partitionBy("vendorname").orderBy(
        F.desc(SALES_COLUMN), "description"
    )
    top_brands = (
        valid_rows.groupBy(*group_cols)
        .agg(money_sum(SALES_COLUMN).alias(SALES_COLUMN))
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= limit)
    )
    vendor_totals = valid_rows.groupBy("vendorname").agg(
        F.sum(SALES_COLUMN).cast("double").alias("vendor_sales")
    )
    vendor_share = F.try_divide(F.col(SALES_COLUMN) * 100, F.col("vendor_sales"))
    return top_brands.join(vendor_totals, "vendorname").select(
        "vendorname",
        "place",
        "description",
        SALES_COLUMN,
        vendor_share.alias("vendor_share_pct"),
    )
