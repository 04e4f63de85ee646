"""Write all profile tables, report tables and headline metrics in a single job."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import as_money
from tallyhouse.operators.correlation import correlation_matrix
from tallyhouse.operators.frequencies import most_frequent
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import top_n
from tallyhouse.operators.quantiles import (
    Quantile,
    quantile_bin_levels,
    describe,
    collect_quartiles,
    table_quantiles,
)
from tallyhouse.operators.series import Series
from tallyhouse.plans.profile import distributions
from tallyhouse.plans.reports import (
    brands,
    cohorts,
    cutoffs,
    order_sizes,
    stock,
    vendors,
)
from tallyhouse.plans.summary import build
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.csv_export import export_csv
from tallyhouse.sources.warehouse import Snapshot, Warehouse

HEADLINE_TABLE = "headline"
EXPORT_FOLDER = "summary_csv"

# Maps each table name in a section to its builder. Shared inputs are computed up front.
ReportSection = dict[str, Callable[[], DataFrame]]


def write_report(
    warehouse: Warehouse, output: str, table: str = build.SUMMARY_TABLE
) -> DataFrame:
    """Write all reports for an existing summary table and return one row of headline metrics.

    ``output`` is the root of a warehouse whose report tables are replaced atomically, so they
    always reflect the same summary. The unfiltered summary is exported to ``summary_csv`` there.
    """
    spark = warehouse.spark
    summary = build.read_summary(warehouse, table)
    report_warehouse = Warehouse(spark, output)
    section_factories = [_chart_tables, _cutoff_tables, _profile_tables, _vendor_tables]
    builders = _prepare_sections(
        spark, [partial(factory, summary) for factory in section_factories]
    )
    with report_warehouse.transaction() as transaction:
        row_counts = run_concurrently(
            spark, lambda name: transaction.replace(name, builders[name]()), builders
        )
        headline = _build_headline_metrics(transaction, dict(zip(builders, row_counts)))
        transaction.replace(HEADLINE_TABLE, headline)
        export_csv(summary, f"{report_warehouse.root}/{EXPORT_FOLDER}")
    return report_warehouse.read(HEADLINE_TABLE)


def _prepare_sections(
    spark: SparkSession, factories: Iterable[Callable[[], ReportSection]]
) -> ReportSection:
    """Prepare report sections concurrently and merge their builders into one mapping."""
    sections = run_concurrently(spark, call, factories)
    return {name: builder for section in sections for name, builder in section.items()}


def _profile_tables(summary: DataFrame) -> ReportSection:
    profitable_df = build.filter_profitable(summary)
    column_series = Series.of_columns(summary)
    quartiles = collect_quartiles(column_series)
    return {
        "describe_summary": lambda: describe(column_series, quartiles),
        "summary_box_stats": lambda: distributions.box_stats(summary, quartiles),
        "summary_outliers": lambda: distributions.outliers(summary, quartiles),
        "summary_preview": lambda: top_n(summary, 10, build.spend_order()),
        "top_frequent_values": lambda: most_frequent(
            profitable_df, distributions.CATEGORICAL_COLUMNS
        ),
    }


def _chart_tables(summary: DataFrame) -> ReportSection:
    profitable_df = build.filter_profitable(summary)
    scoped_series = distributions.build_scoped_series(summary)
    means = distributions.scope_means(scoped_series, "profitable")
    return {
        "summary_density_curves": lambda: distributions.curves(scoped_series),
        "summary_histograms": lambda: distributions.histograms(scoped_series),
        "correlation_matrix": lambda: correlation_matrix(profitable_df, means=means),
    }


def _cutoff_tables(summary: DataFrame) -> ReportSection:
    """Compute quantiles of the profitable rows once and prepare the sections that use them."""
    profitable_df = build.filter_profitable(summary)
    cohort_levels = {cohorts.LOW: cohorts.LOW_LEVEL, cohorts.TOP: cohorts.TOP_LEVEL}
    levels = {
        **cohort_levels,
        **quantile_bin_levels(len(order_sizes.ORDER_SIZE_LABELS)),
    }
    tasks = [
        lambda: table_quantiles(
            profitable_df,
            [brands.SALES_COLUMN, order_sizes.PURCHASE_QUANTITY_COLUMN],
            levels,
        ),
        lambda: brands.brand_performance(profitable_df),
    ]
    quantiles, products = run_concurrently(profitable_df.sparkSession, call, tasks)
    section_factories = [
        partial(_product_tables, products, quantiles[brands.SALES_COLUMN]),
        partial(_cohort_tables, profitable_df, quantiles[brands.SALES_COLUMN]),
        partial(
            _order_size_tables,
            profitable_df,
            quantiles[order_sizes.PURCHASE_QUANTITY_COLUMN],
        ),
    ]
    return _prepare_sections(profitable_df.sparkSession, section_factories)


def _product_tables(
    products: DataFrame, of_cohorts: dict[str, Quantile]
) -> ReportSection:
    spark = products.sparkSession
    brand_cutoffs = brands.opportunity_cutoffs(products)
    flagged_df = brands.flag_opportunities(products, brand_cutoffs)
    return {
        "opportunity_brands": lambda: brands.rank_opportunities(flagged_df),
        "opportunity_map": lambda: brands.opportunity_map(flagged_df),
        "report_cutoffs": lambda: cutoffs.build_cutoff_table(
            spark, brand_cutoffs, of_cohorts
        ),
        "brand_performance": lambda: products,
        "top_brands_by_sales": lambda: brands.top_sellers_from_totals(
            products, "description"
        ),
    }


def _cohort_tables(rows: DataFrame, of_cohorts: dict[str, Quantile]) -> ReportSection:
    cohort_df = materialize(
        cohorts.sales_cohorts(rows, of_cohorts).select("cohort", "profitmargin")
    )
    quartiles = cohorts.margin_quartiles(cohort_df)
    return {
        "cohort_margin_histogram": lambda: cohorts.margin_histogram(
            cohort_df, quartiles
        ),
        "cohort_margin_density": lambda: cohorts.margin_density(cohort_df, quartiles),
        "cohort_margin_intervals": lambda: cohorts.margin_confidence_intervals(
            cohort_df
        ),
        "cohort_margin_test": lambda: cohorts.margin_welch_test(cohort_df),
    }


def _order_size_tables(rows: DataFrame, terciles: dict[str, Quantile]) -> ReportSection:
    classified_df = materialize(order_sizes.classify_order_sizes(rows, terciles))
    quartiles = order_sizes.price_quartiles(classified_df)
    return {
        "bulk_pricing": lambda: order_sizes.bulk_pricing(classified_df),
        "unit_price_box_stats": lambda: order_sizes.price_box_stats(
            classified_df, quartiles
        ),
        "unit_price_outliers": lambda: order_sizes.price_outliers(
            classified_df, quartiles
        ),
    }


def _vendor_tables(summary: DataFrame) -> ReportSection:
    profitable_df = build.filter_profitable(summary)
    stock_aggs = stock.stock_aggregates()
    vendor_metrics = vendors.purchase_contribution(profitable_df, **stock_aggs)
    top_vendors = materialize(
        vendors.scorecard_from_contribution(vendor_metrics)
    ).coalesce(1)
    return {
        "purchase_contribution": lambda: vendor_metrics.drop(*stock_aggs),
        "top_vendors_by_sales": lambda: brands.top_sellers_from_totals(
            top_vendors, "vendorname"
        ),
        "top_vendor_scorecard": lambda: top_vendors,
        "vendor_pareto": lambda: vendors.pareto(top_vendors),
        "vendor_concentration": lambda: vendors.concentration(top_vendors),
        "slow_moving_vendors": lambda: stock.slow_moving_vendors_from_totals(
            vendor_metrics
        ),
        "unsold_capital_total": lambda: stock.unsold_capital(profitable_df),
        "unsold_capital_by_vendor": lambda: stock.top_unsold_capital_from_totals(
            vendor_metrics
        ),
    }


def _build_headline_metrics(
    snapshot: Snapshot, row_counts: dict[str, int]
) -> DataFrame:
    """Derive the headline metrics from the written tables to keep them consistent."""

    def read_renamed(table: str, **columns: str) -> DataFrame:
        """Select and rename columns of a small table, given as ``alias=source_column``."""
        return snapshot.read(table).select(*columns.values()).toDF(*columns)

    def row_count_literal(table: str) -> Column:
        return F.lit(row_counts[table]).cast("long")

    t_test_columns = ["top_mean", "low_mean", "significant"]
    sources = [
        read_renamed("describe_summary", described="row_count"),
        read_renamed("bulk_pricing", sized="row_count"),
        read_renamed("top_vendors_by_sales", vendor="vendorname", vendor_place="place"),
        read_renamed("top_brands_by_sales", brand="description", brand_place="place"),
        read_renamed("top_vendor_scorecard", share=vendors.SHARE_COLUMN),
        snapshot.read("unsold_capital_total").select(stock.CAPITAL_COLUMN),
        snapshot.read("cohort_margin_test").select(*t_test_columns),
    ]
    metrics_df = union_by_name(sources).coalesce(1)
    return metrics_df.agg(
        F.max("described").alias("summary_rows"),
        F.sum("sized").alias("profitable_rows"),
        row_count_literal("brand_performance").alias("brand_count"),
        row_count_literal("purchase_contribution").alias("vendor_count"),
        row_count_literal("opportunity_brands").alias("opportunity_count"),
        F.min_by("vendor", "vendor_place").alias("top_vendor"),
        F.min_by("brand", "brand_place").alias("top_brand"),
        as_money(F.sum("share")).alias("top_ten_pct"),
        *[F.max(name).alias(name) for name in (stock.CAPITAL_COLUMN, *t_test_columns)],
    )
