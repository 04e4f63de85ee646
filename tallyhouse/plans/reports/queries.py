"""Business report queries for a data directory. Unless noted, they use only profitable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.reports import (
    brands,
    cohorts,
    cutoffs,
    order_sizes,
    stock,
    vendors,
)
from tallyhouse.plans.reports.full_report import write_report
from tallyhouse.plans.summary.stored import (
    load_profitable_summary,
    load_stored_summary,
    ensure_summary_warehouse,
)
from tallyhouse.session import materialize, get_work_folder


def vendor_analysis_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all profile and report tables (default: the work folder); return headline metrics."""
    return write_report(
        ensure_summary_warehouse(spark, data_dir), output or get_work_folder(spark)
    )


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ranked by revenue, with their mean margin."""
    return brands.brand_performance(load_profitable_summary(spark, data_dir))


def report_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentile thresholds used by the opportunity report and the sales cohorts."""
    return cutoffs.report_cutoffs(load_profitable_summary(spark, data_dir))


def opportunity_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-sales, high-margin products that are candidates for promotion or repricing."""
    return brands.rank_opportunities(
        brands.flag_opportunities(brand_performance(spark, data_dir))
    )


def opportunity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points and threshold lines for the sales vs. margin scatter plot."""
    products = materialize(
        brands.brand_totals(load_profitable_summary(spark, data_dir))
    )
    return brands.opportunity_map(brands.flag_opportunities(products))


def top_vendors_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by revenue."""
    return brands.top_sellers(load_profitable_summary(spark, data_dir), "vendorname")


def top_brands_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return brands.top_sellers(load_profitable_summary(spark, data_dir), "description")


def top_brands_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten best-selling products and their shares of its revenue."""
    return brands.top_brands_per_vendor(load_profitable_summary(spark, data_dir))


def purchase_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's spend, profit, revenue and share of total spend."""
    return vendors.purchase_contribution(load_profitable_summary(spark, data_dir))


def top_vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling vendors with their totals, spend share and display labels."""
    return vendors.scorecard(load_profitable_summary(spark, data_dir))


def vendor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cumulative spend share of the ten best-selling vendors to the 80% threshold."""
    return vendors.pareto(top_vendor_scorecard(spark, data_dir))


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend shares of the ten best-selling vendors and of all others combined."""
    return vendors.concentration(top_vendor_scorecard(spark, data_dir))


def spend_pareto_all_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto curve of spend over all vendors, flagging those in the first 80%."""
    return vendors.spend_pareto(load_profitable_summary(spark, data_dir))


def vendor_margin_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each vendor's mean margin."""
    return cohorts.margin_confidence_intervals(
        load_profitable_summary(spark, data_dir), by="vendorname"
    )


def order_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's unit cost and order size (Small, Medium or Large) by purchase quantity."""
    return order_sizes.classify_order_sizes(load_profitable_summary(spark, data_dir))


def bulk_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean unit cost for small, medium and large purchase volumes."""
    return order_sizes.bulk_pricing(order_size_classes(spark, data_dir))


def unit_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the unit cost per order size."""
    return order_sizes.price_box_stats(order_size_classes(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose unit cost is an outlier for their order size."""
    return order_sizes.price_outliers(order_size_classes(spark, data_dir))


def slow_moving_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vendors whose slow-moving products have the lowest mean turnover."""
    return stock.slow_moving_vendors(load_profitable_summary(spark, data_dir))


def unsold_capital_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total capital tied up in unsold stock."""
    return stock.unsold_capital(load_profitable_summary(spark, data_dir))


def unsold_capital_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vendors with the most capital tied up in unsold stock."""
    return stock.unsold_capital_by_vendor(load_profitable_summary(spark, data_dir))


def unprofitable_stock_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's unsold capital in unprofitable rows."""
    return stock.unprofitable_stock(load_stored_summary(spark, data_dir))


def sales_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the top and bottom revenue quartiles."""
    return cohorts.sales_cohorts(load_profitable_summary(spark, data_dir))


def cohort_margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin histograms for the top and low sales cohorts."""
    return cohorts.margin_histogram(sales_cohorts(spark, data_dir))


def cohort_margin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin density curves for the top and low sales cohorts."""
    return cohorts.margin_density(sales_cohorts(spark, data_dir))


def cohort_margin_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% confidence intervals for the mean margins of the top and low sales cohorts."""
    return cohorts.margin_confidence_intervals(sales_cohorts(spark, data_dir))


def cohort_margin_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the mean margins of the top and low sales cohorts."""
    return cohorts.margin_welch_test(sales_cohorts(spark, data_dir))


def cohort_spread_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether margin variance differs significantly between the top and low sales cohorts."""
    return cohorts.spread_test(sales_cohorts(spark, data_dir))


def trimmed_cohort_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean margins of the top and low sales cohorts, excluding outliers."""
    return cohorts.trimmed_margins(sales_cohorts(spark, data_dir))
