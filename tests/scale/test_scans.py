"""Test column pruning, predicate pushdown, and that raw strings are cast to numbers only once."""

import re

import pytest

from tallyhouse.plans.catalog import named_queries
from tallyhouse.plans.summary.build import summarize
from tallyhouse.sources.raw import RAW_TABLES, read_raw
from tests.helpers import get_executed_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(sorted(re.findall(r"(\w+):", schema)) for schema in schemas)


def test_summary_scans_each_table_once_for_required_columns(spark, hostile_dir):
    plan = get_executed_plan(summarize(*read_raw(spark, hostile_dir, *RAW_TABLES)))
    assert get_scanned_columns(plan) == sorted(
        sorted(table.required) for table in RAW_TABLES
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("approx_frequent_brands", "brand vendorno"),
        ("brand_demand_forecast", "brand salesdate salesquantity vendorno"),
        (
            "cheapest_source_savings",
            "brand dollars purchaseprice quantity vendornumber",
        ),
        (
            "vendor_margin_intervals",
            "grossprofit profitmargin totalsalesquantity vendorname",
        ),
    ],
)
def test_query_prunes_unused_columns(spark, hostile_dir, name, columns):
    plan = get_executed_plan(named_queries()[name](spark, hostile_dir))
    assert get_scanned_columns(plan) == [columns.split()]


def test_profitable_filter_is_pushed_down(spark, hostile_dir):
    plan = get_executed_plan(named_queries()["profitable_summary"](spark, hostile_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    filter_columns = re.findall(r"GreaterThan\((\w+)", pushed_filters)
    assert filter_columns == ["grossprofit", "profitmargin", "totalsalesquantity"]


def test_sales_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, hostile_dir
):
    plan = get_executed_plan(named_queries()["sales_totals"](spark, hostile_dir))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "partial_sum" in before_shuffle
    assert len(re.findall(r"try_cast\((vendorno|brand)#", plan)) == 2
