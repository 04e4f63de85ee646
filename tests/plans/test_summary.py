import logging
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.catalog import named_queries
from tallyhouse.plans.summary import queries, stored
from tallyhouse.plans.summary.build import (
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
    filter_profitable,
    read_summary,
    summarize,
)
from tallyhouse.sources.raw import (
    INVOICES,
    RAW_TABLES,
    SALES,
    MissingColumnError,
)
from tests.helpers import assert_rows_equal, settings, make_df
from tests.hostile import write_tables
from tests.plans import shop


def test_shop_summary_matches_expected_schema_and_rows(spark):
    summary_df = summarize(*shop.raw_tables(spark))
    assert summary_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SUMMARY_SCHEMA
    ]
    assert_rows_equal(summary_df, shop.EXPECTED_SUMMARY)
    assert_rows_equal(
        filter_profitable(summary_df).select("description"),
        [("Gin",), ("Gin",), ("Port",)],
    )


def test_summary_is_independent_of_partitioning(spark, many_partitions):
    raw_dfs = [df.repartition(5) for df in shop.raw_tables(spark)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows_equal(summarize(*raw_dfs), shop.EXPECTED_SUMMARY)


def test_conform_resolves_columns_by_name(spark):
    schema = "Note string, FREIGHT int, Invoice_Date date, VendorNumber string"
    input_df = make_df(spark, schema, [("x", 5, date.max, "7")])
    assert INVOICES.conform(input_df).collect() == [
        ("7", "5", None, "9999-12-31", None)
    ]
    with pytest.raises(MissingColumnError, match="freight"):
        INVOICES.conform(input_df.drop("FREIGHT"))


def test_stored_summary_is_reused_until_inputs_change(spark, tmp_path):
    rows = [shop.records(table.file_stem) for table in RAW_TABLES]
    input_dir = write_tables(tmp_path, rows)
    initial_files = stored.load_stored_summary(spark, input_dir).inputFiles()
    assert stored.load_stored_summary(spark, input_dir).inputFiles() == initial_files
    assert queries.vendor_summary(spark, input_dir).inputFiles() != initial_files

    write_tables(tmp_path, [rows[0][:1], *rows[1:]])
    assert stored.load_stored_summary(spark, input_dir).count() == 1
    assert len(list(tmp_path.iterdir())) == len(RAW_TABLES)


def test_same_size_partition_file_rewrite_invalidates_stored_summary(spark, tmp_path):
    for table, df in zip(RAW_TABLES[:3], shop.raw_tables(spark)):
        pq.write_table(df.toArrow(), table.parquet_path(str(tmp_path)))
    (partition_dir := tmp_path / "vendor_invoice.parquet" / "day=1").mkdir(parents=True)
    for freight in (10, 99):
        invoice = pa.table({"vendornumber": ["1"], "freight": [str(freight)]})
        pq.write_table(invoice, partition_dir / "rows.parquet")
        summary_df = stored.load_stored_summary(spark, str(tmp_path))
        assert summary_df.filter("vendornumber = 1").first().freightcost == freight


EMPTY_INPUT_ROW_COUNTS = {
    "approx_sales_quantiles": 20,
    "bulk_pricing": 3,
    "cohort_margin_test": 1,
    "cohort_spread_test": 1,
    "correlation_matrix": 256,
    "describe_summary": 16,
    "input_quality_profile": 20,
    "report_cutoffs": 4,
    "unsold_capital_total": 1,
    "vendor_analysis_report": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [[]] * len(RAW_TABLES))


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(
        named_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
