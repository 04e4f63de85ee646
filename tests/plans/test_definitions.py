"""Compare each query that has a SQL definition with the result of running that SQL in DuckDB."""

import pytest

from tallyhouse.plans.catalog import named_queries
from tallyhouse.plans.definitions import build_sql_query, find_sql_files
from tests.helpers import assert_matches_sql

QUERIES_WITH_SQL = sorted(named_queries().keys() & find_sql_files().keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, data_dir), build_sql_query(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_adversarial_data(spark, hostile_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, hostile_dir), build_sql_query(name), hostile_dir
    )
