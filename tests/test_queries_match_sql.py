"""Tests that every query with an exactly defined result matches its reference SQL."""

import pytest

from tallyloom.plans.catalog import all_queries
from tests.helpers import (
    force_large_data_paths,
    assert_same_table,
    run_sql,
    get_reference_sql,
)

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir), run_sql(get_reference_sql(query), sample_dir)
    )


@parametrize_queries
def test_matches_sql_on_edge_case_rows_without_broadcasts(spark, odd_dir, query):
    expected = run_sql(get_reference_sql(query), odd_dir)
    assert expected.num_rows > 0
    with force_large_data_paths(spark):
        assert_same_table(query(spark, odd_dir), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_table(
        query(spark, empty_dir), run_sql(get_reference_sql(query), empty_dir)
    )
