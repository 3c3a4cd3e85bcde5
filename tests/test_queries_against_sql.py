"""Every query with reference SQL matches its results on typical, edge-case and empty tables."""

from importlib import import_module

import pytest

from orderlake.named_queries import discover_queries
from tests.helpers import assert_matches_sql, run_duckdb_query, collect_tuples

QUERIES = discover_queries()
SQL_MODULES = [
    import_module(f"orderlake.{package}.expected_sql")
    for package in ("plans", "sources", "reports", "quality", "audit", "streaming")
]
EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_typical_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), EXPECTED_SQL[name], small_dir)


@pytest.mark.usefixtures("as_if_large", "unusual_session")
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_edge_case_tables(spark, odd_dir, name):
    assert run_duckdb_query(EXPECTED_SQL[name], odd_dir).num_rows > 0
    assert_matches_sql(QUERIES[name](spark, odd_dir), EXPECTED_SQL[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in EXPECTED_SQL:
        assert_matches_sql(result_df, EXPECTED_SQL[name], empty_dir)
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize(
    "name", ["revenue_by_city", "revenue_by_day", "latest_quality_reports"]
)
def test_report_sort_order_matches_sql(spark, odd_dir, name):
    assert collect_tuples(QUERIES[name](spark, odd_dir)) == collect_tuples(
        run_duckdb_query(EXPECTED_SQL[name], odd_dir)
    )
