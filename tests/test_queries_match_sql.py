"""Test that every query with reference SQL returns the same result as DuckDB."""

import pytest

from tallyline.jobs import load_reference_sql, discover_queries
from tests.comparison import assert_same_table, connect_duckdb

QUERIES = discover_queries()
SQL = load_reference_sql()


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = connect_duckdb(data_dir).sql(SQL[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, data_dir).toArrow(), expected)
