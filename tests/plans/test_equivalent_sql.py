"""Check that every query with an equivalent SQL statement returns the same rows as DuckDB."""

from pathlib import Path

import duckdb
import pytest

from pulsemill.plans.registry import all_queries, get_equivalent_sql
from tests.helpers.tables import assert_same_rows

QUERIES = {
    name: query for name, query in all_queries().items() if get_equivalent_sql(query)
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, data_dir, database, name):
    expected = database.sql(get_equivalent_sql(QUERIES[name]))
    result = QUERIES[name](spark, data_dir)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
