"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.support import assert_rows_equal, check_concurrently, connect_duckdb
from tillsight.queries import catalog, sql


def assert_matches_sql(spark, data_dir: str, query_name: str) -> None:
    assert_rows_equal(
        catalog()[query_name](spark, data_dir),
        connect_duckdb(data_dir).sql(sql.statement(query_name)),
    )


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, all_shops, name):
    check_concurrently(
        all_shops, lambda data_dir: assert_matches_sql(spark, data_dir, name)
    )
