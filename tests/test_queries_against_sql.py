"""Compare every query that has a SQL equivalent against DuckDB, using sample data and edge-case tables."""

import re

import pytest

from clicktally.queries.catalog import all_queries
from tests.support.compare import assert_matches_sql, get_query_plan

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES_WITH_SQL[name].run(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    assert_matches_sql(result_df, data_dir, QUERIES_WITH_SQL[name].sql)
