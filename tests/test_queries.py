"""Every built-in query with an exact result matches its reference SQL."""

import pytest

from postflow.queries import (
    consuming,
    consuming_sql,
    flows,
    flows_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    publishing,
    publishing_sql,
    reports,
    reports_sql,
    upkeep,
    upkeep_sql,
)
from postflow.queries.catalog import QUERIES
from tests.support import assert_matches_sql

MODULES = (
    (publishing, publishing_sql),
    (consuming, consuming_sql),
    (flows, flows_sql),
    (upkeep, upkeep_sql),
    (reports, reports_sql),
    (live, live_sql),
    (learning, learning_sql),
)

EXACT_QUERIES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in MODULES
    for name, sql in vars(sql_module).items()
    if name.isupper() and callable(getattr(query_module, name.lower(), None))
]


@pytest.mark.parametrize("query, sql", EXACT_QUERIES)
def test_query_matches_sql_on_sample_data(spark, medium_data, query, sql):
    assert assert_matches_sql(query(spark, medium_data), sql, medium_data) > 0


@pytest.mark.parametrize("query, sql", EXACT_QUERIES)
def test_query_matches_sql_on_edge_case_data(spark, awkward_data, query, sql):
    assert assert_matches_sql(query(spark, awkward_data), sql, awkward_data) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_data, name):
    expected = (
        [("total", None, None, 0, 0, 0, 0)] if name == "engagement_rollup" else []
    )
    assert QUERIES[name](spark, empty_data).collect() == expected
