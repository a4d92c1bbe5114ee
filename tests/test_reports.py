"""Accuracy of approximate reports, and code paths specific to large or skewed input."""

import bisect

import pytest
from pyspark.sql import functions as F

from postflow.operators import keyword_reports, record_reports
from postflow.operators.keywords import KeywordMatcher
from postflow.queries import reports, reports_sql
from postflow.queries.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_query_plan,
)
from tests.test_text import any_token_contains


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_author_count(spark, data):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(data).sql(reports_sql.EXACT_KEYWORD_REACH).fetchall()
    }
    estimated = {
        (r.keyword, r.period): r
        for r in reports.approx_keyword_reach(spark, data).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (matches, authors) in exact.items():
        assert estimated[key].matches == matches
        assert abs(estimated[key].authors - authors) <= max(0.03 * authors, 1)


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, data):
    lags_by_day = dict(
        connect_duckdb(data).sql(reports_sql.EXACT_PUBLISH_LAGS).fetchall()
    )
    daily_rows = reports.approx_publish_lag(spark, data).collect()
    assert {row.utc_day for row in daily_rows} == lags_by_day.keys()
    for row in daily_rows:
        lags = lags_by_day[row.utc_day]
        assert (row.messages, row.max_ms) == (len(lags), lags[-1])
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(
                bisect.bisect_left(lags, value) + 1,
                bisect.bisect_right(lags, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(lags)) <= 0.002 * len(lags) + 1
                for rank in ranks
            )


def assert_frequent_tokens(report_df, data_dir):
    exact = connect_duckdb(data_dir).sql(reports_sql.EXACT_TOKEN_SHARES).fetchall()
    estimates = dict(report_df.collect())
    assert estimates and len(estimates) == report_df.count()
    for token, exact_count, total_texts in exact:
        if token in estimates:
            assert (
                exact_count >= 0.004 * total_texts
                and abs(estimates.pop(token) - exact_count) <= 0.001 * total_texts
            )
        else:
            assert exact_count < 0.005 * total_texts
    assert not estimates


def test_frequent_tokens_are_within_error_bounds(spark, data):
    assert_frequent_tokens(reports.approx_frequent_tokens(spark, data), data)


@pytest.mark.parametrize("counters", [2**15, 2**10])
def test_frequent_tokens_with_more_tokens_than_counters(
    spark, tmp_path, capsys, counters
):
    # Each text has a unique token, and three common tokens have frequencies near the thresholds.
    token_intervals = {"above": 199, "between": 222, "below": 251}
    common_tokens = [
        F.when(F.col("id") % interval == 0, token)
        for token, interval in token_intervals.items()
    ]
    texts_df = spark.range(0, 150_000, 1, 3).select(
        F.concat_ws(" ", "id", *common_tokens).alias("text")
    )
    texts_df.write.parquet(str(tmp_path / "statuses.parquet"))
    report_df = keyword_reports.frequent_tokens(
        Workspace(spark, tmp_path).table("statuses"), counters=counters
    )
    assert "approx_top_k" in get_query_plan(report_df, capsys)
    assert_frequent_tokens(report_df, tmp_path)


@pytest.mark.parametrize("slices", [1, 7, 150])
def test_count_versions_is_independent_of_slice_count(spark, awkward_data, slices):
    messages_df = Workspace(spark, awkward_data).table("topic_messages")
    versions_df = record_reports.count_versions(messages_df, slices=slices)
    assert_matches_sql(versions_df, reports_sql.COUNT_HISTORY, awkward_data)


def test_keyword_matcher_agrees_with_reference_implementation(
    spark, awkward_data, awkward_tables
):
    workspace = Workspace(spark, awkward_data)
    matcher = KeywordMatcher(workspace.table("keyword_routes"))
    keywords = sorted(set(awkward_tables["keyword_routes"]["keyword"].to_pylist()))
    expected = [
        (text, [keyword for keyword in keywords if any_token_contains(text, keyword)])
        for text in awkward_tables["statuses"]["text"].to_pylist()
    ]
    assert_rows_equal(matcher.tag(workspace.table("statuses").select("text")), expected)


@pytest.mark.parametrize("count", [0, 500, 5000])
@pytest.mark.parametrize("label", ["keyword", "topic"])
def test_keyword_matcher_handles_any_number_of_routes(spark, count, label):
    routes_df = spark.range(count).select(
        F.format_string("<%d>", "id").alias("keyword"), F.lit("t").alias("topic")
    )
    texts_df = spark.createDataFrame([("a<7> <499>b",), ("<7 >",)], "text string")
    expected_labels = (
        {"keyword": ["<499>", "<7>"], "topic": ["t"]}[label] if count else []
    )
    assert_rows_equal(
        KeywordMatcher(routes_df, label).tag(texts_df),
        [("a<7> <499>b", expected_labels), ("<7 >", [])],
    )
