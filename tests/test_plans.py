"""Physical plans retain the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from postflow.operators import publishing, records, upkeep
from postflow.operators.keywords import KeywordMatcher
from postflow.plans.lookup import skew_aware_left_join
from postflow.plans.materialize import cached
from postflow.queries import reports
from postflow.queries.catalog import QUERIES
from postflow.queries.workspace import Workspace
from postflow.session import settings
from postflow.sources.topics import TopicStore, filter_topics
from tests.support import assert_rows_equal, time_at, get_query_plan

REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ == reports.__name__
]


@pytest.fixture
def work(spark, small_data):
    return Workspace(spark, small_data)


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "messages_of",
    [
        lambda workspace: publishing.build_matching_text_messages(
            workspace.table("statuses"), "t", "stream"
        ),
        lambda workspace: publishing.build_matching_record_messages(
            workspace.table("statuses"), "c", "i", "stream"
        ),
        lambda workspace: publishing.route_texts_by_lateness(
            workspace.table("statuses"), "t", "stream"
        ),
        lambda workspace: publishing.route_texts_by_keyword(
            workspace.table("statuses"),
            KeywordMatcher(workspace.table("keyword_routes"), "topic"),
        ),
        lambda workspace: records.route_dead_letters(workspace.table("topic_messages")),
        lambda workspace: publishing.build_tagged_messages(
            workspace.table("statuses"), "t", "stream"
        ),
        lambda workspace: publishing.build_replay_messages(
            workspace.table("topic_messages"), time_at(), time_at(days=1)
        ),
    ],
    ids=["text", "records", "lateness", "routes", "dead letters", "tagged", "replay"],
)
def test_publishers_scan_once_and_never_shuffle(work, capsys, messages_of):
    operators = parse_plan_operators(get_query_plan(messages_of(work), capsys))
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


def test_keyword_filter_is_pushed_down_and_scan_reads_only_text(work, capsys):
    plan = get_query_plan(
        publishing.build_matching_text_messages(work.table("statuses"), "t", "stream"),
        capsys,
    )
    assert (
        "StringContains(text,stream)" in plan
        and "ReadSchema: struct<text:string>" in plan
    )


def test_single_topic_read_prunes_other_partitions(spark, work, tmp_path, capsys):
    store = TopicStore(spark, tmp_path)
    store.publish(work.table("topic_messages"))
    plan = get_query_plan(store.read("tweets").select("payload"), capsys)
    assert re.search(r"PartitionFilters: \[.*topic.*tweets", plan)
    # The row index is generated at read time, not stored.
    assert "ReadSchema: struct<payload:binary,_tmp_metadata_row_index:bigint>" in plan


def test_filter_on_decoded_fields_parses_json_once(work, capsys):
    content_df = records.decode_valid_content(work.table("topic_messages")).where(
        F.col("text").contains("live")
    )
    plan = get_query_plan(filter_topics(content_df, "tweets_content"), capsys)
    assert len(re.findall(r"from_json|JsonToStructs", plan)) == 1
    assert "EqualTo(topic,tweets_content)" in plan


def test_get_current_posts_shuffles_each_topic_once(spark, work, capsys):
    operators = parse_plan_operators(
        get_query_plan(records.get_current_posts(work.table("topic_messages")), capsys)
    )
    assert operators.count("Exchange") == 2


def test_compaction_partially_aggregates_before_single_shuffle(work, capsys):
    plan = get_query_plan(upkeep.compact_by_key(work.table("topic_messages")), capsys)
    assert (
        parse_plan_operators(plan).count("Exchange") == 1 and "partial_max_by" in plan
    )


def test_top_posts_applies_partial_limit_before_shuffle(spark, small_data, capsys):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(reports.top_posts(spark, small_data), capsys),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    spark, small_data, capsys, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = parse_plan_operators(
            get_query_plan(QUERIES[name](spark, small_data), capsys)
        )
    assert not [
        operator
        for operator in operators
        if re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", operator)
    ]
    # count_history broadcasts only the posts at its slice boundaries, two per slice.
    assert "BroadcastExchange" not in operators or name == "count_history"


def test_skew_aware_join_does_not_shuffle_hot_keys(spark):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(0, 6000, 1, 6).select("id", join_key.alias("key"))
    lookup_df = spark.range(0, 5000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_settings):
        joined_df = skew_aware_left_join(
            skewed_df, lookup_df, ["key"], heavy_one_in=100
        )
        assert_rows_equal(
            joined_df,
            skewed_df.join(lookup_df, "key", "left").select(*joined_df.columns),
        )
        # Two hot keys (7 and null) cover two thirds of the rows, which stay in their six input partitions.
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 1000
        )


def test_cached_materializes_entire_batch_in_one_stage(spark):
    sc = spark.sparkContext
    rows_computed = spark.sparkContext.accumulator(0)
    source_rdd = sc.parallelize([(1,), (1,), (None,)], 4).map(
        lambda row: rows_computed.add(1) or row
    )
    sc.setJobGroup("filling", "")
    with cached(spark.createDataFrame(source_rdd, "id long")) as cached_df:
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert rows_computed.value == 3
        assert_rows_equal(cached_df, [(1,), (1,), (None,)])
        assert rows_computed.value == 3
    tracker = sc.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("filling")
    ] == [1]
