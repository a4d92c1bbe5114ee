"""Row numbers are independent of partitioning, and stored messages are numbered without being copied."""

import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postflow.functions.times import HOUR
from postflow.plans import positions
from postflow.plans.positions import with_row_numbers
from postflow.queries import flows, flows_sql, publishing
from postflow.schemas import CONTENT_TOPIC, STATUS
from postflow.session import settings
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    time_at,
    append_parquet_file,
    sum_shuffle_metric,
    status,
)

ROW_SCHEMA = "key string, time timestamp, number long"
ORDER_COLUMNS = ["time", "number"]


@pytest.mark.parametrize("slot", [None, HOUR], ids=["ranges", "slots"])
def test_positions_match_window_row_number_per_key(spark, slot):
    times = [
        None,
        time_at(days=-30_000),
        time_at(microseconds=-1),
        time_at(),
        time_at(minutes=59),
        time_at(hours=1),
        time_at(days=9),
    ]
    df = spark.createDataFrame(
        list(itertools.product([None, "", "a"], times, [None, 1, 1, 2])), ROW_SCHEMA
    )
    row_number_col = F.row_number().over(
        Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    )
    expected_df = df.dropna(subset="key").withColumn("position", row_number_col)
    assert_rows_equal(
        with_row_numbers(df, ["key"], ORDER_COLUMNS, "position", slot), expected_df
    )
    assert with_row_numbers(
        df.limit(0), ["key"], ORDER_COLUMNS, "position", slot
    ).isEmpty()


@pytest.mark.parametrize("minutes_apart", [1, 0], ids=["over time", "at one instant"])
def test_single_key_numbering_is_distributed_across_tasks(
    spark, monkeypatch, minutes_apart
):
    monkeypatch.setattr(positions, "MOST_IN_A_SLOT", 100)
    df = spark.createDataFrame(
        [("a", time_at(minutes=n * minutes_apart), n) for n in range(1, 6001)],
        ROW_SCHEMA,
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.files.minPartitionNum": "8"},
    ):
        numbered_df = with_row_numbers(df, ["key"], ORDER_COLUMNS, "position", HOUR)
        result_pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(result_pdf) == 6000 and result_pdf["position"].equals(
        result_pdf["number"]
    )
    assert result_pdf["task"].value_counts().max() < 2000


def test_timelines_read_topic_directly_and_shuffle_once(spark, small_data):
    timelines = publishing.stream_watchlist_alerts(spark, small_data)
    assert any("/topic=tweets_watched/" in file for file in timelines.inputFiles())
    # Each message is shuffled once, as is the row count of each non-empty time bucket.
    assert sum_shuffle_metric(timelines) <= 2 * timelines.count()


def test_records_are_numbered_and_compacted_directly_from_topics(spark, tmp_path):
    # Synthetic deliveries: duplicates, a post redelivered after the restart, and null values.
    redelivery = status(
        1, "a stream\nagain", received_at=time_at(days=5), favorite_count=None
    )
    rows = [
        status(2),
        status(1),
        status(1),
        status(3, text=None),
        status(4, name=None),
        redelivery,
        redelivery,
    ]
    append_parquet_file(tmp_path / "statuses.parquet", rows, STATUS)
    published_df = flows.read_in_send_order(spark, tmp_path)
    assert (
        assert_matches_sql(published_df, flows_sql.READ_IN_SEND_ORDER, tmp_path) == 12
    )
    assert any(f"/topic={CONTENT_TOPIC}/" in file for file in published_df.inputFiles())
    non_topic_files = [
        file for file in published_df.inputFiles() if "/topic=" not in file
    ]
    assert (
        "payload" not in spark.read.parquet(*non_topic_files, mergeSchema=True).columns
    )
