"""Compaction and retention for topic stores and message archives."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from postflow.operators import upkeep
from postflow.schemas import MESSAGE, SUBSCRIPTION
from postflow.sources.archive import MessageArchive
from postflow.sources.topics import TopicStore, read_messages, stream_messages
from postflow.streaming import subscribers
from postflow.streaming.sinks import to_topics
from tests.support import (
    assert_rows_equal,
    time_at,
    drain,
    make_df,
    append_parquet_file,
    messages_of,
    make_message,
)


def ids(messages_df):
    return sorted(row.message_id for row in messages_df.collect())


@pytest.mark.parametrize("kind", ["live", "batches", "archive"])
def test_existing_subscribers_are_unaffected_and_new_ones_skip_removed_messages(
    spark, tmp_path, kind
):
    path = str(tmp_path / "stored")
    store = (
        MessageArchive(spark, path) if kind == "archive" else TopicStore(spark, path)
    )

    def publish(*messages):
        if kind == "batches":
            store.publish(
                messages_of(spark, *messages), f"made/up {messages[0]['message_id']}"
            )
            return
        stream = stream_messages(
            spark, append_parquet_file(tmp_path / "landed", list(messages), MESSAGE)
        )
        job = subscribers.archive_messages if kind == "archive" else to_topics
        job(stream, store, drain(tmp_path, "publisher")).awaitTermination()

    def consume_ids(subscriber_name):
        run = drain(tmp_path, subscriber_name)
        sink = TopicStore(spark, tmp_path / subscriber_name)
        to_topics(
            stream_messages(spark, path, progress=run.progress), sink, run
        ).awaitTermination()
        return ids(sink.read())

    publish(
        make_message(1, "a/b", "expires"),
        make_message(2, "", "stays", time=time_at(days=3)),
        make_message(3, "k", "old", 7, time_at(days=2)),
    )
    assert consume_ids("old") == [1, 2, 3]
    publish(make_message(4, "k", "new", 7, time_at(days=3)))
    upkeep.compact_messages(store)
    upkeep.expire_before(store, time_at(days=1))
    publish(make_message(5, "k", None, 7, time_at(days=4)))
    assert consume_ids("old") == [1, 2, 3, 4, 5]
    assert consume_ids("new") == ids(read_messages(spark, path)) == [2, 4, 5]

    upkeep.compact_messages(store)
    for directory in store.superseded():
        shutil.rmtree(directory)
    publish(make_message(6, "k", "last", 8, time_at(days=5)))
    assert (consume_ids("old"), consume_ids("new")) == (
        [1, 2, 3, 4, 5, 6],
        [2, 4, 5, 6],
    )
    assert consume_ids("newest") == ids(read_messages(spark, path)) == [2, 6]


def test_expiry_rewrites_only_cutoff_day_partitions(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    timestamps = [time_at(hours=hour) for hour in range(6, 120, 12)]
    messages = [
        make_message(100 * topic_index + n, topic, "x", time=timestamp)
        for topic_index, topic in enumerate(["a/b", "slow"])
        for n, timestamp in enumerate(timestamps)
    ]
    store.publish(messages_of(spark, *messages))
    upkeep.lay_out_by_day(store)
    upkeep.expire_messages(
        store,
        make_df(spark, [("slow", None, timestamps[0])], SUBSCRIPTION),
        timedelta(hours=50),
    )
    assert ids(store.read()) == [*range(5, 10), *range(101, 110)]
    rewritten_df = spark.read.parquet(store.settled.layer(2).path)
    assert_rows_equal(rewritten_df.select("message_id"), [(5,), (101,)])
    superseded_partitions = sorted(
        "/".join(Path(path).parts[-2:])
        for path in store.superseded()
        if "utc_day" in path
    )
    assert superseded_partitions == [
        *(f"topic=a%2Fb/utc_day=2024-03-0{day}" for day in (4, 5, 6)),
        "topic=slow/utc_day=2024-03-04",
    ]
