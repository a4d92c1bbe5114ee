"""Publisher behavior across micro-batches, restarts and crashes."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postflow.errors import DestinationMismatchError, SchemaMismatchError
from postflow.operators import publishing, records, upkeep
from postflow.operators.feed import classify_lines
from postflow.operators.keywords import KeywordMatcher
from postflow.schemas import ROUTE, STATUS
from postflow.sources.feed import stream_feed
from postflow.sources.parquet import BatchLimit, stream_parquet
from postflow.sources.topics import TopicStore
from postflow.streaming import publishers
from postflow.streaming.run import Run, stop_between_batches
from postflow.streaming.sinks import to_topics
from tests.support import (
    arrow_table,
    assert_rows_equal,
    time_at,
    drain,
    delete_last_commit,
    make_df,
    append_parquet_file,
    status,
    make_statuses_df,
)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "statuses").mkdir()
    return tmp_path / "statuses"


@pytest.fixture
def store(spark, tmp_path):
    return TopicStore(spark, tmp_path / "topics")


def stream_statuses(spark, source_dir):
    return stream_parquet(spark, str(source_dir), STATUS, BatchLimit(files=1))


def keys(store, *topics):
    return store.read(*topics).select("topic", "msg_key")


def expected_topic_keys(*post_ids):
    return [
        (topic, str(post_id)) for post_id in post_ids for topic in ("content", "info")
    ]


def test_restart_does_not_lose_or_duplicate_messages(spark, tmp_path, source, store):
    run = drain(tmp_path)
    subscriber_store = TopicStore(spark, tmp_path / "inbox")

    def publish_and_read():
        publishers.publish_records(
            stream_statuses(spark, source), store, "content", "info", "stream", run
        ).awaitTermination()
        to_topics(
            store.stream(), subscriber_store, drain(tmp_path, "reader")
        ).awaitTermination()

    publish_and_read()
    append_parquet_file(source, [status(1), status(1), status(2, "other")], STATUS)
    append_parquet_file(source, [status(3)], STATUS)
    publish_and_read()
    delete_last_commit(run)
    publish_and_read()
    assert_rows_equal(keys(store), expected_topic_keys(1, 1, 3))
    append_parquet_file(source, [status(1)], STATUS)
    publish_and_read()
    assert_rows_equal(keys(store), expected_topic_keys(1, 1, 1, 3))
    assert_rows_equal(subscriber_store.read(), store.read())


def test_mid_batch_crash_exposes_no_incomplete_pairs(spark, tmp_path, source, store):
    append_parquet_file(source, [status(1)], STATUS)
    run = drain(tmp_path)
    blocking_file = Path(store.live.path) / "topic=info"
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()

    def publish():
        publishers.publish_records(
            stream_statuses(spark, source), store, "content", "info", "stream", run
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        publish()
    assert (
        blocking_file.parent / "topic=content"
    ).is_dir(), "the batch had begun writing"
    assert store.read().isEmpty()
    blocking_file.unlink()
    publish()
    assert_rows_equal(keys(store), expected_topic_keys(1))


def test_orphan_files_from_lost_executor_are_ignored(spark, tmp_path, source, store):
    append_parquet_file(source, [status(1)], STATUS)
    publishers.publish_text(
        stream_statuses(spark, source), store, "t", "stream", drain(tmp_path)
    ).awaitTermination()
    (committed_file,) = Path(store.live.path).glob("topic=t/*/*/*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-orphan.parquet"))
    subscriber_store = TopicStore(spark, tmp_path / "inbox")
    to_topics(
        store.stream(), subscriber_store, drain(tmp_path, "reader")
    ).awaitTermination()
    assert store.read().count() == subscriber_store.read().count() == 1


def test_subscriber_receives_live_and_backfilled_messages_exactly_once(
    spark, tmp_path, source, store
):
    subscriber_store = TopicStore(spark, tmp_path / "inbox")
    subscriber_query = to_topics(
        store.stream("t"),
        subscriber_store,
        Run(str(tmp_path / "reader"), interval=timedelta(seconds=0.1)),
    )
    try:
        append_parquet_file(source, [status(1, "live stream")], STATUS)
        publishers.publish_text(
            stream_statuses(spark, source), store, "t", "stream", drain(tmp_path)
        ).awaitTermination()
        for _ in range(2):
            store.publish(
                publishing.build_matching_text_messages(
                    make_statuses_df(spark, status(2, "old\nstream")), "t", "stream"
                ),
                "old",
            )
        subscriber_query.processAllAvailable()
    finally:
        subscriber_query.stop()
    assert_rows_equal(
        subscriber_store.read().select("topic", "payload"),
        [("t", b"live stream"), ("t", b"old stream")],
    )


def test_mismatched_destination_and_checkpoint_are_rejected(
    spark, tmp_path, source, store
):
    append_parquet_file(source, [status(1)], STATUS)
    statuses = stream_statuses(spark, source)
    publishers.publish_text(
        statuses, store, "t", "stream", drain(tmp_path)
    ).awaitTermination()
    with pytest.raises(DestinationMismatchError, match="another job"):
        publishers.publish_text(
            statuses, store, "t", "stream", drain(tmp_path, "other")
        )
    with pytest.raises(DestinationMismatchError, match="another destination"):
        publishers.publish_text(
            statuses,
            TopicStore(spark, tmp_path / "new"),
            "t",
            "stream",
            drain(tmp_path),
        )
    assert store.read().count() == 1


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda table: table.drop_columns("lang"), "lang"),
        (
            lambda table: table.drop_columns("author").append_column(
                "author", pa.array([{"name": "x"}])
            ),
            "author.screen_name",
        ),
        (
            lambda table: table.drop_columns("id").append_column("id", pa.array(["1"])),
            "id is string",
        ),
    ],
)
def test_source_with_missing_or_mistyped_column_is_rejected(
    spark, tmp_path, source, store, damage, complaint
):
    append_parquet_file(source, damage(arrow_table([status(1)], STATUS)))
    with pytest.raises(SchemaMismatchError, match=complaint):
        publishers.publish_records(
            stream_statuses(spark, source),
            store,
            "content",
            "info",
            "stream",
            drain(tmp_path),
        )
    assert not store.root.exists()


def test_text_publisher_requires_only_text_column(spark, tmp_path, source, store):
    append_parquet_file(source, pa.table({"text": ["a stream"]}))
    publishers.publish_text(
        stream_statuses(spark, source), store, "t", "stream", drain(tmp_path)
    ).awaitTermination()
    assert store.read().count() == 1


def test_publisher_keeps_running_by_default_and_stops_gracefully(
    spark, tmp_path, source, store
):
    append_parquet_file(source, [status(1)], STATUS)
    run = Run(str(tmp_path / "progress"))
    assert run.interval.total_seconds() == 20
    query = publishers.publish_text(
        stream_statuses(spark, source), store, "t", "stream", run
    )
    while not (tmp_path / "progress" / "offsets" / "0").exists():
        assert not query.awaitTermination(1)
    stop_between_batches(query)
    assert not query.isActive and store.read().count() == 1


def test_malformed_feed_lines_are_quarantined_byte_for_byte(
    spark, tmp_path, source, store
):
    # Synthetic feed file with a keep-alive, a limit notice and two malformed lines.
    malformed_lines = [b'{"id":2,"text":"stream', b"\xff stream\r"]
    (source / "hour.jsonl").write_bytes(
        b"\n".join(
            [b'{"id":1,"text":"a\\nstream"}\r', b"", b'{"limit":{}}', *malformed_lines]
        )
    )
    lines = classify_lines(stream_feed(spark, str(source)))
    publishers.publish_text(
        lines, store, "t", "stream", drain(tmp_path), "bad"
    ).awaitTermination()
    assert_rows_equal(
        store.read().select("topic", "payload", F.col("props")["file_name"]),
        [
            ("t", b"a stream", None),
            *[("bad", line, "hour.jsonl") for line in malformed_lines],
        ],
    )


def test_posts_are_deduplicated_across_batches_and_restarts(
    spark, tmp_path, source, store
):
    run = drain(tmp_path)

    def make_delivery(post_id, day, text="stream"):
        return status(post_id, text, received_at=time_at(days=day), favorite_count=day)

    def publish():
        publishers.publish_first_deliveries(
            stream_statuses(spark, source), store, "t", "stream", run
        ).awaitTermination()

    append_parquet_file(
        source,
        [
            make_delivery(1, 2),
            make_delivery(1, 1),
            make_delivery(1, 1),
            make_delivery(2, 1, "no match yet"),
        ],
        STATUS,
    )
    append_parquet_file(
        source, [make_delivery(1, 2), make_delivery(2, 3), make_delivery(3, 3)], STATUS
    )
    publish()
    delete_last_commit(run)
    append_parquet_file(
        source,
        [make_delivery(1, 400), make_delivery(3, 400), make_delivery(4, 400)],
        STATUS,
    )
    publish()
    favorite_counts = {
        row.msg_key: json.loads(row.payload)["favorite_count"]
        for row in store.read().collect()
    }
    assert (
        favorite_counts == {"1": 1, "2": 3, "3": 3, "4": 400}
        and store.read().count() == 4
    )


def test_routing_is_idempotent_on_batch_replay(spark, tmp_path, source, store):
    routes = make_df(
        spark,
        [(1, "a/b", "live"), (2, "a/b", "stream"), (3, "c", "m\nl"), (4, "d", "a b")],
        ROUTE,
    )
    matcher = KeywordMatcher(routes, "topic")
    run = drain(tmp_path)
    append_parquet_file(
        source, [status(1, "stream\nlive"), status(2, "a b"), status(3, None)], STATUS
    )
    publishers.publish_routes(
        stream_statuses(spark, source), store, matcher, run
    ).awaitTermination()
    delete_last_commit(run)
    publishers.publish_routes(
        stream_statuses(spark, source), store, matcher, run
    ).awaitTermination()
    assert_rows_equal(
        store.read().select("topic", "payload"),
        [("a/b", b"stream live"), ("c", b"stream live")],
    )


def test_route_count_can_change_with_same_checkpoint(spark, tmp_path, source, store):
    run = drain(tmp_path)
    for post_id, route_count in enumerate((500, 501, 500)):
        matcher = KeywordMatcher(
            make_df(spark, [(n, "t", f"<{n}>") for n in range(route_count)], ROUTE),
            "topic",
        )
        append_parquet_file(source, [status(post_id, f"<{post_id}>")], STATUS)
        publishers.publish_routes(
            stream_statuses(spark, source), store, matcher, run
        ).awaitTermination()
        delete_last_commit(run)
    assert_rows_equal(store.read().select("payload"), [(b"<0>",), (b"<1>",), (b"<2>",)])


def test_latest_delivery_is_current_regardless_of_file_order_in_batch(
    spark, tmp_path, source, store
):
    for count in (5, 7, 0, 3, 6, 1, 4, 2):
        append_parquet_file(
            source,
            [status(1, favorite_count=count, received_at=time_at(seconds=count))],
            STATUS,
        )
    statuses = stream_parquet(spark, str(source), STATUS)
    publishers.publish_records(
        statuses, store, "c", "i", "stream", drain(tmp_path)
    ).awaitTermination()
    for messages in (store.read(), upkeep.compact_by_key(store.read())):
        assert_rows_equal(
            records.get_current_posts(messages, "c", "i").select("fav_count"), [(7,)]
        )
