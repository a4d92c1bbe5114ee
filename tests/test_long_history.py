"""Trigger cost, new-subscriber cost and state size do not grow with the length of the history."""

import re
import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from postflow.operators import upkeep
from postflow.schemas import MESSAGE, STATUS
from postflow.session import settings
from postflow.sources import publications
from postflow.sources.parquet import BatchLimit, stream_parquet
from postflow.sources.topics import TopicStore, read_messages_between, stream_messages
from postflow.streaming import hashtags, publishers
from postflow.streaming.run import Run, run_with_periodic_restart
from postflow.streaming.sinks import for_each_batch, to_topics
from tests.support import (
    arrow_table,
    assert_rows_equal,
    time_at,
    drain,
    delete_last_commit,
    append_parquet_file,
    status,
    make_message,
)


@pytest.fixture
def store(spark, tmp_path):
    return TopicStore(spark, tmp_path / "topics")


class RecordingSubscriber:
    """A subscriber that records the message IDs of each micro-batch."""

    def __init__(self, store, run):
        self.store = store
        self.run = run
        self.batches = {}

    def start(self, limit=BatchLimit()):
        def record_batch(batch_df, batch_id):
            self.batches[batch_id] = [
                row.message_id for row in batch_df.select("message_id").collect()
            ]
            return True

        return for_each_batch(
            self.store.stream(limit=limit, progress=self.run.progress),
            self.run,
            record_batch,
        )

    def catch_up(self):
        self.start().awaitTermination()
        return sorted(sum(self.batches.values(), []))


def write_message(message_id, path, **fields):
    """Write a single-message publication without starting a Spark job."""
    append_parquet_file(
        Path(path) / "topic=t",
        arrow_table(
            [make_message(message_id, "t", "x", **fields)], MESSAGE
        ).drop_columns("topic"),
    )


def publish(store, message_ids):
    for message_id in message_ids:
        store.batches.append(lambda path: write_message(message_id, path))


def count_discovered_files(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def test_file_listing_stays_constant_and_late_publication_is_delivered(
    spark, tmp_path, store
):
    subscriber = RecordingSubscriber(store, drain(tmp_path))
    listed_file_counts = []

    def write_slow_publication(path):
        """Write a year-old message in a publication that starts first and commits last."""
        write_message(-1, path, time=time_at(days=-365))
        for start, end in [(0, 20), (20, 520), (520, 1020)]:
            publish(store, range(start, end - 1))
            subscriber.catch_up()
            publish(store, [end - 1])
            assert subscriber.catch_up() == list(range(end))
            count_before = count_discovered_files(spark)
            subscriber.catch_up()
            listed_file_counts.append(count_discovered_files(spark) - count_before)

    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    ):
        assert store.batches.append(write_slow_publication, "slow")
    assert 0 < listed_file_counts[0] == listed_file_counts[1] == listed_file_counts[2]
    assert subscriber.catch_up() == list(range(-1, 1020))


def test_subscriber_stopped_mid_backlog_skips_no_segments(tmp_path, monkeypatch, store):
    monkeypatch.setattr(publications, "SEGMENT_SIZE", 2)
    publish(store, range(23))
    subscriber = RecordingSubscriber(
        store, Run(str(tmp_path / "progress"), interval=timedelta(days=10_000))
    )
    for expected_batches in range(1, 4):
        query = subscriber.start(BatchLimit(files=7))
        while (
            len(subscriber.batches) < expected_batches
            or query.status["isTriggerActive"]
        ):
            assert not query.awaitTermination(1)
        query.stop()
    delete_last_commit(subscriber.run)
    subscriber.run = Run(subscriber.run.progress, until_drained=True)
    assert subscriber.catch_up() == list(range(23))


def test_periodic_restart_delivers_messages_exactly_once(tmp_path, monkeypatch, store):
    monkeypatch.setattr(publications, "SEGMENT_SIZE", 2)
    subscriber = RecordingSubscriber(
        store, Run(str(tmp_path / "progress"), interval=timedelta(seconds=0.1))
    )
    stop_event, queries = threading.Event(), []

    def start_queries():
        queries.append(subscriber.start())
        publish(store, range(5 * len(queries), 5 * len(queries) + 5))
        queries[-1].processAllAvailable()
        if len(queries) == 3:
            stop_event.set()
        return queries[-1:]

    run_with_periodic_restart(start_queries, timedelta(seconds=0.1), stop_event)
    assert sorted(sum(subscriber.batches.values(), [])) == list(range(5, 20))
    assert not any(query.isActive for query in queries)
    assert "segment={0000000005," in str(queries[-1].lastProgress)


def test_concurrent_publications_are_numbered_consecutively_and_deduplicated_by_name(
    monkeypatch, store
):
    monkeypatch.setattr(publications, "SEGMENT_SIZE", 4)

    def submit(number):
        return store.batches.append(
            lambda path: write_message(number // 3, path), f"name {number // 3}"
        )

    with ThreadPoolExecutor(6) as pool:
        assert sum(pool.map(submit, range(30))) == 10
    assert store.batches.next_number() == 10
    assert_rows_equal(
        store.read().select("message_id"), [(number,) for number in range(10)]
    )


def test_expired_sink_partitions_are_never_read_and_can_be_deleted(
    spark, tmp_path, store
):
    def stream_to_store(*id_day_pairs):
        rows = [
            make_message(message_id, "t", "x", time=time_at(days=day))
            for message_id, day in id_day_pairs
        ]
        messages = stream_messages(
            spark, append_parquet_file(tmp_path / "landed", rows, MESSAGE)
        )
        to_topics(messages, store, drain(tmp_path, "publisher")).awaitTermination()

    stream_to_store((0, 0), (1, 1), (2, 2), (3, 3))
    # Corrupt the two expiring day partitions so that any attempt to read them fails.
    expired_files = sorted(Path(store.live.path).glob("topic=t/utc_day=*/*/*.parquet"))[
        :2
    ]
    for path in expired_files:
        path.write_bytes(bytes(path.stat().st_size))
    upkeep.expire_before(store, time_at(days=2))
    stream_to_store((4, 0), (5, 4))
    assert RecordingSubscriber(store, drain(tmp_path, "new")).catch_up() == [2, 3, 4, 5]

    superseded = list(map(Path, store.superseded()))
    assert sorted(path.parent.name for path in superseded) == [
        f"utc_day=2024-03-0{day}" for day in (4, 5, 6, 7)
    ]
    for directory in superseded:
        shutil.rmtree(directory)
    assert not any(path.exists() for path in expired_files)
    assert RecordingSubscriber(store, drain(tmp_path, "newest")).catch_up() == [
        2,
        3,
        4,
        5,
    ]
    assert_rows_equal(store.read().select("message_id"), [(2,), (3,), (4,), (5,)])


def test_backlog_drains_in_size_limited_batches(spark, tmp_path, store):
    for post_id in range(7):
        source_dir = append_parquet_file(
            tmp_path / "statuses", [status(post_id)], STATUS
        )
    limit = BatchLimit(bytes=int(2.5 * next(Path(source_dir).iterdir()).stat().st_size))
    query = publishers.publish_text(
        stream_parquet(spark, source_dir, STATUS, limit),
        store,
        "t",
        "stream",
        drain(tmp_path),
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2, 1]
    assert store.read().count() == 7


def test_tracking_keeps_one_state_row_per_author_and_hashtag_without_python_udfs(
    spark, tmp_path, capsys
):
    table = hashtags.ranking_table(spark, tmp_path / "table")
    run = drain(tmp_path)

    def track_and_count_state_rows(*author_minute_pairs):
        rows = [
            status(1, "#a", name, created_at=time_at(minutes=minute))
            for name, minute in author_minute_pairs
        ]
        statuses = stream_parquet(
            spark, append_parquet_file(tmp_path / "statuses", rows, STATUS), STATUS
        )
        with settings(
            spark,
            {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"},
        ):
            query = hashtags.track_hashtags(statuses, table, run)
        query.awaitTermination()
        query.explain()
        assert not re.search("Python|Arrow", capsys.readouterr().out)
        return query.lastProgress.stateOperators[-1].numRowsTotal

    assert track_and_count_state_rows(("ann", 120), ("bob", 120)) == 2
    assert (
        track_and_count_state_rows(
            *[("ann", minute) for minute in (120, 135, 135, 300)]
        )
        == 2
    )
    author_counts = {
        75: 2,
        90: 2,
        105: 2,
        120: 2,
        135: 1,
        255: 1,
        270: 1,
        285: 1,
        300: 1,
    }
    assert_rows_equal(
        table.read(),
        [
            (time_at(minutes=minute), 1, "a", count)
            for minute, count in author_counts.items()
        ],
    )


def test_time_range_read_prunes_other_day_partitions(spark, tmp_path, store):
    start, end = time_at(days=1), time_at(days=2)
    times = [start - timedelta.resolution, start, end - timedelta.resolution, end]
    unpartitioned_dir = append_parquet_file(
        tmp_path / "plain",
        [make_message(n, "t", "x", time=time) for n, time in enumerate(times)],
        MESSAGE,
    )
    to_topics(
        stream_messages(spark, unpartitioned_dir), store, drain(tmp_path)
    ).awaitTermination()
    for message_id, time in [(4, time_at(hours=30)), (5, time_at())]:
        store.batches.append(lambda path: write_message(message_id, path, time=time))
    out_of_range_files = list(
        Path(store.live.path).glob("*/utc_day=2024-03-0[46]/*/part-*")
    )
    assert len(out_of_range_files) == 2
    # Corrupt the out-of-range day partitions so that any attempt to read them fails.
    for file in out_of_range_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert_rows_equal(
        read_messages_between(spark, store.root.path, start, end).select("message_id"),
        [(1,), (2,), (4,)],
    )
    assert_rows_equal(
        read_messages_between(spark, unpartitioned_dir, start, end).select(
            "message_id"
        ),
        [(1,), (2,)],
    )
