"""Tests for maintenance jobs that modify stored messages and posts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postflow.errors import ConcurrentUpdateError, DestinationMismatchError
from postflow.operators import feed, post_archive, upkeep
from postflow.queries.workspace import Workspace
from postflow.schemas import MESSAGE, STATUS
from postflow.sources.archive import MessageArchive, with_day_partition
from postflow.sources.lines import TextExportDestination
from postflow.sources.parquet import BatchLimit
from postflow.sources.topics import stream_messages
from postflow.streaming import subscribers
from tests.support import assert_rows_equal, drain, status, make_statuses_df


@pytest.fixture
def work(spark, awkward_data):
    return Workspace(spark, awkward_data)


@pytest.fixture
def archive(spark, tmp_path, awkward_data):
    archive = MessageArchive(spark, tmp_path / "archive")
    messages = stream_messages(
        spark, f"{awkward_data}/topic_messages.parquet", BatchLimit(files=1)
    )
    subscribers.archive_messages(messages, archive, drain(tmp_path)).awaitTermination()
    return archive


@pytest.fixture
def posts(spark, tmp_path, work):
    table = post_archive.get_post_table(spark, tmp_path / "posts")
    table.replace(work.table("post_archive"))
    return table


def assert_partitioned_by_day(archive):
    files = list(Path(archive.layer(1).path).glob("topic=*/utc_day=*/*.parquet"))
    assert (
        sum(pq.read_metadata(path).num_rows for path in files) == archive.read().count()
    )
    for path in files:
        rows = pq.ParquetFile(path).read(["publish_time", "message_id"]).to_pylist()
        sort_keys = [(row["publish_time"], row["message_id"]) for row in rows]
        assert sort_keys == sorted(sort_keys)
        assert {f"utc_day={publish_time.date()}" for publish_time, _ in sort_keys} == {
            path.parent.name
        }


def test_rewrite_partitions_by_topic_and_day_and_sorts_within_files(archive, work):
    upkeep.lay_out_by_day(archive)
    assert_rows_equal(
        archive.read().select(*MESSAGE.names), work.table("topic_messages")
    )
    assert_partitioned_by_day(archive)


def test_archive_rejects_mixed_streaming_and_batch_commits(
    spark, tmp_path, archive, work
):
    messages = with_day_partition(work.table("topic_messages"))
    with pytest.raises(DestinationMismatchError):
        archive.commit(messages)
    batch_archive = MessageArchive(spark, tmp_path / "loaded")
    batch_archive.commit(messages)
    with pytest.raises(DestinationMismatchError):
        subscribers.archive_messages(
            work.stream("topic_messages"), batch_archive, drain(tmp_path, "late")
        )


def test_incremental_rewrite_processes_only_new_messages(spark, tmp_path, work):
    archive = MessageArchive(spark, tmp_path)
    messages = work.table("topic_messages")
    is_old = F.col("message_id") < 4000
    for batch_filter in (is_old, ~is_old, F.lit(False)):
        archive.commit(with_day_partition(messages.filter(batch_filter)))
        upkeep.lay_out_by_day(archive)
    assert_rows_equal(archive.read().select(*MESSAGE.names), messages)
    assert (
        spark.read.parquet(archive.layer(2).path).count()
        == messages.filter(~is_old).count()
    )


def test_compaction_preserves_retained_messages_and_is_idempotent(archive, work):
    upkeep.compact_messages(archive)
    assert_partitioned_by_day(archive)
    compacted_df = archive.read().select(*MESSAGE.names)
    assert_rows_equal(
        compacted_df,
        work.table("topic_messages").join(compacted_df, "message_id", "left_semi"),
    )
    assert 0 < compacted_df.count() < work.table("topic_messages").count()
    upkeep.compact_messages(archive)
    assert_rows_equal(archive.read().select(*MESSAGE.names), compacted_df)


def test_expiry_preserves_retained_messages_and_is_idempotent(archive, work):
    upkeep.expire_messages(archive, work.table("subscriptions"))
    assert_partitioned_by_day(archive)
    retained_df = archive.read().select(*MESSAGE.names)
    assert_rows_equal(
        retained_df,
        work.table("topic_messages").join(retained_df, "message_id", "left_semi"),
    )
    assert 0 < retained_df.count() < work.table("topic_messages").count()
    upkeep.expire_messages(archive, work.table("subscriptions"))
    assert_rows_equal(archive.read().select(*MESSAGE.names), retained_df)


def test_export_files_concatenated_by_name_are_in_publish_order(
    spark, tmp_path, work, awkward_tables
):
    export = upkeep.export_ordered(
        work.table("topic_messages"), "tweets", TextExportDestination(spark, tmp_path)
    )
    files = sorted(Path(export.path).glob("part-*"))
    topic_rows = [
        row
        for row in awkward_tables["topic_messages"].to_pylist()
        if row["topic"] == "tweets"
    ]
    topic_rows.sort(key=lambda row: (row["publish_time"], row["message_id"]))
    expected = "".join(
        (row["payload"] or b"").decode(errors="replace") + "\n" for row in topic_rows
    )
    assert (
        len(files) > 1
        and b"".join(path.read_bytes() for path in files) == expected.encode()
    )


def test_merge_is_atomic_and_idempotent(posts, work):
    messages = work.table("topic_messages")
    failing_df = messages.withColumn(
        "publish_time", F.raise_error("made-up failure").cast("timestamp")
    )
    with pytest.raises(Exception, match="made-up failure"):
        post_archive.merge_records(posts, failing_df)
    assert_rows_equal(posts.read(), work.table("post_archive"))
    assert not posts.deltas(post_archive.merge_records(posts, messages)).isEmpty()
    merged_df = posts.read()
    assert posts.deltas(post_archive.merge_records(posts, messages)).isEmpty()
    assert_rows_equal(posts.read(), merged_df)


def test_apply_deletes_is_idempotent(posts, work):
    original_df = posts.read()
    deleted_df = posts.deltas(
        post_archive.apply_deletes(posts, work.table("feed_lines"))
    )
    assert_rows_equal(deleted_df.select("id"), [(7,), (9,), (2**53 + 1,)])
    assert posts.deltas(
        post_archive.apply_deletes(posts, work.table("feed_lines"))
    ).isEmpty()
    assert posts.read().count() == original_df.count() - 3


def test_ingest_parses_statuses_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path, work
):
    table = feed.get_feed_table(spark, tmp_path)
    lines = work.table("feed_lines")
    feed.ingest_feed(lines, table)
    statuses = feed.read_ingested_statuses(table)
    quarantined = feed.read_quarantined_lines(table)
    assert statuses.schema.simpleString() == STATUS.simpleString()
    assert (
        statuses.count() > 0
        and statuses.filter("id IS NULL OR received_at IS NULL").isEmpty()
    )
    assert quarantined.count() > 0
    assert_rows_equal(
        quarantined,
        lines.join(quarantined, "line_id", "left_semi").select(*quarantined.columns),
    )


def test_write_record_tables_rejects_overwrite(spark, tmp_path):
    statuses = make_statuses_df(spark, status(1), status(1), status(2, "other"))
    path = str(tmp_path / "records")
    post_archive.write_record_tables(statuses, "stream", path)
    assert [
        table.count() for table in post_archive.read_record_tables(spark, path)
    ] == [2, 2]
    with pytest.raises(ConcurrentUpdateError):
        post_archive.write_record_tables(statuses, "other", path)
