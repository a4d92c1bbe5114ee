"""The post archive stays in sync with the topics, and repairing incomplete record pairs is idempotent."""

from postflow.operators import feed, post_archive, publishing, repair
from postflow.queries import flows_sql
from postflow.queries.workspace import KEYWORD, Workspace
from postflow.schemas import CONTENT_TOPIC, FEED_LINE, INFO_TOPIC
from postflow.sources.parquet import stream_parquet
from postflow.sources.topics import TopicStore
from postflow.streaming import post_updates, publishers, sinks
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    time_at,
    drain,
    delete_last_commit,
    append_parquet_file,
    messages_of,
    status,
    make_statuses_df,
    make_message,
)


def update_posts_and_drop_last_commit(store, archive, base_dir):
    """Process all available messages, then delete the last commit so the next run replays that batch."""
    run = drain(base_dir, "subscriber")
    post_updates.update_posts(
        store.stream(progress=run.progress), archive, run
    ).awaitTermination()
    delete_last_commit(run)


def test_archive_matches_reference_sql_after_each_run(
    spark, tmp_path, monkeypatch, awkward_data, awkward_tables
):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    data_dir = tmp_path / "data"
    store = TopicStore(spark, tmp_path / "topics")
    append_parquet_file(
        data_dir / "post_archive.parquet", awkward_tables["post_archive"]
    )
    archive = post_archive.get_post_table(spark, tmp_path / "posts")
    archive.replace(Workspace(spark, awkward_data).table("post_archive"))
    for chunk in awkward.parts(awkward_tables["feed_lines"], 3):
        lines = feed.classify_lines(
            stream_parquet(
                spark,
                append_parquet_file(data_dir / "feed_lines.parquet", chunk),
                FEED_LINE,
            )
        )
        run = drain(tmp_path, "publisher")
        publishers.publish_changes(
            lines, store, CONTENT_TOPIC, INFO_TOPIC, KEYWORD, run
        ).awaitTermination()
        update_posts_and_drop_last_commit(store, archive, tmp_path)
        assert (
            assert_matches_sql(archive.read(), flows_sql.FEED_TO_POST_ARCHIVE, data_dir)
            > 0
        )


def test_unmatched_record_is_buffered_and_deletion_is_permanent(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "topics")
    archive = post_archive.get_post_table(spark, tmp_path / "posts")

    def publish_and_read_archive(*messages):
        store.publish(messages_of(spark, *messages))
        update_posts_and_drop_last_commit(store, archive, tmp_path)
        return archive.read().select("id", "text", "fav_count")

    assert_rows_equal(
        publish_and_read_archive(
            make_message(1, CONTENT_TOPIC, {"Id": 1, "text": "a"}, 1),
            make_message(2, INFO_TOPIC, None, 2),
        ),
        [],
    )
    late_messages = [
        make_message(4 + n, topic, {"Id": 2}, 2, time_at(days=1))
        for n, topic in enumerate([CONTENT_TOPIC, INFO_TOPIC])
    ]
    assert_rows_equal(
        publish_and_read_archive(
            make_message(3, INFO_TOPIC, {"Id": 1, "favCount": 5}, 1), *late_messages
        ),
        [(1, "a", 5)],
    )


def test_replay_backfills_missing_posts_without_overwriting_newer_data(spark, tmp_path):
    def build_record_messages(day, *post_ids):
        rows = [
            status(
                n, f"stream {day}", favorite_count=day, received_at=time_at(days=day)
            )
            for n in post_ids
        ]
        return publishing.build_matching_record_messages(
            make_statuses_df(spark, *rows), CONTENT_TOPIC, INFO_TOPIC, "stream"
        )

    backfill_store = TopicStore(spark, tmp_path / "missed")
    store = TopicStore(spark, tmp_path / "topics")
    backfill_store.publish(
        build_record_messages(0, 2).union(build_record_messages(1, 1, 2))
    )
    backfill_store.publish(
        messages_of(spark, make_message(1, INFO_TOPIC, None, 3, time_at(days=1)))
    )
    archive = post_archive.get_post_table(spark, tmp_path / "posts")
    for messages in (
        build_record_messages(2, 1, 3),
        publishing.build_replay_messages(
            backfill_store.read(), time_at(), time_at(days=2)
        ),
    ):
        store.publish(messages)
        update_posts_and_drop_last_commit(store, archive, tmp_path)
    assert_rows_equal(
        archive.read().select("id", "text", "fav_count", "updated_at"),
        [(1, "stream 2", 2, time_at(days=2)), (2, "stream 1", 1, time_at(days=1))],
    )


def test_repair_pairs_is_idempotent(spark, tmp_path, awkward_data):
    workspace = Workspace(spark, awkward_data)
    store = TopicStore(spark, tmp_path)
    archive_df = workspace.table("post_archive")
    post_id = archive_df.first().id
    store.publish(
        messages_of(spark, make_message(1, INFO_TOPIC, {"Id": post_id}, post_id))
    )
    assert_rows_equal(
        repair.repair_pairs(store, archive_df),
        [(post_id, CONTENT_TOPIC, repair.REPAIRED)],
    )
    assert (
        repair.repair_pairs(store, archive_df).isEmpty() and store.read().count() == 2
    )
