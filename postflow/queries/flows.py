"""End-to-end pipelines from the raw feed to subscribers, plus restart and crash recovery scenarios."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.errors import PostflowError
from postflow.functions.times import MINUTE
from postflow.operators import feed, post_archive, records, upkeep
from postflow.operators.publishing import QUARANTINE_TOPIC
from postflow.plans.materialize import collect_aggregates
from postflow.plans.positions import with_row_numbers
from postflow.plans.reduce import get_last_per_key
from postflow.queries.workspace import KEYWORD, Workspace
from postflow.schemas import (
    CONTENT,
    CONTENT_RECORD,
    CONTENT_TOPIC,
    INFO,
    INFO_RECORD,
    INFO_TOPIC,
    STATUS,
    TEXT_TOPIC,
    TOPIC_ORDER,
)
from postflow.sources.feed import write_feed, append_feed_files, stream_feed
from postflow.sources.lines import TextExportDestination
from postflow.sources.parquet import stream_parquet
from postflow.sources.topics import filter_topics
from postflow.streaming import post_updates, publishers, subscribers
from postflow.streaming.run import await_all
from postflow.streaming.sinks import to_topics
from postflow.streaming.subscribers import Subscription

logger = logging.getLogger(__name__)

# In the restart scenarios, only data older than this cutoff is available to the first run.
FIRST_BATCH_CUTOFF = datetime(2024, 3, 7, tzinfo=UTC)

# Minimum number of files per write of statuses, so that a batch must preserve order across files.
NUM_LANDED_FILES = 4

# Exceeds the directory name length limit of any file system.
_UNWRITABLE_SUFFIX = "_" * 1100


def ingest_feed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed into a typed table and return every line with its kind and parsed fields."""
    workspace = Workspace(spark, data_dir)
    table = feed.get_feed_table(spark, workspace.path("feed"))
    feed.ingest_feed(workspace.table("feed_lines"), table)
    return table.read().select(
        "line_id",
        "kind",
        "id",
        "text",
        "created_at",
        "favorite_count",
        "retweet_count",
        "lang",
        "author.screen_name",
        "place.country",
    )


def feed_to_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to files, publish the matching texts, and export the topic as text lines."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    publishers.publish_text(
        _stream_landed_feed(workspace),
        store,
        TEXT_TOPIC,
        KEYWORD,
        workspace.drain(),
        QUARANTINE_TOPIC,
    ).awaitTermination()
    subscription = Subscription(TEXT_TOPIC)
    export = TextExportDestination(spark, workspace.path("export"))
    subscribers.export_lines(
        store.stream(), subscription, export, workspace.drain(subscription)
    ).awaitTermination()
    return export.read()


def feed_to_typed_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to files, publish the matching records, and consume each topic with its schema."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    publishers.publish_records(
        _stream_landed_feed(workspace),
        store,
        CONTENT_TOPIC,
        INFO_TOPIC,
        KEYWORD,
        workspace.drain(),
        QUARANTINE_TOPIC,
    ).awaitTermination()

    content_table = subscribers.received_records_table(
        spark, workspace.path("content"), CONTENT_RECORD
    )
    info_table = subscribers.received_records_table(
        spark, workspace.path("info"), INFO_RECORD
    )
    sinks = {
        Subscription(CONTENT_TOPIC): content_table,
        Subscription(INFO_TOPIC): info_table,
    }
    messages = store.stream()
    await_all(
        *[
            subscribers.receive_records(messages, sub, table, workspace.drain(sub))
            for sub, table in sinks.items()
        ]
    )

    content_df, info_df = (
        table.read()
        .select("topic", "msg_key", "record.*")
        .toDF("topic", "msg_key", *schema.names)
        for table, schema in ((content_table, CONTENT), (info_table, INFO))
    )
    return content_df.unionByName(info_df, allowMissingColumns=True)


def feed_to_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw feed's matching records and deletions, and apply them to the post archive."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    archive = post_archive.get_post_table(spark, workspace.path("posts"))
    archive.replace(workspace.table("post_archive"))
    lines = feed.classify_lines(workspace.stream("feed_lines"))
    publishers.publish_changes(
        lines, store, CONTENT_TOPIC, INFO_TOPIC, KEYWORD, workspace.drain()
    ).awaitTermination()
    run = workspace.drain("archiver")
    post_updates.update_posts(
        store.stream(progress=run.progress), archive, run
    ).awaitTermination()
    return archive.read()


def read_in_send_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records in two runs, and number each topic's messages in stored order.

    ``is_current`` indicates whether compaction would retain the message.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    landing_dir = workspace.path("statuses")
    statuses = workspace.table("statuses")
    before_cutoff = F.col("received_at") < FIRST_BATCH_CUTOFF
    num_files = max(
        NUM_LANDED_FILES, int(spark.conf.get("spark.sql.shuffle.partitions")) // 2
    )
    for batch_filter in (before_cutoff, ~before_cutoff):
        batch_df = statuses.filter(batch_filter).repartitionByRange(
            num_files, "received_at", "id"
        )
        batch_df.sortWithinPartitions("received_at", "id").write.mode("append").parquet(
            landing_dir
        )
        status_stream = stream_parquet(spark, landing_dir, STATUS)
        publishers.publish_records(
            status_stream, store, CONTENT_TOPIC, INFO_TOPIC, KEYWORD, workspace.drain()
        ).awaitTermination()

    stored_df = store.read()
    join_keys = ["message_id", "topic"]
    # Compaction only checks whether a payload is null, so truncate payloads to avoid shuffling their bytes.
    truncated_df = stored_df.select(
        "topic", "msg_key", *TOPIC_ORDER, F.substring("payload", 1, 0).alias("payload")
    )
    current_df = upkeep.compact_by_key(truncated_df).select(
        *join_keys, F.lit(True).alias("is_current")
    )
    messages = with_row_numbers(
        stored_df, ["topic"], TOPIC_ORDER, "position_no", slot=MINUTE
    )
    metadata_cols = (*join_keys, "position_no", "msg_key")
    content_df = records.decode_content(filter_topics(messages, CONTENT_TOPIC)).select(
        *metadata_cols, "text"
    )
    info_df = records.decode_info(filter_topics(messages, INFO_TOPIC)).select(
        *metadata_cols, "fav_count", "retweet_count"
    )
    combined_df = content_df.unionByName(info_df, allowMissingColumns=True)
    return (
        combined_df.join(current_df, join_keys, "left")
        .drop("message_id")
        .fillna({"is_current": False})
    )


def raw_files_to_current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as its original text files, publish the records, and return each post's latest delivery.

    The files arrive in two batches, with a publisher restart in between. The position columns give
    the position of the post's latest message in each topic.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    landing_dir = workspace.path("feed")
    lines = workspace.table("feed_lines")
    post_cutoff_file = F.when(
        F.col("landed_at") >= FIRST_BATCH_CUTOFF, F.col("file_name")
    )
    before_cutoff = F.col("file_name") < (
        collect_aggregates(lines, first=F.min(post_cutoff_file)).first or ""
    )
    for batch_filter in (before_cutoff, ~before_cutoff):
        append_feed_files(lines.filter(batch_filter), landing_dir)
        feed_stream = feed.classify_lines(stream_feed(spark, landing_dir))
        publishers.publish_records(
            feed_stream,
            store,
            CONTENT_TOPIC,
            INFO_TOPIC,
            KEYWORD,
            workspace.drain(),
            QUARANTINE_TOPIC,
        ).awaitTermination()

    messages = with_row_numbers(
        store.read(CONTENT_TOPIC, INFO_TOPIC), ["topic"], TOPIC_ORDER, "position"
    )

    def get_latest_messages(topic: str, position_col: str) -> DataFrame:
        topic_df = filter_topics(messages, topic).select(
            "msg_key", "payload", F.col("position").alias(position_col)
        )
        return get_last_per_key(topic_df, ["msg_key"], [position_col])

    content_df = records.decode_content(
        get_latest_messages(CONTENT_TOPIC, "content_position")
    )
    info_df = records.decode_info(
        get_latest_messages(INFO_TOPIC, "info_position")
    ).drop("id")
    return content_df.join(info_df, "msg_key").select(
        "id", "content_position", "info_position", *CONTENT.names[1:], *INFO.names[1:]
    )


def _stream_landed_feed(workspace: Workspace) -> DataFrame:
    write_feed(workspace.table("feed_lines"), workspace.path("feed"))
    return feed.classify_lines(stream_feed(workspace.spark, workspace.path("feed")))


def resume_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the text topic in three runs of one subscription, each to its own destination.

    Messages older than the cutoff are published before the first run, none before the second, and
    the rest before the third. Each run resumes using only the subscription's saved progress.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    subscription = Subscription(TEXT_TOPIC)
    stored_df = subscription.select(workspace.table("topic_messages"))
    before_cutoff = F.col("publish_time") < FIRST_BATCH_CUTOFF
    messages, export_dfs = store.stream(), []
    for run_no, batch_df in enumerate(
        [stored_df.filter(before_cutoff), None, stored_df.filter(~before_cutoff)],
        start=1,
    ):
        if batch_df is not None:
            store.publish(batch_df)
        export = TextExportDestination(spark, workspace.path(f"export-{run_no}"))
        subscribers.export_lines(
            messages, subscription, export, workspace.drain(subscription)
        ).awaitTermination()
        export_dfs.append(
            export.read().select(F.lit(run_no).alias("run_no"), "line_text")
        )
    return reduce(DataFrame.union, export_dfs)


def restart_record_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the record publisher, and count the messages per key after each phase.

    The first attempt fails mid-batch, with the content file open and the info topic
    unwritable. The publisher is then restarted three times: to finish that batch, with no
    new input, and after the remaining statuses arrive. ``delivered`` counts the messages
    received by a subscriber that catches up after the crash and after every restart.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    subscriber_store = workspace.store("inbox")
    landing_dir = workspace.path("statuses")
    statuses = workspace.table("statuses")
    before_cutoff = F.col("received_at") < FIRST_BATCH_CUTOFF
    statuses.filter(before_cutoff).write.parquet(landing_dir)
    status_stream = stream_parquet(spark, landing_dir, STATUS)
    message_stream = store.stream()

    def run_publisher(info_topic: str = INFO_TOPIC) -> None:
        publishers.publish_records(
            status_stream, store, CONTENT_TOPIC, info_topic, KEYWORD, workspace.drain()
        ).awaitTermination()

    def run_subscriber() -> None:
        to_topics(
            message_stream, subscriber_store, workspace.drain("subscriber")
        ).awaitTermination()

    try:
        run_publisher(INFO_TOPIC + _UNWRITABLE_SUFFIX)
    except StreamingQueryException:
        logger.info("the publisher crashed as rehearsed")
    else:
        if not store.read().isEmpty():
            raise PostflowError(
                f"{store.root} took an over-long topic name, so no crash was rehearsed"
            )
    run_subscriber()

    # Reading a store pins its current file listing, so each DataFrame is a snapshot of that phase.
    snapshots = {}
    for phase in ("after_crash", "after_idle", "after_rest"):
        if phase == "after_rest":
            statuses.filter(~before_cutoff).write.mode("append").parquet(landing_dir)
        run_publisher()
        run_subscriber()
        snapshots[phase] = store.read()
    snapshots["delivered"] = subscriber_store.read()

    phase_dfs = [
        df.select("topic", "msg_key", F.lit(phase).alias("phase"))
        for phase, df in snapshots.items()
    ]
    return (
        reduce(DataFrame.union, phase_dfs)
        .groupBy("topic", "msg_key")
        .agg(*[F.count_if(F.col("phase") == phase).alias(phase) for phase in snapshots])
    )
