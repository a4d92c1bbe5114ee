"""Maintenance queries for stored topics and the post archive. Each runs on a copy in scratch space."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators import (
    dead_letters,
    post_archive,
    publishing,
    records,
    repair,
    upkeep,
)
from postflow.plans.positions import with_row_numbers
from postflow.queries.workspace import Workspace, payload_bytes, payload_hex_column
from postflow.schemas import CONTENT, CONTENT_TOPIC, INFO, INFO_TOPIC, TOPIC_ORDER
from postflow.sources.archive import MessageArchive, with_day_partition
from postflow.sources.id_ranges import IdRangeTable
from postflow.sources.tables import CHANGE
from postflow.sources.topics import TopicStore, filter_topics
from postflow.streaming import migration, subscribers
from postflow.streaming.run import await_all
from postflow.streaming.sinks import to_topics

REPLAY_START = datetime(2024, 3, 6, tzinfo=UTC)
REPLAY_END = datetime(2024, 3, 8, tzinfo=UTC)

# In subscribe_after_upkeep, messages older than MAINTENANCE_AT are published before maintenance
# runs, and those older than EXPIRY_CUTOFF expire.
MAINTENANCE_AT = datetime(2024, 3, 8, tzinfo=UTC)
EXPIRY_CUTOFF = datetime(2024, 3, 5, tzinfo=UTC)

# Number of small files per core that the messages are split into before a rewrite.
SMALL_FILES_PER_CORE = 4


def compact_keyed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest message per key, dropping keys whose latest message is a tombstone."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    store.publish(upkeep.compact_by_key(workspace.table("topic_messages")))
    return store.read().select(
        "message_id", "topic", "msg_key", "publish_time", payload_hex_column()
    )


def expire_read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages older than 72 hours, except those that a subscription has yet to read."""
    workspace = Workspace(spark, data_dir)
    archive = _create_message_archive(workspace, workspace.table("topic_messages"))
    upkeep.expire_messages(archive, workspace.table("subscriptions"))
    return archive.read().select(
        "message_id", "topic", "msg_key", "publish_time", payload_bytes()
    )


def rewrite_topics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topics as many small files, then rewrite them partitioned by topic and day."""
    workspace = Workspace(spark, data_dir)
    num_files = SMALL_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    archive = _create_message_archive(
        workspace,
        workspace.table("topic_messages").repartition(num_files, "message_id"),
    )
    upkeep.lay_out_by_day(archive)
    return archive.read().select(
        "message_id",
        "topic",
        "utc_day",
        "msg_key",
        "publish_time",
        payload_hex_column(),
        _property_count(),
    )


def subscribe_after_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run compaction and retention between two publishes, and return what two subscribers receive.

    ``old`` reads before and after maintenance and receives every message once. ``new`` subscribes
    at the end and receives the retained messages plus those published after maintenance.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    messages = workspace.table("topic_messages")

    def consume_backlog(subscriber: str) -> DataFrame:
        sink = workspace.store(subscriber)
        run_options = workspace.drain(subscriber)
        to_topics(
            store.stream(progress=run_options.progress), sink, run_options
        ).awaitTermination()
        return sink.read().withColumn("subscriber", F.lit(subscriber))

    is_before_maintenance = F.col("publish_time") < MAINTENANCE_AT
    store.publish(messages.filter(is_before_maintenance))
    consume_backlog("old")
    upkeep.compact_messages(store)
    upkeep.expire_before(store, EXPIRY_CUTOFF)
    store.publish(messages.filter(~is_before_maintenance))
    received = consume_backlog("old").union(consume_backlog("new"))
    return received.select(
        "subscriber",
        "message_id",
        "topic",
        "msg_key",
        "publish_time",
        payload_hex_column(),
    )


def repair_half_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each post's missing content or info record, and return outcomes with the decoded records."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    store.publish(
        workspace.table("topic_messages").filter(
            F.col("topic").isin(CONTENT_TOPIC, INFO_TOPIC)
        )
    )
    outcomes = repair.repair_pairs(store, workspace.table("post_archive"))
    content = records.decode_valid_content(store.read(CONTENT_TOPIC)).select(
        "topic", *CONTENT.names
    )
    info = records.decode_valid_info(store.read(INFO_TOPIC)).select(
        "topic", *INFO.names
    )
    published = content.unionByName(info, allowMissingColumns=True).withColumnRenamed(
        "topic", "missing_topic"
    )
    return outcomes.join(published, ["id", "missing_topic"], "left")


def migrate_topic_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all topics and subscriptions, resume the subscriptions, and return the new store's messages.

    ``delivered`` is the number of times a migrated subscription received the message.
    ``is_current`` indicates whether compaction would keep it.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    subscriptions = migration.migrate(
        workspace.table("topic_messages"), workspace.table("subscriptions"), store
    )
    sinks = {
        sub: TopicStore(spark, sub.folder(workspace.path("inboxes")))
        for sub in subscriptions
    }

    def resume_subscription(sub: subscribers.Subscription) -> StreamingQuery:
        run_options = sub.run(store.subscriptions, until_drained=True)
        return subscribers.deliver_messages(
            store.stream(progress=run_options.progress), sub, sinks[sub], run_options
        )

    await_all(*map(resume_subscription, subscriptions))
    join_keys = ["topic", "message_id"]
    received = reduce(
        DataFrame.union, [sink.read() for sink in sinks.values()], store.read().limit(0)
    )
    delivery_counts = received.groupBy(*join_keys).agg(F.count("*").alias("delivered"))
    compacted = upkeep.compact_by_key(store.read()).select(
        *join_keys, F.lit(True).alias("is_current")
    )
    return (
        with_row_numbers(store.read(), ["topic"], TOPIC_ORDER, "position_no")
        .join(delivery_counts, join_keys, "left")
        .join(compacted, join_keys, "left")
        .fillna({"delivered": 0, "is_current": False})
        .select(
            "topic",
            "position_no",
            "msg_key",
            payload_hex_column(),
            F.coalesce(_property_count(), F.lit(0)).alias("prop_count"),
            "delivered",
            "is_current",
        )
    )


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the record topics' dead letters, redrive the repairable ones, and return each outcome."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    store.publish(
        filter_topics(
            records.route_dead_letters(workspace.table("topic_messages")),
            records.DEAD_LETTER_TOPIC,
        )
    )
    outcomes = dead_letters.redrive(store)
    envelope_columns = (dead_letters.original_message_id(), "msg_key")
    content = records.decode_content(
        store.read(CONTENT_TOPIC + dead_letters.RETRY_SUFFIX)
    )
    info = records.decode_info(store.read(INFO_TOPIC + dead_letters.RETRY_SUFFIX))
    redriven = content.select(*envelope_columns, *CONTENT.names).unionByName(
        info.select(*envelope_columns, *INFO.names), allowMissingColumns=True
    )
    return outcomes.join(redriven, "message_id", "left")


def _create_message_archive(
    workspace: Workspace, messages: DataFrame
) -> MessageArchive:
    archive = MessageArchive(workspace.spark, workspace.path("archive"))
    archive.commit(with_day_partition(messages))
    return archive


def _property_count() -> Column:
    return F.array_size(F.map_keys("props")).alias("prop_count")


def replay_topic_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish two days of every topic to its replay topic, byte for byte."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    store.publish(
        publishing.build_replay_messages(
            workspace.table("topic_messages"), REPLAY_START, REPLAY_END
        )
    )
    source_id = F.col("props")["replay_of"].cast("long").alias("source_id")
    return store.read().select(
        source_id, "topic", "msg_key", payload_hex_column(), _property_count()
    )


def retract_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a tombstone to the record topics for every live post with a delete notice in the feed."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    store.publish(
        publishing.build_tombstones(
            workspace.table("topic_messages"), workspace.table("feed_lines")
        )
    )
    return store.read().select("topic", "msg_key", payload_bytes())


def upsert_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the record topics into the post archive, and return each row with its merge outcome."""
    workspace = Workspace(spark, data_dir)
    archive = _copy_post_archive(workspace)
    step = post_archive.merge_records(archive, workspace.table("topic_messages"))
    outcomes = archive.deltas(step).select("id", F.col(CHANGE).alias("outcome"))
    return archive.read().join(outcomes, "id", "left").fillna({"outcome": "kept"})


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete archived posts that have a delete notice in the feed."""
    workspace = Workspace(spark, data_dir)
    archive = _copy_post_archive(workspace)
    post_archive.apply_deletes(archive, workspace.table("feed_lines"))
    return archive.read()


def _copy_post_archive(workspace: Workspace) -> IdRangeTable:
    archive = post_archive.get_post_table(workspace.spark, workspace.path("posts"))
    archive.replace(workspace.table("post_archive"))
    return archive
