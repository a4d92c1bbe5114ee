"""Queries that consume topics as text lines, raw messages or typed records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import records, upkeep
from postflow.operators.messages import explode_properties, decode_records
from postflow.queries.workspace import (
    Workspace,
    payload_text_column,
    payload_bytes,
    payload_hex_column,
)
from postflow.schemas import (
    CONTENT,
    CONTENT_RECORD,
    CONTENT_TOPIC,
    INFO,
    INFO_RECORD,
    INFO_TOPIC,
    TEXT_TOPIC,
)
from postflow.sources.lines import TextExportDestination
from postflow.sources.tables import Table
from postflow.sources.topics import TopicStore, filter_topics
from postflow.streaming import subscribers
from postflow.streaming.run import await_all
from postflow.streaming.subscribers import Subscription


def export_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the text topic and export it, one message per line."""
    workspace = Workspace(spark, data_dir)
    subscription = Subscription(TEXT_TOPIC)
    export = TextExportDestination(spark, workspace.path("export"))
    subscribers.export_lines(
        workspace.stream("topic_messages"),
        subscription,
        export,
        workspace.drain(subscription),
    ).awaitTermination()
    return export.read()


def export_in_topic_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the text topic to files whose name order preserves topic order, and return numbered lines."""
    workspace = Workspace(spark, data_dir)
    export = TextExportDestination(spark, workspace.path("export"))
    upkeep.export_ordered(workspace.table("topic_messages"), TEXT_TOPIC, export)
    return export.read_numbered()


def read_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the info topic without decoding it, and return one row per message and property."""
    workspace = Workspace(spark, data_dir)
    subscription = Subscription(INFO_TOPIC)
    sink = workspace.store("inbox")
    subscribers.deliver_messages(
        workspace.stream("topic_messages"),
        subscription,
        sink,
        workspace.drain(subscription),
    ).awaitTermination()
    return explode_properties(sink.read()).select(
        "message_id",
        "msg_key",
        "publish_time",
        payload_hex_column(),
        "prop_name",
        "prop_value",
    )


def read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid configured subscriptions concurrently and return the messages delivered to each."""
    workspace = Workspace(spark, data_dir)
    subscriptions, _ = subscribers.configured_subscriptions(
        workspace.table("subscriptions")
    )
    messages = workspace.stream("topic_messages")
    sinks = {
        sub: TopicStore(spark, sub.folder(workspace.path("inboxes")))
        for sub in subscriptions
    }
    await_all(
        *[
            subscribers.deliver_messages(messages, sub, sink, workspace.drain(sub))
            for sub, sink in sinks.items()
        ]
    )

    def format_deliveries(delivered: DataFrame, name: str, mode: str) -> DataFrame:
        return delivered.select(
            "message_id",
            F.lit(name).alias("subscription_name"),
            F.lit(mode).alias("read_mode"),
            "msg_key",
            payload_bytes(),
        )

    deliveries = [
        format_deliveries(sink.read(), sub.name, sub.mode)
        for sub, sink in sinks.items()
    ]
    return reduce(
        DataFrame.union,
        deliveries or [format_deliveries(workspace.store().read(), "", "")],
    )


def decode_content_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the content topic as typed records, flagging payloads that do not match the schema."""
    workspace = Workspace(spark, data_dir)
    subscription = Subscription(CONTENT_TOPIC)
    table = subscribers.received_records_table(
        spark, workspace.path("content"), CONTENT_RECORD
    )
    subscribers.receive_records(
        workspace.stream("topic_messages"),
        subscription,
        table,
        workspace.drain(subscription),
    ).awaitTermination()
    return _flatten_with_decode_state(table, CONTENT.names)


def decode_info_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored info topic into a typed table, flagging payloads that do not match the schema."""
    workspace = Workspace(spark, data_dir)
    table = subscribers.received_records_table(
        spark, workspace.path("info"), INFO_RECORD
    )
    table.replace(
        decode_records(
            filter_topics(workspace.table("topic_messages"), INFO_TOPIC), INFO_RECORD
        )
    )
    return _flatten_with_decode_state(table, INFO.names)


def _flatten_with_decode_state(table: Table, names: list[str]) -> DataFrame:
    flattened = table.read().select("message_id", "decode_state", "record.*")
    return flattened.toDF("message_id", "decode_state", *names)


def refilter_content_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the text topic ``content_live`` from the content records that mention ``live``."""
    workspace = Workspace(spark, data_dir)
    subscription = Subscription(CONTENT_TOPIC)
    store = workspace.store()
    topic = "content_live"
    subscribers.refilter_content(
        workspace.stream("topic_messages"),
        subscription,
        store,
        topic,
        "live",
        workspace.drain(subscription),
    ).awaitTermination()
    return store.read(topic).select("msg_key", payload_text_column())


def dead_letter_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both record topics into clean topics and return dead-letter messages with their reasons."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    subscribers.validate_records(
        workspace.stream("topic_messages"), store, workspace.drain("validator")
    ).awaitTermination()
    return store.read(records.DEAD_LETTER_TOPIC).select(
        "message_id",
        F.col("props")[records.SOURCE_PROPERTY].alias("topic"),
        "msg_key",
        payload_hex_column(),
        F.col("props")[records.REASON_PROPERTY].alias("reason"),
    )


def rejoin_record_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post by joining its latest valid content and info records."""
    return records.rejoined_posts(Workspace(spark, data_dir).table("topic_messages"))
