"""Queries that publish posts and other rows to topics and read back the published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.times import HOUR, ntz_to_timestamp
from postflow.operators import post_archive, publishing
from postflow.operators.keywords import KeywordMatcher, Watchlist
from postflow.operators.messages import (
    MessageOrder,
    explode_properties,
    decode_records,
    to_record_messages,
    to_text_messages,
)
from postflow.plans.positions import with_row_numbers
from postflow.queries.workspace import (
    KEYWORD,
    Workspace,
    payload_text_column,
    payload_bytes,
    payload_hex_column,
)
from postflow.schemas import CONTENT_TOPIC, INFO_TOPIC, STATUS, TEXT_TOPIC, TOPIC_ORDER
from postflow.sources.topics import filter_topics
from postflow.streaming import publishers
from postflow.streaming.sinks import to_topics


def publish_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the single-line text of every matching status to the text topic."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    publishers.publish_text(
        workspace.stream("statuses"), store, TEXT_TOPIC, KEYWORD, workspace.drain()
    ).awaitTermination()
    return store.read(TEXT_TOPIC).select("topic", "msg_key", payload_text_column())


def publish_record_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each matching status's content and info records to their topics, keyed by id."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    publishers.publish_records(
        workspace.stream("statuses"),
        store,
        CONTENT_TOPIC,
        INFO_TOPIC,
        KEYWORD,
        workspace.drain(),
    ).awaitTermination()
    return store.read(CONTENT_TOPIC, INFO_TOPIC).select(
        "topic", "msg_key", payload_text_column()
    )


def route_keywords_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each status to every topic that has a matching route, reading the feed once."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    matcher = KeywordMatcher(workspace.table("keyword_routes"), label="topic")
    publishers.publish_routes(
        workspace.stream("statuses"), store, matcher, workspace.drain()
    ).awaitTermination()
    return store.read().select("topic", payload_text_column())


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statuses that contain an archived author's name, and number the messages per name."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    watchlist = Watchlist(workspace.table("post_archive").select("screen_name"))
    publishers.publish_watchlist(
        workspace.stream("statuses"),
        store,
        "tweets_watched",
        watchlist,
        workspace.drain(),
    ).awaitTermination()
    post_id = F.col("props")["post_id"].cast("long").alias("post_id")
    numbered_df = with_row_numbers(
        store.read(), ["msg_key"], TOPIC_ORDER, "position_no", slot=HOUR
    )
    return numbered_df.select("msg_key", "position_no", post_id, payload_text_column())


def stream_split_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream matching texts to the main topic, routing late or undated ones to separate topics."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    publishers.publish_by_lateness(
        workspace.stream("statuses"), store, TEXT_TOPIC, KEYWORD, workspace.drain()
    ).awaitTermination()
    return store.read().select("topic", "msg_key", payload_text_column())


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of matching posts, publishing only the first delivery of each."""
    workspace = Workspace(spark, data_dir)
    store, topic = workspace.store(), "tweets_once"
    publishers.publish_first_deliveries(
        workspace.stream("statuses"),
        store,
        topic,
        KEYWORD,
        workspace.drain("publisher"),
    ).awaitTermination()
    return decode_records(store.read(topic), publishers.FIRST_DELIVERY_RECORD).select(
        "msg_key", "record.*"
    )


def backfill_text_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill matching stored statuses into a non-empty topic, submitting the backfill twice.

    Named writes are idempotent, so the second submission is a no-op.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    store.publish(
        filter_topics(workspace.table("topic_messages"), TEXT_TOPIC), "history"
    )
    backfill_df = publishing.build_backfill_messages(
        workspace.table("statuses"), TEXT_TOPIC, KEYWORD
    )
    for _ in range(2):
        store.publish(backfill_df, f"backfill-{KEYWORD}")
    return store.read(TEXT_TOPIC).select("msg_key", payload_hex_column())


def split_status_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matching statuses to content and info tables, and return them joined on row key."""
    workspace = Workspace(spark, data_dir)
    post_archive.write_record_tables(
        workspace.table("statuses"), KEYWORD, workspace.path("records")
    )
    content_df, info_df = post_archive.read_record_tables(
        spark, workspace.path("records")
    )
    return content_df.join(info_df.drop("id"), "row_key").drop("row_key")


def publish_with_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish matching texts with language and country properties, and return one row per property."""
    workspace = Workspace(spark, data_dir)
    store, topic = workspace.store(), "tweets_tagged"
    store.publish(
        publishing.build_tagged_messages(workspace.table("statuses"), topic, KEYWORD)
    )
    return explode_properties(store.read(topic)).select(
        "msg_key", payload_text_column(), "prop_name", "prop_value"
    )


def publish_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each document's unmodified text as raw bytes, with no key or schema."""
    workspace = Workspace(spark, data_dir)
    store, topic = workspace.store(), "raw_texts"
    store.publish(to_text_messages(workspace.table("documents"), topic, F.col("text")))
    return store.read(topic).select("msg_key", payload_bytes(), payload_hex_column())


def publish_unkeyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders as unkeyed JSON records and decode them with the same schema."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    topic = "order_records"
    orders = workspace.table("orders")
    store.publish(to_record_messages(orders, topic, orders.schema))
    decoded_df = decode_records(store.read(topic), orders.schema).select(
        "msg_key", "record.*"
    )
    return _with_epoch_millis(decoded_df, "o_orderdate").select(
        "msg_key",
        "o_orderkey",
        "o_custkey",
        "o_orderstatus",
        "o_totalprice",
        "o_orderdate_ms",
        "o_orderpriority",
    )


def publish_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events as JSON records keyed by user, keeping duplicate keys, and decode them."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    topic = "event_records"
    events = workspace.stream("events")
    by_event_time = MessageOrder(key=["ts", "event_id"])
    messages = to_record_messages(
        events, topic, events.schema, key=F.col("user_id"), order=by_event_time
    )
    to_topics(messages, store, workspace.drain()).awaitTermination()
    decoded_df = decode_records(store.read(topic), events.schema).select(
        "msg_key", "record.*"
    )
    return _with_epoch_millis(decoded_df, "ts").select(
        "msg_key", "event_id", "ts_ms", "user_id", "event_type", "value", "props"
    )


def mirror_nested_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every status in full as nested JSON, and decode it with the status schema."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    topic = "statuses_full"
    statuses = workspace.table("statuses")
    store.publish(
        to_record_messages(
            statuses,
            topic,
            STATUS,
            F.col("id"),
            order=publishing.infer_feed_order(statuses),
        )
    )
    return (
        decode_records(store.read(topic), STATUS)
        .select("msg_key", "record.*")
        .select(
            "msg_key",
            "id",
            "text",
            "created_at",
            "favorite_count",
            "retweet_count",
            "lang",
            F.col("author").isNotNull().alias("has_author"),
            "author.screen_name",
            F.col("place").isNotNull().alias("has_place"),
            "place.country",
            "received_at",
        )
    )


def _with_epoch_millis(df: DataFrame, name: str) -> DataFrame:
    has_timezone = dict(df.dtypes)[name] == "timestamp"
    return df.withColumn(
        f"{name}_ms",
        F.unix_millis(name if has_timezone else ntz_to_timestamp(F.col(name))),
    )
