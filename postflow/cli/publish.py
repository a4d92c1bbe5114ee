"""Commands that publish to topics."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.cli.options import (
    KEYWORD,
    MESSAGE_SOURCE,
    RAW_FEED,
    ROUTES,
    STATE_PARTITIONS,
    STATUS_SOURCE,
    STORE_DESTINATION,
    STREAMING_OPTIONS,
    TOPIC,
    command,
    instant,
    load_line_stream,
    optional_option,
    required_option,
    build_run_config,
    load_status_stream,
)
from postflow.operators import publishing
from postflow.operators.keywords import KeywordMatcher, Watchlist
from postflow.schemas import CONTENT_TOPIC, INFO_TOPIC, ROUTE, STATUS
from postflow.sources.feed import read_feed
from postflow.sources.parquet import read_parquet
from postflow.sources.topics import TopicStore, read_messages, read_messages_between
from postflow.streaming import publishers

_PUBLISHER_OPTIONS = (STATUS_SOURCE, STORE_DESTINATION, RAW_FEED, *STREAMING_OPTIONS)
_PUBLICATION_NAME = required_option(
    "--name", "name of this publication; submitting it again adds nothing"
)


@command(*_PUBLISHER_OPTIONS, TOPIC, KEYWORD)
def publish_text(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish the one-line text of every post that mentions a keyword.

    Invalid raw feed lines are routed to the feed_quarantine topic.
    """
    statuses = load_status_stream(spark, args)
    store = TopicStore(spark, args.destination)
    return publishers.publish_text(
        statuses,
        store,
        args.topic,
        args.keyword,
        build_run_config(args),
        _get_quarantine_topic(args),
    )


@command(
    *_PUBLISHER_OPTIONS,
    required_option("--content-topic", "topic for id, text, author and date"),
    required_option("--info-topic", "topic for id, counts, language and country"),
    KEYWORD,
)
def publish_records(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish every post that mentions a keyword as two JSON records, keyed by its id.

    Invalid raw feed lines are routed to the feed_quarantine topic.
    """
    statuses = load_status_stream(spark, args)
    store = TopicStore(spark, args.destination)
    return publishers.publish_records(
        statuses,
        store,
        args.content_topic,
        args.info_topic,
        args.keyword,
        build_run_config(args),
        _get_quarantine_topic(args),
    )


@command(
    required_option(
        "--source",
        "Parquet table of feed lines, or with --raw-feed a folder of landed files",
    ),
    STORE_DESTINATION,
    RAW_FEED,
    *STREAMING_OPTIONS,
    optional_option(
        "--content-topic", "topic for id, text, author and date", default=CONTENT_TOPIC
    ),
    optional_option(
        "--info-topic", "topic for id, counts, language and country", default=INFO_TOPIC
    ),
    KEYWORD,
)
def publish_changes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish records for matching posts and a tombstone for every delete notice."""
    store = TopicStore(spark, args.destination)
    topics = (args.content_topic, args.info_topic)
    return publishers.publish_changes(
        load_line_stream(spark, args),
        store,
        *topics,
        args.keyword,
        build_run_config(args),
    )


@command(*_PUBLISHER_OPTIONS, ROUTES)
def publish_routes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish each post to every topic that has a matching keyword."""
    matcher = KeywordMatcher(read_parquet(spark, args.routes, ROUTE), label="topic")
    store = TopicStore(spark, args.destination)
    return publishers.publish_routes(
        load_status_stream(spark, args), store, matcher, build_run_config(args)
    )


@command(
    *_PUBLISHER_OPTIONS,
    TOPIC,
    required_option("--keywords", "Parquet table of any size that holds the keywords"),
    optional_option("--column", "its column of keywords", default="keyword"),
)
def publish_watchlist(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish each post once per watchlist keyword it mentions."""
    watchlist = Watchlist(spark.read.parquet(args.keywords).select(args.column))
    statuses = load_status_stream(spark, args)
    store = TopicStore(spark, args.destination)
    return publishers.publish_watchlist(
        statuses, store, args.topic, watchlist, build_run_config(args)
    )


@command(*_PUBLISHER_OPTIONS, TOPIC, KEYWORD, STATE_PARTITIONS)
def publish_once(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish each matching post once, deduplicating feed redeliveries."""
    statuses = load_status_stream(spark, args)
    store = TopicStore(spark, args.destination)
    return publishers.publish_first_deliveries(
        statuses, store, args.topic, args.keyword, build_run_config(args)
    )


@command(*_PUBLISHER_OPTIONS, TOPIC, KEYWORD)
def publish_fresh(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish matching posts, routing late and undated posts to separate topics."""
    statuses = load_status_stream(spark, args)
    store = TopicStore(spark, args.destination)
    return publishers.publish_by_lateness(
        statuses, store, args.topic, args.keyword, build_run_config(args)
    )


@command(STATUS_SOURCE, STORE_DESTINATION, TOPIC, KEYWORD, _PUBLICATION_NAME)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a text topic with matching stored posts in a single batch."""
    statuses = read_parquet(spark, args.source, STATUS)
    _publish_named(
        spark,
        args,
        publishing.build_backfill_messages(statuses, args.topic, args.keyword),
    )


@command(
    MESSAGE_SOURCE,
    STORE_DESTINATION,
    required_option("--start", "first publish time to replay", type=instant),
    required_option("--end", "first publish time not to replay", type=instant),
    _PUBLICATION_NAME,
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish a time range of every topic to <topic>_replay."""
    messages = read_messages_between(spark, args.source, args.start, args.end)
    _publish_named(
        spark, args, publishing.build_replay_messages(messages, args.start, args.end)
    )


@command(
    required_option("--source", "folder of raw feed files"),
    STORE_DESTINATION,
    _PUBLICATION_NAME,
)
def retract(spark: SparkSession, args: Namespace) -> None:
    """Publish tombstones to the store's record topics for posts deleted in the feed."""
    tombstones = publishing.build_tombstones(
        read_messages(spark, args.destination), read_feed(spark, args.source)
    )
    _publish_named(spark, args, tombstones)


def _get_quarantine_topic(args: Namespace) -> str | None:
    return publishing.QUARANTINE_TOPIC if args.raw_feed else None


def _publish_named(spark: SparkSession, args: Namespace, messages: DataFrame) -> None:
    is_new = TopicStore(spark, args.destination).publish(messages, args.name)
    print(
        f"{args.name} is published"
        if is_new
        else f"{args.name} was published before; nothing is added"
    )


COMMANDS = (
    publish_text,
    publish_records,
    publish_changes,
    publish_routes,
    publish_watchlist,
    publish_once,
    publish_fresh,
    backfill,
    replay,
    retract,
)
