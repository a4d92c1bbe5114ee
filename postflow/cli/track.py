"""Commands that keep a table up to date from a stream."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.cli.options import (
    KEYWORD,
    MESSAGE_SOURCE,
    RAW_FEED,
    ROUTES,
    STATE_PARTITIONS,
    STATUS_SOURCE,
    STREAMING_OPTIONS,
    TABLE_DESTINATION,
    command,
    load_message_stream,
    optional_option,
    required_option,
    build_run_config,
    load_status_stream,
    build_subscription_run_config,
)
from postflow.cli.report import OUTPUT, write_or_show
from postflow.operators.keywords import KeywordMatcher
from postflow.schemas import CONTENT_TOPIC, INFO_TOPIC, ROUTE
from postflow.sources.parquet import read_parquet
from postflow.sources.topics import filter_topics
from postflow.streaming import (
    hashtags,
    keyword_traffic,
    latest_counts,
    record_join,
    sessions,
)
from postflow.streaming.subscribers import Subscription

_STATUS_JOB_OPTIONS = (STATUS_SOURCE, TABLE_DESTINATION, RAW_FEED, *STREAMING_OPTIONS)
_MESSAGE_JOB_OPTIONS = (MESSAGE_SOURCE, TABLE_DESTINATION, *STREAMING_OPTIONS)
_INFO_TOPIC = optional_option(
    "--info-topic", "topic of info records", default=INFO_TOPIC
)

_READERS = {
    "windows": lambda spark, path: keyword_traffic.window_table(spark, path).read(),
    "spikes": lambda spark, path: keyword_traffic.current_alerts(
        keyword_traffic.alert_table(spark, path)
    ),
    "hashtags": lambda spark, path: hashtags.ranking_table(spark, path).read(),
    "sessions": lambda spark, path: sessions.current_sessions(
        sessions.session_table(spark, path)
    ),
    "pairs": lambda spark, path: record_join.pair_table(spark, path).read(),
    "counts": lambda spark, path: latest_counts.current_counts(
        latest_counts.count_table(spark, path)
    ),
}


@command(*_STATUS_JOB_OPTIONS, KEYWORD, STATE_PARTITIONS)
def track_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count posts and keyword matches by ten-minute window and language."""
    table = keyword_traffic.window_table(spark, args.destination)
    return keyword_traffic.count_windows(
        load_status_stream(spark, args), table, args.keyword, build_run_config(args)
    )


@command(*_STATUS_JOB_OPTIONS, ROUTES)
def track_spikes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise an alert when a keyword's hourly traffic spikes."""
    matcher = KeywordMatcher(read_parquet(spark, args.routes, ROUTE))
    alerts = keyword_traffic.alert_table(spark, args.destination)
    return keyword_traffic.watch_spikes(
        load_status_stream(spark, args), matcher, alerts, build_run_config(args)
    )


@command(*_STATUS_JOB_OPTIONS, STATE_PARTITIONS)
def track_hashtags(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Rank hashtags by author count over a one-hour sliding window."""
    table = hashtags.ranking_table(spark, args.destination)
    return hashtags.track_hashtags(
        load_status_stream(spark, args), table, build_run_config(args)
    )


@command(*_STATUS_JOB_OPTIONS, STATE_PARTITIONS)
def track_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Group each author's posts into sessions of continuous activity."""
    table = sessions.session_table(spark, args.destination)
    return sessions.track_sessions(
        load_status_stream(spark, args), table, build_run_config(args)
    )


@command(
    *_MESSAGE_JOB_OPTIONS,
    optional_option(
        "--content-topic", "topic of content records", default=CONTENT_TOPIC
    ),
    _INFO_TOPIC,
)
def track_pairs(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join each post's content and info messages that are within ten minutes of each other."""
    run_config = build_run_config(args)
    messages = load_message_stream(spark, args, run_config)
    table = record_join.pair_table(spark, args.destination)
    content = filter_topics(messages, args.content_topic)
    info = filter_topics(messages, args.info_topic)
    return record_join.join_records(content, info, table, run_config)


@command(*_MESSAGE_JOB_OPTIONS, _INFO_TOPIC)
def track_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track each post's latest favourite and retweet counts."""
    subscription = Subscription(args.info_topic, args.mode)
    table = latest_counts.count_table(spark, args.destination)
    run_config = build_subscription_run_config(spark, args, subscription)
    return latest_counts.track_counts(
        load_message_stream(spark, args, run_config), subscription, table, run_config
    )


@command(
    (
        "kind",
        {"choices": sorted(_READERS), "help": "which track command keeps the table"},
    ),
    required_option("--table", "folder of the table"),
    OUTPUT,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the current state of a tracked table, or write it to Parquet."""
    write_or_show(_READERS[args.kind](spark, args.table), args)


COMMANDS = (
    track_windows,
    track_spikes,
    track_hashtags,
    track_sessions,
    track_pairs,
    track_counts,
    show,
)
