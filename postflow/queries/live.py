"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.keywords import KeywordMatcher
from postflow.queries.workspace import KEYWORD, Workspace
from postflow.schemas import CONTENT_TOPIC, INFO_TOPIC
from postflow.sources.topics import filter_topics
from postflow.streaming import (
    hashtags,
    keyword_traffic,
    latest_counts,
    record_join,
    sessions,
)
from postflow.streaming.subscribers import Subscription


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses and keyword matches per language and ten-minute window of creation time."""
    workspace = Workspace(spark, data_dir)
    table = keyword_traffic.window_table(spark, workspace.path("windows"))
    keyword_traffic.count_windows(
        workspace.stream("statuses"), table, KEYWORD, workspace.drain("windows")
    ).awaitTermination()
    return table.read()


def stream_keyword_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a configured keyword exceeded three times its baseline traffic."""
    workspace = Workspace(spark, data_dir)
    alerts = keyword_traffic.alert_table(spark, workspace.path("alerts"))
    matcher = KeywordMatcher(workspace.table("keyword_routes"))
    keyword_traffic.watch_spikes(
        workspace.stream("statuses"), matcher, alerts, workspace.drain("spikes")
    ).awaitTermination()
    return keyword_traffic.current_alerts(alerts)


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags by distinct authors in each one-hour sliding window."""
    workspace = Workspace(spark, data_dir)
    table = hashtags.ranking_table(spark, workspace.path("rankings"))
    hashtags.track_hashtags(
        workspace.stream("statuses"), table, workspace.drain("hashtags")
    ).awaitTermination()
    return table.read()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts, starting a new session after a gap of over thirty minutes."""
    workspace = Workspace(spark, data_dir)
    table = sessions.session_table(spark, workspace.path("sessions"))
    sessions.track_sessions(
        workspace.stream("statuses"), table, workspace.drain("sessions")
    ).awaitTermination()
    return sessions.current_sessions(table)


def stream_join_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join content messages to info messages for the same post published within ten minutes."""
    workspace = Workspace(spark, data_dir)
    table = record_join.pair_table(spark, workspace.path("pairs"))
    messages = workspace.stream("topic_messages")
    record_join.join_records(
        filter_topics(messages, CONTENT_TOPIC),
        filter_topics(messages, INFO_TOPIC),
        table,
        workspace.drain("join"),
    ).awaitTermination()
    return table.read()


def stream_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest counts per key after applying the info topic's updates and deletions."""
    workspace = Workspace(spark, data_dir)
    subscription = Subscription(INFO_TOPIC)
    table = latest_counts.count_table(spark, workspace.path("counts"))
    latest_counts.track_counts(
        workspace.stream("topic_messages"),
        subscription,
        table,
        workspace.drain(subscription),
    ).awaitTermination()
    return latest_counts.current_counts(table)
