"""Read-only reports on topics, keywords and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.operators import (
    feed,
    keyword_reports,
    post_reports,
    record_reports,
    topic_reports,
)
from postflow.queries.workspace import KEYWORD, Workspace


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput per topic, for sizing publishers, subscribers and storage."""
    return topic_reports.hourly_throughput(
        Workspace(spark, data_dir).table("topic_messages")
    )


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer lag of each subscription."""
    workspace = Workspace(spark, data_dir)
    return topic_reports.backlog(
        workspace.table("subscriptions"), workspace.table("topic_messages")
    )


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries per producer, using only message properties."""
    return topic_reports.retries_by_producer(
        Workspace(spark, data_dir).table("topic_messages")
    )


def feed_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw feed's hourly volume, malformed lines, throttling and late arrivals."""
    return feed.hourly_health(Workspace(spark, data_dir).table("feed_lines"))


def text_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text messages that would be garbled, blank or split across lines when exported."""
    return topic_reports.audit_text_payloads(
        Workspace(spark, data_dir).table("topic_messages")
    )


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes in each topic's messages, which may need a backfill."""
    return topic_reports.silences(Workspace(spark, data_dir).table("topic_messages"))


def reconcile_record_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched and duplicate messages left on the record topics by crashes and retries."""
    return record_reports.reconcile_pairs(
        Workspace(spark, data_dir).table("topic_messages")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift on the record topics: observed fields, JSON types and first-seen times."""
    return record_reports.field_drift(
        Workspace(spark, data_dir).table("topic_messages")
    )


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each post's favourite and retweet counts."""
    return record_reports.count_versions(
        Workspace(spark, data_dir).table("topic_messages")
    )


def approx_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily publish lag percentiles, to show whether the publisher is keeping up."""
    return record_reports.publish_lag(
        Workspace(spark, data_dir).table("topic_messages")
    )


def matching_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens that contain the keyword as a substring."""
    return keyword_reports.caught_tokens(
        Workspace(spark, data_dir).table("statuses"), KEYWORD
    )


def keyword_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume each route would publish, to find unmatched or overly broad keywords."""
    workspace = Workspace(spark, data_dir)
    return keyword_reports.daily_yield(
        workspace.table("statuses"), workspace.table("keyword_routes")
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that match the same posts, so that their publishers can be merged."""
    workspace = Workspace(spark, data_dir)
    return keyword_reports.overlaps(
        workspace.table("statuses"), workspace.table("keyword_routes")
    )


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per keyword, daily and overall."""
    workspace = Workspace(spark, data_dir)
    return keyword_reports.reach(
        workspace.table("statuses"), workspace.table("keyword_routes")
    )


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fifty additional keywords that co-occur with the current one."""
    return keyword_reports.suggestions(
        Workspace(spark, data_dir).table("statuses"), KEYWORD
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that occur in at least 0.5% of texts, with the volume each would match as a keyword."""
    return keyword_reports.frequent_tokens(Workspace(spark, data_dir).table("statuses"))


def status_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's duplicates and missing fields per day."""
    return post_reports.field_profile(Workspace(spark, data_dir).table("statuses"))


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement for the keyword's posts by language and country, with subtotals."""
    return post_reports.engagement_totals(
        Workspace(spark, data_dir).table("statuses"), KEYWORD
    )


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword's top ten posts by engagement per day and language."""
    return post_reports.most_engaging(
        Workspace(spark, data_dir).table("statuses"), KEYWORD
    )


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, to find accounts that flood a topic with duplicate text."""
    return post_reports.author_output(
        Workspace(spark, data_dir).table("statuses"), KEYWORD
    )
