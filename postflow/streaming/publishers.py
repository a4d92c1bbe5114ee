"""Streaming jobs that publish statuses to topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.json_records import record_json
from postflow.functions.text import one_line
from postflow.operators import publishing
from postflow.operators.keywords import KeywordMatcher, Watchlist
from postflow.operators.messages import build_message, to_messages
from postflow.operators.posts import filter_by_keyword
from postflow.schemas import INT, STRING, build_schema, require_columns
from postflow.sources.topics import TopicStore
from postflow.streaming.history import with_key_history
from postflow.streaming.run import Run
from postflow.streaming.sinks import to_topics, to_topics_by_batch

FIRST_DELIVERY_RECORD = build_schema(text=STRING, favorite_count=INT, retweet_count=INT)


def publish_text(
    statuses: DataFrame,
    store: TopicStore,
    topic: str,
    keyword: str,
    run: Run,
    quarantine_topic: str | None = None,
) -> StreamingQuery:
    """Publish the one-line text of every status that mentions ``keyword``."""
    messages = publishing.build_matching_text_messages(
        statuses,
        topic,
        keyword,
        quarantine_topic,
        publishing.infer_feed_order(statuses),
    )
    return to_topics(messages, store, run)


def publish_records(
    statuses: DataFrame,
    store: TopicStore,
    content_topic: str,
    info_topic: str,
    keyword: str,
    run: Run,
    quarantine_topic: str | None = None,
) -> StreamingQuery:
    """Atomically publish the content and info records of every status that mentions ``keyword``."""
    messages = publishing.build_matching_record_messages(
        statuses, content_topic, info_topic, keyword, quarantine_topic
    )
    return to_topics(messages, store, run)


def publish_changes(
    lines: DataFrame,
    store: TopicStore,
    content_topic: str,
    info_topic: str,
    keyword: str,
    run: Run,
) -> StreamingQuery:
    """Publish records and deletions from the classified raw feed, and quarantine invalid lines."""
    changes = publishing.build_change_messages(
        lines, content_topic, info_topic, keyword, publishing.QUARANTINE_TOPIC
    )
    return to_topics(changes, store, run)


def publish_by_lateness(
    statuses: DataFrame,
    store: TopicStore,
    topic: str,
    keyword: str,
    run: Run,
    late_after: timedelta = publishing.LATENESS_THRESHOLD,
) -> StreamingQuery:
    """Publish matching texts to ``topic``, routing those that are late or lack a timestamp to its side topics."""
    return to_topics(
        publishing.route_texts_by_lateness(statuses, topic, keyword, late_after),
        store,
        run,
    )


def publish_routes(
    statuses: DataFrame, store: TopicStore, matcher: KeywordMatcher, run: Run
) -> StreamingQuery:
    """Route texts to topics for every configured keyword in a single pass over the feed.

    ``matcher`` is built from the routes, with ``topic`` as its label. The routes may change
    between runs.
    """
    return to_topics(publishing.route_texts_by_keyword(statuses, matcher), store, run)


def publish_watchlist(
    statuses: DataFrame, store: TopicStore, topic: str, watchlist: Watchlist, run: Run
) -> StreamingQuery:
    """Publish a timeline for every watchlist keyword in a single pass over the feed."""
    order = publishing.infer_feed_order(require_columns(statuses, "id", "text"))
    projected = statuses.select(
        *dict.fromkeys(filter(None, ["id", "text", order.time, *order.key]))
    )
    return to_topics_by_batch(
        projected,
        store,
        run,
        lambda batch: publishing.build_watchlist_messages(batch, topic, watchlist),
        reread=True,
    )


def publish_first_deliveries(
    statuses: DataFrame, store: TopicStore, topic: str, keyword: str, run: Run
) -> StreamingQuery:
    """Publish each matching post once, deduplicating by id no matter how late a redelivery arrives.

    The first batch containing a post publishes its earliest delivery, which is also the earliest
    overall provided the feed arrives in ``received_at`` order. The topic preserves feed order. Post ids
    are kept in state indefinitely.
    """
    require_columns(statuses, "id", "received_at", *FIRST_DELIVERY_RECORD.names)
    record = F.struct(
        one_line(F.col("text")).alias("text"), "favorite_count", "retweet_count"
    )
    message = build_message(
        topic, record_json(record, FIRST_DELIVERY_RECORD), F.col("id")
    )
    messages = to_messages(
        filter_by_keyword(statuses, keyword),
        message,
        order=publishing.infer_feed_order(statuses),
    )

    def select_first_deliveries(batch: DataFrame) -> DataFrame:
        delivery = F.when(
            F.col("is_new").isNull(),
            F.struct("publish_time", "order_key", "topic", "payload"),
        )
        posts = batch.groupBy("msg_key").agg(
            F.min(delivery).alias("first"), F.bool_or("is_new").alias("is_new")
        )
        return posts.filter("is_new").select("msg_key", "first.*")

    with_history = with_key_history(messages, ["msg_key"])
    return to_topics_by_batch(
        with_history, store, run, select_first_deliveries, "update"
    )
