"""Message builders for the publishers. Each maps batch or streaming rows to messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.json_records import record_json
from postflow.functions.ordering import decode_topic_position
from postflow.functions.text import matches_keyword, one_line
from postflow.functions.times import to_micros, micros_between
from postflow.operators import feed, posts
from postflow.operators.keywords import KeywordMatcher, Watchlist
from postflow.operators.messages import (
    IN_TOPIC_ORDER,
    RESENT_IN_TOPIC_ORDER,
    UNORDERED,
    MessageOrder,
    build_message,
    build_properties,
    to_messages,
    explode_messages,
    with_properties,
)
from postflow.operators.records import decode_valid_content
from postflow.plans.materialize import materialize
from postflow.plans.reduce import get_last_per_key
from postflow.schemas import (
    CONTENT_RECORD,
    CONTENT_TOPIC,
    INFO_RECORD,
    INFO_TOPIC,
    TOPIC_ORDER,
    require_columns,
)
from postflow.sources.feed import FEED_POSITION
from postflow.sources.topics import filter_topics

QUARANTINE_TOPIC = "feed_quarantine"
REPLAY_SUFFIX = "_replay"
LATENESS_THRESHOLD = timedelta(minutes=10)


def infer_feed_order(statuses: DataFrame) -> MessageOrder:
    """Infer the feed's delivery order from the available columns.

    A parsed feed is ordered by ``received_at`` and ``id``. A raw feed is ordered by ``landed_at``, and
    then by ``line_id`` if it is stored, or by ``FEED_POSITION`` if it is read from files. Topic order
    then matches the feed regardless of how it is split across files, tasks and batches.
    """
    columns = statuses.columns
    if "raw_line" in columns:
        time_col, key_cols = "landed_at", (
            ["line_id"] if "line_id" in columns else FEED_POSITION
        )
    else:
        time_col, key_cols = "received_at", ["id"]
    return MessageOrder(
        time_col if time_col in columns else None,
        [name for name in key_cols if name in columns],
    )


def build_matching_text_messages(
    statuses: DataFrame,
    topic: str,
    keyword: str,
    quarantine_topic: str | None = None,
    order: MessageOrder = UNORDERED,
) -> DataFrame:
    """Build an unkeyed message with the single-line text of each status that matches ``keyword``.

    If ``quarantine_topic`` is set, the input must be the raw feed after ``classify_lines``, and
    malformed lines are routed to that topic unchanged.
    """
    text_message = build_message(topic, one_line(F.col("text")))
    return _build_matching_messages(
        statuses, keyword, [text_message], quarantine_topic, order
    )


def build_backfill_messages(statuses: DataFrame, topic: str, keyword: str) -> DataFrame:
    """Build text messages for matching stored statuses, in feed order after the topic's existing messages."""
    return build_matching_text_messages(
        statuses, topic, keyword, order=infer_feed_order(statuses).at_time_of_storing()
    )


def build_matching_record_messages(
    statuses: DataFrame,
    content_topic: str,
    info_topic: str,
    keyword: str,
    quarantine_topic: str | None = None,
) -> DataFrame:
    """Build a content and an info message, both keyed by id, for each status that matches ``keyword``.

    Messages are in feed order. See ``build_matching_text_messages`` for ``quarantine_topic``.
    """
    pair = _build_message_pair(statuses, content_topic, info_topic)
    return _build_matching_messages(
        statuses, keyword, pair, quarantine_topic, infer_feed_order(statuses)
    )


def build_change_messages(
    lines: DataFrame,
    content_topic: str,
    info_topic: str,
    keyword: str,
    quarantine_topic: str,
) -> DataFrame:
    """Build record and quarantine messages from the classified raw feed, and tombstone deletes on both topics."""
    lines = feed.with_deleted_id(
        require_columns(lines, "kind", "raw_line", "file_name")
    )
    deleted_id = F.col("deleted_id")
    tombstones = [
        build_message(topic, F.lit(None), deleted_id)
        for topic in (content_topic, info_topic)
    ]
    cases = [
        (
            matches_keyword(F.col("text"), keyword),
            _build_message_pair(lines, content_topic, info_topic),
        ),
        (deleted_id.isNotNull(), tombstones),
        (F.col("kind") == feed.BAD, [_build_quarantine_message(quarantine_topic)]),
    ]
    outgoing = F.concat(
        *[
            F.when(condition, F.array(*messages)).otherwise(F.array())
            for condition, messages in cases
        ]
    )
    return explode_messages(lines, outgoing, infer_feed_order(lines))


def _build_message_pair(
    statuses: DataFrame, content_topic: str, info_topic: str
) -> list[Column]:
    require_columns(statuses, *posts.RECORD_SOURCE_COLUMNS)
    return [
        build_message(
            content_topic,
            record_json(posts.content_record(), CONTENT_RECORD),
            F.col("id"),
        ),
        build_message(
            info_topic, record_json(posts.info_record(), INFO_RECORD), F.col("id")
        ),
    ]


def _build_quarantine_message(topic: str) -> Column:
    return build_message(
        topic, F.col("raw_line"), props=build_properties(file_name=F.col("file_name"))
    )


def _build_matching_messages(
    statuses: DataFrame,
    keyword: str,
    messages: list[Column],
    quarantine_topic: str | None,
    order: MessageOrder,
) -> DataFrame:
    if quarantine_topic is None:
        return to_messages(
            posts.filter_by_keyword(statuses, keyword), *messages, order=order
        )
    require_columns(statuses, "kind", "raw_line", "file_name")
    outgoing = F.when(
        F.col("kind") == feed.BAD, F.array(_build_quarantine_message(quarantine_topic))
    ).when(matches_keyword(F.col("text"), keyword), F.array(*messages))
    return explode_messages(statuses, outgoing, order)


def build_tagged_messages(statuses: DataFrame, topic: str, keyword: str) -> DataFrame:
    """Build matching text messages keyed by id, with ``lang`` and ``country`` properties for filtering."""
    require_columns(statuses, "id", "lang", "place.country")
    tags = build_properties(lang=F.col("lang"), country=F.col("place.country"))
    return to_messages(
        posts.filter_by_keyword(statuses, keyword),
        build_message(topic, one_line(F.col("text")), F.col("id"), tags),
        order=infer_feed_order(statuses),
    )


def route_texts_by_lateness(
    statuses: DataFrame,
    topic: str,
    keyword: str,
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
) -> DataFrame:
    """Build matching text messages keyed by id, routing late and undated statuses to separate topics.

    A status without a creation time goes to ``<topic>_undated``, and one delivered more than
    ``lateness_threshold`` after creation goes to ``<topic>_late``. Only the row's own timestamps are used.
    """
    require_columns(statuses, "id", "created_at", "received_at")
    delay = micros_between(F.col("created_at"), F.col("received_at"))
    destination = (
        F.when(F.col("created_at").isNull(), f"{topic}_undated")
        .when(delay > to_micros(lateness_threshold), f"{topic}_late")
        .otherwise(topic)
    )
    return to_messages(
        posts.filter_by_keyword(statuses, keyword),
        build_message(destination, one_line(F.col("text")), F.col("id")),
        order=infer_feed_order(statuses),
    )


def route_texts_by_keyword(
    statuses: DataFrame, topic_matcher: KeywordMatcher
) -> DataFrame:
    """Build one unkeyed message per status and topic with at least one matching route."""
    tagged = topic_matcher.tag(statuses).withColumn("line", one_line(F.col("text")))
    return to_messages(
        tagged.withColumn("destination", F.explode("labels")),
        build_message(F.col("destination"), F.col("line")),
        order=infer_feed_order(statuses),
    )


def build_watchlist_messages(
    statuses: DataFrame, topic: str, watchlist: Watchlist
) -> DataFrame:
    """Build one message per status and matched watchlist keyword, keyed by keyword with a ``post_id`` property.

    Each key's messages form that keyword's timeline, in feed order. ``statuses`` must be a batch DataFrame.
    """
    require_columns(statuses, "id")
    alert = build_message(
        topic,
        one_line(F.col("text")),
        F.col("keyword"),
        build_properties(post_id=F.col("id")),
    )
    return to_messages(
        watchlist.hits(statuses), alert, order=infer_feed_order(statuses)
    )


def refilter_texts(content: DataFrame, topic: str, keyword: str) -> DataFrame:
    """Build single-line text messages from valid content messages matching a second keyword, in topic order."""
    return to_messages(
        posts.filter_by_keyword(decode_valid_content(content), keyword),
        build_message(topic, one_line(F.col("text")), F.col("id")),
        order=IN_TOPIC_ORDER,
    )


def build_tombstones(
    messages: DataFrame,
    lines: DataFrame,
    topics: Sequence[str] = (CONTENT_TOPIC, INFO_TOPIC),
) -> DataFrame:
    """Build a tombstone (null payload) for each live key in ``topics`` whose post was deleted in the feed.

    Once the tombstones are published, compaction and keyed readers drop those posts, and a rerun
    is a no-op. No payload is decoded or shuffled.
    """
    deleted_keys = feed.get_deleted_ids(lines).select(
        F.col("id").cast("string").alias("msg_key")
    )
    keyed = filter_topics(messages, *topics).select(
        "topic", "msg_key", *TOPIC_ORDER, F.col("payload").isNotNull().alias("is_live")
    )
    matched = keyed.join(
        materialize(deleted_keys, "deleted-keys"), "msg_key", "left_semi"
    )
    live = get_last_per_key(matched, ["topic", "msg_key"], TOPIC_ORDER).filter(
        "is_live"
    )
    # A tombstone must sort after its key's last message, even if clock skew put that message in the future.
    after_last = F.greatest(
        F.current_timestamp(), F.timestamp_micros(F.unix_micros("publish_time") + 1)
    )
    return to_messages(
        live,
        build_message(F.col("topic"), F.lit(None), F.col("msg_key")),
        order=MessageOrder(after_last),
    )


def build_replay_messages(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build copies of the messages published in ``[start, end)``, addressed to ``<topic>_replay``.

    Keys and payloads are unchanged, and the ``replay_of`` property holds the original message id. Copies get
    the current time and keep the original order, so they compact to the same result as the original range.
    """
    publish_time = F.col("publish_time")
    return to_messages(
        messages.filter((publish_time >= start) & (publish_time < end)),
        build_message(
            F.concat("topic", F.lit(REPLAY_SUFFIX)),
            F.col("payload"),
            F.col("msg_key"),
            with_properties(F.col("props"), replay_of=F.col("message_id")),
        ),
        order=RESENT_IN_TOPIC_ORDER,
    )


def with_replays(messages: DataFrame, topic: str, *other_topics: str) -> DataFrame:
    """Return the given topics' messages plus their replayed copies, restored to their original positions.

    A copy gets its original's topic, publish time, order key and id, and keeps ``replay_of``. A consumer
    reading in topic order can therefore fill gaps from a replay, is unaffected by duplicates, and never
    treats old messages as new. ``<topic>_replay`` messages not from ``build_replay_messages`` are dropped.
    """
    topics = (topic, *other_topics)
    replay_to_source = {
        name + REPLAY_SUFFIX: name
        for name in topics
        if name + REPLAY_SUFFIX not in topics
    }
    original_topic = F.create_map(
        *[F.lit(name) for pair in replay_to_source.items() for name in pair]
    )[F.col("topic")]
    position = dict(
        zip(TOPIC_ORDER, decode_topic_position(F.col("order_key"))),
        topic=original_topic,
    )
    is_original = F.col("topic").isin(*topics)
    is_replay = F.col("props")["replay_of"] == position["message_id"].cast("string")
    restored = {
        name: F.when(is_original, F.col(name)).otherwise(value)
        for name, value in position.items()
    }
    return (
        filter_topics(messages, *topics, *replay_to_source)
        .filter(is_original | is_replay)
        .withColumns(restored)
    )
