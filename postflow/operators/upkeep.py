"""Maintenance jobs for stored messages: compaction, retention, file layout and ordered export.

The jobs support both topic stores and archives. Each is atomic for readers and can run
concurrently with appends.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.times import DAY, to_micros
from postflow.operators.messages import to_payload_lines
from postflow.plans.reduce import get_last_per_key
from postflow.schemas import TOPIC_ORDER
from postflow.sources.archive import (
    RewriteSnapshot,
    MessageArchive,
    RetentionCutoffs,
    lookup_by_topic,
)
from postflow.sources.lines import TextExportDestination
from postflow.sources.storage import Location
from postflow.sources.topics import TopicStore, filter_topics

MessageStorage = TopicStore | MessageArchive

DEFAULT_RETENTION = timedelta(hours=72)

# Spark numbers its part files with five digits; more files would not sort by name.
MAX_ORDERED_FILES = 100_000

_DAILY_ORDER = ("topic", "utc_day", *TOPIC_ORDER)
_EPOCH = datetime.fromtimestamp(0, UTC)
_MIN_TIMESTAMP_MICROS = to_micros(datetime.min.replace(tzinfo=UTC) - _EPOCH)


def compact_by_key(messages: DataFrame) -> DataFrame:
    """Return the latest message per topic and key, unless it is a tombstone, plus all unkeyed messages.

    Unkeyed messages bypass the shuffle.
    """
    has_key = F.col("msg_key").isNotNull()
    latest = get_last_per_key(
        messages.filter(has_key), ["topic", "msg_key"], TOPIC_ORDER
    )
    return latest.filter(F.col("payload").isNotNull()).union(messages.filter(~has_key))


def sort_by_topic_and_day(messages: DataFrame) -> DataFrame:
    """Sort archived messages so that each output file holds one topic and day, in topic order.

    The sort uses range partitioning, so a high-volume topic or day spans as many files as it needs.
    """
    return messages.orderBy(*_DAILY_ORDER)


def compact_messages(storage: MessageStorage) -> None:
    """Drop superseded messages and deleted keys."""
    snapshot = storage.draft()
    snapshot.commit(sort_by_topic_and_day(compact_by_key(snapshot.messages)), None)


def expire_messages(
    storage: MessageStorage,
    subscriptions: DataFrame,
    retention: timedelta = DEFAULT_RETENTION,
) -> None:
    """Drop messages more than ``retention`` older than the newest, unless unread by a subscription."""
    snapshot = storage.draft()
    last_day = snapshot.messages.agg(F.max("utc_day")).first()[0]
    if last_day is None:
        return
    max_time_df = snapshot.messages.filter(F.col("utc_day") == last_day).agg(
        F.unix_micros(F.max("publish_time"))
    )
    cutoff = max_time_df.first()[0] - to_micros(retention)
    first_unread = F.coalesce(
        F.unix_micros("read_until") + 1, F.lit(_MIN_TIMESTAMP_MICROS)
    )
    backlog_starts = (
        subscriptions.filter(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(F.min(first_unread))
    )
    _expire(
        snapshot,
        cutoff,
        {topic: min(start, cutoff) for topic, start in backlog_starts.collect()},
    )


def expire_before(storage: MessageStorage, cutoff: datetime) -> None:
    """Drop every message that was published before ``cutoff``."""
    _expire(storage.draft(), to_micros(cutoff - _EPOCH), {})


def _expire(
    snapshot: RewriteSnapshot, cutoff: int, topic_cutoffs: dict[str, int]
) -> None:
    """Retain messages published at or after their topic's cutoff (epoch microseconds), without a shuffle.

    Fully expired day partitions are dropped without being read, and later ones are left untouched. Only
    each topic's cutoff day is rewritten, along with the messages appended since the last rewrite.
    """

    def to_utc_day(micros: int) -> str:
        return (_EPOCH + micros // to_micros(DAY) * DAY).date().isoformat()

    cutoff_days = RetentionCutoffs(
        {topic: to_utc_day(micros) for topic, micros in topic_cutoffs.items()},
        to_utc_day(cutoff),
    )
    appended = snapshot.appended.filter(F.col("utc_day") >= cutoff_days.last_day())
    to_rewrite = snapshot.laid_out.filter(
        F.col("utc_day") == cutoff_days.last_day()
    ).union(appended)
    retained = to_rewrite.filter(
        F.unix_micros("publish_time") >= lookup_by_topic(topic_cutoffs, cutoff)
    )
    snapshot.commit(retained.sortWithinPartitions(*_DAILY_ORDER), cutoff_days)


def lay_out_by_day(storage: MessageStorage) -> None:
    """Compact the small files appended since the last rewrite into a few large ones.

    Previously compacted files are neither read nor rewritten.
    """
    snapshot = storage.draft()
    if snapshot.has_appended:
        snapshot.commit(sort_by_topic_and_day(snapshot.appended), RetentionCutoffs())


def export_ordered(
    messages: DataFrame, topic: str, destination: TextExportDestination
) -> Location:
    """Export ``topic`` so that its files, concatenated in name order, are in topic order.

    Each task writes one range partition of the topic. Returns the export directory.
    """
    topic_messages = filter_topics(messages, topic).select("payload", *TOPIC_ORDER)
    num_files = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = topic_messages.repartitionByRange(
        min(num_files, MAX_ORDERED_FILES), *TOPIC_ORDER
    )
    return destination.replace(
        to_payload_lines(partitioned.sortWithinPartitions(*TOPIC_ORDER))
    )
