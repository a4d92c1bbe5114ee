"""Streaming jobs that consume topics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postflow.errors import UnknownReadMode
from postflow.operators import records
from postflow.operators.messages import decode_records, to_payload_lines
from postflow.operators.publishing import refilter_texts
from postflow.schemas import (
    BATCH_INTERVAL,
    LONG,
    STRING,
    SUBSCRIPTION_SUFFIX,
    TIMESTAMP,
    build_schema,
)
from postflow.sources.archive import MessageArchive, with_day_partition
from postflow.sources.lines import TextExportDestination
from postflow.sources.tables import Table
from postflow.sources.topics import TopicStore, filter_topics
from postflow.streaming.run import Run, parse_read_mode
from postflow.streaming.sinks import to_lines, to_table, to_topics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Subscription:
    """A named subscription to a topic.

    ``mode`` is a case-insensitive read mode and defaults to exclusive. Messages published at
    or before ``read_until`` are treated as already consumed.
    """

    topic: str
    mode: str | None = None
    read_until: datetime | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", parse_read_mode(self.mode))

    @property
    def name(self) -> str:
        return self.topic + SUBSCRIPTION_SUFFIX

    def folder(self, root: str) -> str:
        """Return this subscription's directory under ``root``."""
        return f"{root}/{quote(self.name, safe='')}"

    def run(
        self,
        checkpoint_root: str,
        until_drained: bool = False,
        interval: timedelta = BATCH_INTERVAL,
    ) -> Run:
        """Return run options with a checkpoint directory named after this subscription."""
        return Run(self.folder(checkpoint_root), until_drained, interval, self.mode)

    def select(self, messages: DataFrame) -> DataFrame:
        """Filter ``messages`` to this topic, excluding any published at or before ``read_until``."""
        filtered = filter_topics(messages, self.topic)
        return (
            filtered
            if self.read_until is None
            else filtered.filter(F.col("publish_time") > self.read_until)
        )


def configured_subscriptions(
    config: DataFrame,
) -> tuple[list[Subscription], dict[str, str]]:
    """Parse a subscription table into valid subscriptions and rejection reasons keyed by topic.

    Rejections are also logged. The input is a config table with one row per streaming query.
    """
    epoch = datetime.fromtimestamp(0, UTC)
    accepted, rejected = [], {}
    config_rows = config.select("topic", "sub_mode", F.unix_micros("read_until"))
    for topic, mode, until_micros in config_rows.toLocalIterator():
        try:
            read_until = (
                None
                if until_micros is None
                else epoch + timedelta(microseconds=until_micros)
            )
            accepted.append(Subscription(topic, mode, read_until))
        except UnknownReadMode as error:
            rejected[topic] = str(error)
            logger.warning(
                "subscription %s%s is rejected: %s", topic, SUBSCRIPTION_SUFFIX, error
            )
    return accepted, rejected


def export_lines(
    messages: DataFrame,
    subscription: Subscription,
    destination: TextExportDestination,
    run: Run,
) -> StreamingQuery:
    """Write each unread payload as text, followed by a newline."""
    return to_lines(to_payload_lines(subscription.select(messages)), destination, run)


def deliver_messages(
    messages: DataFrame, subscription: Subscription, store: TopicStore, run: Run
) -> StreamingQuery:
    """Copy each unread message to ``store``, preserving its id, key, publish time, properties and payload."""
    return to_topics(subscription.select(messages), store, run)


def received_records_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Return the output table of ``receive_records`` for the given record schema."""
    envelope = dict(
        message_id=LONG, topic=STRING, msg_key=STRING, publish_time=TIMESTAMP
    )
    return Table(
        spark, path, build_schema(**envelope, decode_state=STRING, record=schema)
    )


def receive_records(
    messages: DataFrame, subscription: Subscription, table: Table, run: Run
) -> StreamingQuery:
    """Decode each unread message using the table's record schema. Invalid messages are flagged and kept."""
    decoded = decode_records(
        subscription.select(messages), table.schema["record"].dataType
    )
    return to_table(decoded.select(*table.schema.names), table, run)


def refilter_content(
    messages: DataFrame,
    subscription: Subscription,
    store: TopicStore,
    topic: str,
    keyword: str,
    run: Run,
) -> StreamingQuery:
    """Derive a text topic by filtering a content topic on a second keyword."""
    return to_topics(
        refilter_texts(subscription.select(messages), topic, keyword), store, run
    )


def validate_records(
    messages: DataFrame,
    store: TopicStore,
    run: Run,
    schemas: Mapping[str, StructType] = records.RECORD_SCHEMAS,
) -> StreamingQuery:
    """Copy valid record messages to ``store`` and route invalid ones to its dead-letter topic."""
    return to_topics(records.route_dead_letters(messages, schemas), store, run)


def archive_messages(
    messages: DataFrame, archive: MessageArchive, run: Run
) -> StreamingQuery:
    """Append every message to ``archive``, leaving compaction to the archive's own jobs."""
    return to_table(with_day_partition(messages), archive, run, compact=False)
