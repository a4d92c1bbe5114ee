"""Each post's current favourite and retweet counts, kept up to date from the info topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.records import decode_info, is_valid
from postflow.plans.reduce import get_last_per_key
from postflow.schemas import (
    BINARY,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TOPIC_ORDER,
    build_schema,
)
from postflow.sources.tables import AggregateTable
from postflow.streaming.run import Run
from postflow.streaming.sinks import to_table
from postflow.streaming.subscribers import Subscription

_COUNT_CHANGE = build_schema(
    msg_key=STRING,
    is_deletion=BOOLEAN,
    fav_count=INT,
    retweet_count=INT,
    publish_time=TIMESTAMP,
    order_key=BINARY,
    message_id=LONG,
)


def count_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the table where ``track_counts`` stores the latest update or deletion per key.

    Deletions are retained as tombstones so that a late-arriving older update cannot restore the key.
    """
    return AggregateTable(spark, path, _COUNT_CHANGE, _latest_change_per_key)


def track_counts(
    messages: DataFrame,
    subscription: Subscription,
    table: AggregateTable,
    run_options: Run,
) -> StreamingQuery:
    """Apply each batch's valid updates and deletions in topic order, regardless of arrival order."""
    keyed_messages = subscription.select(messages).filter(F.col("msg_key").isNotNull())
    changes = (
        decode_info(keyed_messages)
        .withColumn("is_deletion", F.col("payload").isNull())
        .filter(F.col("is_deletion") | is_valid())
        .select(*_COUNT_CHANGE.names)
    )
    return to_table(changes, table, run_options, _latest_change_per_key)


def current_counts(table: AggregateTable) -> DataFrame:
    """Return the latest counts and their ``as_of`` timestamp for each non-deleted key."""
    return (
        table.read()
        .filter(~F.col("is_deletion"))
        .select(
            "msg_key",
            "fav_count",
            "retweet_count",
            F.col("publish_time").alias("as_of"),
        )
    )


def _latest_change_per_key(decisions: DataFrame) -> DataFrame:
    return get_last_per_key(decisions, ["msg_key"], TOPIC_ORDER)
