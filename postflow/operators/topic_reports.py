"""Health reports for stored topics: throughput, backlog, retries, traffic gaps and payload quality."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import payload_size
from postflow.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    floor_timestamp,
    time_bucket_index,
)
from postflow.plans.materialize import materialize
from postflow.schemas import (
    BATCH_INTERVAL,
    CONTENT_TOPIC,
    INFO_TOPIC,
    SUBSCRIPTION_SUFFIX,
    TOPIC_ORDER,
)


def is_unread() -> Column:
    """Return whether a message is unread by the subscription it has been joined to."""
    return F.col("read_until").isNull() | (F.col("publish_time") > F.col("read_until"))


def _payload_size_or_zero() -> Column:
    return F.coalesce(payload_size(F.col("payload")), F.lit(0))


def hourly_throughput(
    messages: DataFrame, batch: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Return message, key and byte counts per topic and hour, with the peak message count per ``batch``.

    Volumes and keys are aggregated separately, so only the key column is shuffled row by row.
    """
    publish_time = F.col("publish_time")
    hour = floor_timestamp(publish_time, HOUR).alias("hour_start")
    volumes = (
        messages.groupBy("topic", hour, time_bucket_index(publish_time, batch))
        .agg(
            F.count("*").alias("n"),
            F.sum(_payload_size_or_zero()).alias("bytes"),
            F.max(_payload_size_or_zero()).alias("largest"),
        )
        .groupBy("topic", "hour_start")
        .agg(
            F.sum("n").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("max_payload_bytes"),
            F.max("n").alias("busiest_batch"),
        )
    )
    key_counts = messages.groupBy("topic", hour).agg(
        F.count("msg_key").alias("keyed_messages"),
        F.count_distinct("msg_key").alias("distinct_keys"),
    )
    return volumes.join(key_counts, ["topic", "hour_start"]).select(
        "topic",
        "hour_start",
        "messages",
        "keyed_messages",
        "distinct_keys",
        "payload_bytes",
        "max_payload_bytes",
        "busiest_batch",
    )


def backlog(subscriptions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each subscription's unread message and byte counts, and its next unread message."""
    unread = is_unread()
    topic_stats = (
        messages.join(subscriptions.select("topic", "read_until"), "topic")
        .groupBy("topic")
        .agg(
            F.count("*").alias("total_messages"),
            F.count_if(unread).alias("unread_messages"),
            F.sum(F.when(unread, _payload_size_or_zero())).alias("unread_bytes"),
            F.min(F.when(unread, F.struct(*TOPIC_ORDER))).alias("next"),
        )
    )
    count_cols = ("total_messages", "unread_messages", "unread_bytes")
    return subscriptions.join(topic_stats, "topic", "left").select(
        F.concat("topic", F.lit(SUBSCRIPTION_SUFFIX)).alias("subscription_name"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in count_cols],
        F.col("next.message_id").alias("next_message_id"),
        F.col("next.publish_time").alias("next_publish_time"),
    )


def retries_by_producer(messages: DataFrame) -> DataFrame:
    """Count messages and retries (``attempt`` > 1) per topic and ``producer`` property.

    Messages without a producer are grouped under null. Payloads are not read.
    """
    attempt = F.regexp_extract(F.col("props")["attempt"], r"^[0-9]+\z", 0).try_cast(
        "long"
    )
    is_retry = attempt > 1
    return messages.groupBy("topic", F.col("props")["producer"].alias("producer")).agg(
        F.count("*").alias("messages"),
        F.count_if(is_retry).alias("retried"),
        (F.count_if(is_retry) / F.count("*")).alias("retry_share"),
        F.max(attempt).alias("most_attempts"),
        F.max(F.when(is_retry, F.col("publish_time"))).alias("last_retry"),
    )


def audit_text_payloads(
    messages: DataFrame, record_topics: Collection[str] = (CONTENT_TOPIC, INFO_TOPIC)
) -> DataFrame:
    """Count the payloads per text topic that would export badly: null, empty, invalid UTF-8 or multiline."""
    raw_text = F.col("payload").cast("string")
    line_feeds = F.octet_length(raw_text) - F.octet_length(
        F.replace(raw_text, F.lit("\n"))
    )
    return (
        messages.filter(~F.col("topic").isin(*record_topics))
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(raw_text.isNull()).alias("null_payloads"),
            F.count_if(F.octet_length(raw_text) == 0).alias("empty_payloads"),
            F.count_if(~F.is_valid_utf8(raw_text)).alias("ill_formed"),
            F.count_if(line_feeds > 0).alias("with_lf"),
            F.count_if(raw_text.contains("\r")).alias("with_cr"),
            F.sum(F.coalesce(line_feeds, F.lit(0)) + 1).alias("export_lines"),
        )
    )


def silences(
    messages: DataFrame,
    longer_than: timedelta = timedelta(minutes=10),
    catch_up: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find the gaps in each topic's traffic and count the messages in the ``catch_up`` period after each.

    A qualifying gap cannot fit inside a time bucket of width ``longer_than``, so each bucket is
    pre-aggregated to its first and last publish time. A topic's window partition then holds one
    row per bucket, regardless of message volume.
    """
    publish_time = F.col("publish_time")
    gap_end = F.col("silent_until")
    buckets = messages.groupBy(
        "topic", time_bucket_index(publish_time, longer_than).alias("slot")
    ).agg(F.min(publish_time).alias("silent_until"), F.max(publish_time).alias("last"))
    gap_micros = micros_between(F.col("silent_from"), gap_end)
    catch_up_end = F.timestamp_micros(
        F.unix_micros(gap_end) + (to_micros(catch_up) - 1)
    )
    gaps = (
        buckets.withColumn(
            "silent_from",
            F.lag("last").over(Window.partitionBy("topic").orderBy("slot")),
        )
        .filter(gap_micros > to_micros(longer_than))
        .withColumn(
            "slot",
            F.explode(F.sequence("slot", time_bucket_index(catch_up_end, longer_than))),
        )
        .drop("last")
    )
    return (
        messages.select(
            "topic",
            publish_time,
            time_bucket_index(publish_time, longer_than).alias("slot"),
        )
        .join(materialize(gaps, "silences"), ["topic", "slot"])
        .filter(publish_time.between(gap_end, catch_up_end))
        .groupBy(
            "topic",
            "silent_from",
            gap_end,
            floor_div(gap_micros, to_micros(SECOND)).alias("silent_seconds"),
        )
        .agg(F.count("*").alias("catch_up_messages"))
    )
