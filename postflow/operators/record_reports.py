"""Audit and history reports for the content and info topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions.json_records import with_parsed_column
from postflow.functions.json_values import parse_json_object, json_type
from postflow.functions.text import fingerprint, payload_text
from postflow.functions.times import utc_day
from postflow.operators.records import (
    RECORD_SCHEMAS,
    decode_valid_content,
    decode_valid_info,
)
from postflow.plans.materialize import materialize
from postflow.schemas import CONTENT_TOPIC, INFO_TOPIC, TOPIC_ORDER
from postflow.sources.topics import filter_topics

# Bounds a percentile's rank error to 1/10,000 of the day's message count.
PERCENTILE_ACCURACY = 10_000


def reconcile_pairs(
    messages: DataFrame,
    content_topic: str = CONTENT_TOPIC,
    info_topic: str = INFO_TOPIC,
) -> DataFrame:
    """Report each key's message counts on both topics, its resend count and whether it is paired.

    Payloads are compared by fingerprint and never decoded. Grouping by payload first spreads
    a hot key across all tasks.
    """
    is_content = F.col("is_content")
    payload_counts = (
        filter_topics(messages, content_topic, info_topic)
        .filter(F.col("msg_key").isNotNull() & F.col("payload").isNotNull())
        .groupBy(
            "msg_key",
            (F.col("topic") == content_topic).alias("is_content"),
            fingerprint(F.col("payload")),
        )
        .agg(
            F.count("*").alias("sent"),
            F.min(F.unix_millis("publish_time")).alias("first_ms"),
        )
    )
    first_content_ms, first_info_ms = (
        F.min(F.when(condition, F.col("first_ms")))
        for condition in (is_content, ~is_content)
    )
    return payload_counts.groupBy("msg_key").agg(
        F.sum(F.when(is_content, F.col("sent")).otherwise(0)).alias("content_messages"),
        F.sum(F.when(is_content, 0).otherwise(F.col("sent"))).alias("info_messages"),
        F.sum(F.col("sent") - 1).alias("resends"),
        F.when(first_info_ms.isNull(), "content_only")
        .when(first_content_ms.isNull(), "info_only")
        .otherwise("paired")
        .alias("pair_state"),
        (first_info_ms - first_content_ms).alias("info_delay_ms"),
    )


def field_drift(
    messages: DataFrame, schemas: Mapping[str, StructType] = RECORD_SCHEMAS
) -> DataFrame:
    """Report schema drift: message count and first/last seen time per topic, top-level field and JSON type.

    ``declared`` indicates whether the topic's schema has a field of that name.
    """
    parsed = parse_json_object(payload_text(F.col("payload")))
    objects = with_parsed_column(filter_topics(messages, *schemas), "_object", parsed)
    fields = objects.select(
        "topic",
        "publish_time",
        F.explode(F.col("_object").cast("map<string, variant>")).alias(
            "field_name", "value"
        ),
    )
    is_declared = F.lit(False)
    for topic, schema in schemas.items():
        is_declared |= (F.col("topic") == topic) & F.col("field_name").isin(
            *schema.names
        )
    return (
        fields.groupBy(
            "topic", "field_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def publish_lag(messages: DataFrame, content_topic: str = CONTENT_TOPIC) -> DataFrame:
    """Compute daily percentiles of the lag from post creation to publication, in milliseconds.

    Percentiles are approximated with mergeable sketches to avoid a full sort of each day's lags.
    """
    lags = (
        decode_valid_content(filter_topics(messages, content_topic))
        .filter(F.col("tweet_date").isNotNull())
        .select(
            utc_day(F.col("publish_time")).alias("utc_day"),
            (F.unix_millis("publish_time") - F.unix_millis("tweet_date")).alias("lag"),
        )
    )
    percentiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return lags.groupBy("utc_day").agg(
        F.count("*").alias("messages"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p95_ms"),
        percentiles[2].alias("p99_ms"),
        F.max("lag").alias("max_ms"),
    )


def count_versions(
    messages: DataFrame, info_topic: str = INFO_TOPIC, slices: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each post's favourite and retweet counts, one row per change.

    A version is valid from the message that introduced its counts until the next change.

    One post may account for much of the topic, so windowing by id alone would be skewed. Messages are
    range-partitioned by (id, topic order) into ``slices`` evenly sized partitions, runs of equal counts
    are found within each partition, and the few posts that cross a boundary are merged afterwards.
    """
    snapshots = decode_valid_info(filter_topics(messages, info_topic)).select(
        "id", *TOPIC_ORDER, F.struct("fav_count", "retweet_count").alias("counts")
    )
    runs = materialize(
        _count_runs_per_partition(materialize(snapshots, "readings"), slices),
        "count-runs",
    )
    # Only a partition's first and last posts can cross a boundary, so at most two rows per partition are broadcast.
    joined = runs.join(
        F.broadcast(_compute_boundary_corrections(runs)), ["id", "slice"], "left"
    )
    continues_previous_run = (F.col("run_no") == 1) & F.col("continues").eqNullSafe(
        True
    )
    return joined.filter(~continues_previous_run).select(
        "id",
        (F.col("run_no") + F.coalesce("shift", F.lit(0)))
        .cast("int")
        .alias("version_no"),
        "counts.*",
        "valid_from",
        F.coalesce("valid_to", "next_change").alias("valid_to"),
    )


def _count_runs_per_partition(snapshots: DataFrame, slices: int | None) -> DataFrame:
    range_columns = ["id", *TOPIC_ORDER]
    partitioned = snapshots.repartitionByRange(
        *([slices] if slices else []), *range_columns
    )
    window = Window.partitionBy("id", "slice").orderBy(*TOPIC_ORDER)
    return (
        partitioned.withColumn("slice", F.spark_partition_id())
        .withColumn("before", F.lag("counts").over(window))
        .filter(~F.col("counts").eqNullSafe(F.col("before")))
        .select(
            "id",
            "slice",
            "counts",
            F.row_number().over(window).alias("run_no"),
            F.col("publish_time").alias("valid_from"),
            F.lead("publish_time").over(window).alias("valid_to"),
        )
    )


def _compute_boundary_corrections(runs: DataFrame) -> DataFrame:
    """Compute the continuation flag, version offset and next change time for posts at partition boundaries."""
    boundary_ids = (
        runs.groupBy("slice")
        .agg(F.array_distinct(F.array(F.min("id"), F.max("id"))).alias("ids"))
        .select("slice", F.explode("ids").alias("id"))
    )
    boundary_summaries = (
        runs.join(F.broadcast(boundary_ids), ["id", "slice"], "left_semi")
        .groupBy("id", "slice")
        .agg(
            F.max("run_no").alias("runs"),
            F.min_by(F.struct("counts", "valid_from", "valid_to"), "run_no").alias(
                "head"
            ),
            F.max_by("counts", "run_no").alias("last_counts"),
        )
    )
    post_window = Window.partitionBy("id").orderBy("slice")
    lookahead_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues = F.col("continues")
    first_change = F.when(continues, F.col("head.valid_to")).otherwise(
        F.col("head.valid_from")
    )
    cumulative_versions = F.sum(F.col("runs") - continues.cast("int")).over(post_window)
    return boundary_summaries.withColumn(
        "continues",
        F.col("head.counts").eqNullSafe(F.lag("last_counts").over(post_window)),
    ).select(
        "id",
        "slice",
        "continues",
        (cumulative_versions - F.col("runs")).alias("shift"),
        F.min(first_change).over(lookahead_window).alias("next_change"),
    )
