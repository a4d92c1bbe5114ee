"""Repair content/info pairs left incomplete by a crash between the two sends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions.json_records import record_json
from postflow.functions.text import one_line
from postflow.operators.messages import build_message, to_messages
from postflow.operators.records import decode_valid_content, decode_valid_info
from postflow.plans.materialize import materialize
from postflow.plans.reduce import get_last_per_key
from postflow.schemas import (
    CONTENT,
    CONTENT_RECORD,
    CONTENT_TOPIC,
    INFO,
    INFO_RECORD,
    INFO_TOPIC,
    TOPIC_ORDER,
)
from postflow.sources.topics import TopicStore, filter_topics

DELETED = "deleted"
UNKNOWN = "unknown"
REPAIRED = "repaired"


def repair_pairs(
    store: TopicStore,
    archive: DataFrame,
    content_topic: str = CONTENT_TOPIC,
    info_topic: str = INFO_TOPIC,
) -> DataFrame:
    """Publish each missing record from the post ``archive``. Return ``id``, ``missing_topic`` and ``outcome``.

    Posts that are tombstoned on either topic or absent from the archive are skipped.
    All records are published atomically, after which a rerun finds nothing to repair.
    """
    messages = store.read(content_topic, info_topic)
    content_ids = decode_valid_content(filter_topics(messages, content_topic)).select(
        "id", F.lit(info_topic).alias("other")
    )
    info_ids = decode_valid_info(filter_topics(messages, info_topic)).select(
        "id", F.lit(content_topic).alias("other")
    )
    unpaired = (
        content_ids.union(info_ids)
        .groupBy("id")
        .agg(F.min("other").alias("missing_topic"), F.max("other").alias("last"))
    )
    unpaired = unpaired.filter(F.col("missing_topic") == F.col("last")).select(
        "id", "missing_topic", F.col("id").cast("string").alias("msg_key")
    )
    unpaired = materialize(unpaired, "half-pairs")

    keyed = messages.select(
        "topic", "msg_key", *TOPIC_ORDER, F.col("payload").isNull().alias("is_mark")
    )
    latest = get_last_per_key(
        keyed.filter(F.col("msg_key").isNotNull()), ["topic", "msg_key"], TOPIC_ORDER
    )
    deleted_keys = latest.filter("is_mark").select("msg_key", "is_mark").distinct()
    archived = archive.withColumns(
        {"text": one_line(F.col("text")), "is_known": F.lit(True)}
    )
    outcome = (
        F.when(F.col("is_mark"), DELETED)
        .when(F.col("is_known"), REPAIRED)
        .otherwise(UNKNOWN)
    )
    classified = materialize(
        unpaired.join(deleted_keys, "msg_key", "left")
        .join(archived, "id", "left")
        .withColumn("outcome", outcome),
        "repairs",
    )

    repairs = classified.filter(F.col("outcome") == REPAIRED)
    topic = F.col("missing_topic")
    if not repairs.isEmpty():
        payload = F.when(
            topic == content_topic, _record(CONTENT, CONTENT_RECORD)
        ).otherwise(_record(INFO, INFO_RECORD))
        store.publish(to_messages(repairs, build_message(topic, payload, F.col("id"))))
    return classified.select("id", "missing_topic", "outcome")


def _record(table_schema: StructType, record_schema: StructType) -> Column:
    return record_json(F.struct(*table_schema.names).cast(record_schema), record_schema)
