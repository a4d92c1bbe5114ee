"""Redrive dead-letter messages whose only errors are field-name casing, a quoted id or the message key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions.binding import let
from postflow.functions.json_records import with_parsed_column
from postflow.functions.json_values import (
    parse_json_object,
    json_type,
    member,
    read_object_fields,
)
from postflow.functions.text import payload_text
from postflow.operators.messages import (
    RESENT_IN_TOPIC_ORDER,
    build_message,
    build_properties,
    to_messages,
    with_properties,
)
from postflow.operators.records import (
    DEAD_LETTER_TOPIC,
    REASON_PROPERTY,
    RECORD_SCHEMAS,
    SOURCE_PROPERTY,
)
from postflow.plans.materialize import materialize
from postflow.sources.topics import TopicStore

RETRY_SUFFIX = "_retry"
ORIGINAL_PROPERTY = "redrive_of"
RECEIPT_TOPIC = f"{DEAD_LETTER_TOPIC}_redriven"

REDRIVEN = "redriven"
PARKED = "parked"


def repair_record(text: Column, schema: StructType, key_field: str = "Id") -> Column:
    """Repair the record in ``text`` and return its ``key`` and JSON ``payload``, or null if still invalid.

    A missing field falls back to its lowercase name. A key field holding a string of digits is then
    cast to a number. All other values, including fields outside the schema, are preserved.
    """

    def repair_field(parsed: Column, name: str) -> Column:
        value = F.coalesce(member(parsed, name), member(parsed, name.lower()))
        if name != key_field:
            return value
        digits = value.try_cast("string")
        is_numeric_string = (json_type(value) == "string") & digits.rlike(r"\A[0-9]+\z")
        return F.coalesce(
            F.when(is_numeric_string, digits.try_cast("long").cast("variant")), value
        )

    def build_repaired_record(parsed: Column) -> Column:
        record, matches_schema = read_object_fields(
            parsed, schema, iso_times=False, find=repair_field
        )
        schema_fields = F.create_map(
            *[
                part
                for name in schema.names
                for part in (F.lit(name), repair_field(parsed, name))
            ]
        )
        extra_fields = F.map_filter(
            parsed.cast("map<string, variant>"),
            lambda name, _: ~name.isin(schema.names),
        )
        payload = F.to_json(
            F.map_concat(
                F.map_filter(schema_fields, lambda _, value: value.isNotNull()),
                extra_fields,
            )
        )
        key = record[key_field]
        return F.when(
            matches_schema & key.isNotNull(),
            F.struct(key.alias("key"), payload.alias("payload")),
        )

    return let(parse_json_object(text), build_repaired_record)


def build_retry_messages(
    dead_letters: DataFrame, schemas: Mapping[str, StructType] = RECORD_SCHEMAS
) -> DataFrame:
    """Build a ``<topic>_retry`` message and a receipt for each repairable dead letter, preserving order.

    The retry has the message's original properties plus ``redrive_of``, the dead letter's id. The receipt is
    an empty message to the receipt topic with the same ``redrive_of``. It has no key, so it survives compaction.
    """
    topic = F.col("props")[SOURCE_PROPERTY]
    text = payload_text(F.col("payload"))
    topic_repairs = [
        F.when(topic == name, repair_record(text, schema))
        for name, schema in schemas.items()
    ]
    repaired = with_parsed_column(
        dead_letters, "mended", F.coalesce(*topic_repairs)
    ).filter(F.col("mended").isNotNull())
    removed_props = dict.fromkeys([REASON_PROPERTY, SOURCE_PROPERTY], F.lit(None))
    lineage_props = {ORIGINAL_PROPERTY: F.col("message_id")}
    props = with_properties(F.col("props"), **removed_props, **lineage_props)
    retry = build_message(
        F.concat(topic, F.lit(RETRY_SUFFIX)),
        F.col("mended.payload"),
        F.col("mended.key"),
        props,
    )
    receipt = build_message(
        RECEIPT_TOPIC, F.lit(""), props=build_properties(**lineage_props)
    )
    return to_messages(repaired, retry, receipt, order=RESENT_IN_TOPIC_ORDER)


def original_message_id() -> Column:
    """Return the ``message_id`` of the dead letter that a retry or receipt refers to."""
    return F.col("props")[ORIGINAL_PROPERTY].try_cast("long").alias("message_id")


def redrive(
    store: TopicStore, schemas: Mapping[str, StructType] = RECORD_SCHEMAS
) -> DataFrame:
    """Republish repairable dead letters and return every dead letter's ``message_id``, ``topic`` and ``outcome``.

    The dead-letter topic is not modified, so parked messages keep their keys and payloads. Retries and
    receipts are published atomically, and messages with a receipt are skipped, so reruns are idempotent.
    """

    def read_redriven_ids() -> DataFrame:
        return store.read(RECEIPT_TOPIC).select(original_message_id()).distinct()

    dead_letters = store.read(DEAD_LETTER_TOPIC)
    pending = materialize(
        build_retry_messages(
            dead_letters.join(read_redriven_ids(), "message_id", "left_anti"), schemas
        ),
        "retries",
    )
    if not pending.isEmpty():
        store.publish(pending)
    source_topics = dead_letters.select(
        "message_id", F.col("props")[SOURCE_PROPERTY].alias("topic")
    )
    outcomes = source_topics.join(
        read_redriven_ids().withColumn("outcome", F.lit(REDRIVEN)), "message_id", "left"
    )
    return outcomes.fillna({"outcome": PARKED})
