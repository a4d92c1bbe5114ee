"""Decode the content and info topics into typed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions.binding import let
from postflow.functions.json_records import parse_json_record, with_parsed_column
from postflow.functions.text import payload_text
from postflow.operators.messages import OK, decode_records, with_properties
from postflow.plans.reduce import get_last_per_key
from postflow.schemas import (
    CONTENT,
    CONTENT_RECORD,
    CONTENT_TOPIC,
    INFO,
    INFO_RECORD,
    INFO_TOPIC,
    MESSAGE,
    TOPIC_ORDER,
)
from postflow.sources.topics import filter_topics

RECORD_SCHEMAS = {CONTENT_TOPIC: CONTENT_RECORD, INFO_TOPIC: INFO_RECORD}

DEAD_LETTER_TOPIC = "dead_letters"
REASON_PROPERTY = "dead_letter_reason"
SOURCE_PROPERTY = "dead_letter_topic"


def decode_content(messages: DataFrame) -> DataFrame:
    """Decode content messages, adding ``decode_state`` and the record's columns to the envelope."""
    return _decode_as(messages, CONTENT_RECORD, CONTENT)


def decode_info(messages: DataFrame) -> DataFrame:
    """Decode info messages, adding ``decode_state`` and the record's columns to the envelope."""
    return _decode_as(messages, INFO_RECORD, INFO)


def _decode_as(
    messages: DataFrame, record_schema: StructType, table_schema: StructType
) -> DataFrame:
    fields = [
        F.col(f"record.{old}").alias(new)
        for old, new in zip(record_schema.names, table_schema.names)
    ]
    return decode_records(messages, record_schema).select(
        *messages.columns, "decode_state", *fields
    )


def is_valid() -> Column:
    """Return whether a decoded message conforms to its schema and has an id."""
    return (F.col("decode_state") == OK) & F.col("id").isNotNull()


def decode_valid_content(messages: DataFrame) -> DataFrame:
    """Decode content messages and keep only the valid ones."""
    return decode_content(messages).filter(is_valid())


def decode_valid_info(messages: DataFrame) -> DataFrame:
    """Decode info messages and keep only the valid ones."""
    return decode_info(messages).filter(is_valid())


def get_current_posts(
    messages: DataFrame,
    content_topic: str = CONTENT_TOPIC,
    info_topic: str = INFO_TOPIC,
) -> DataFrame:
    """Return one row per id with its latest valid content and info records.

    ``content_time`` and ``info_time`` are the publish times. If a record is missing, its publish
    time and columns are null. Both sides are partially aggregated to one row per id before
    the shuffle, and the join reuses that shuffle.
    """

    def get_latest_records(
        records: DataFrame, table_schema: StructType, time_col: str
    ) -> DataFrame:
        latest = get_last_per_key(
            records.select(*table_schema.names, *TOPIC_ORDER), ["id"], TOPIC_ORDER
        )
        return latest.select(*table_schema.names, F.col("publish_time").alias(time_col))

    content = get_latest_records(
        decode_valid_content(filter_topics(messages, content_topic)),
        CONTENT,
        "content_time",
    )
    info = get_latest_records(
        decode_valid_info(filter_topics(messages, info_topic)), INFO, "info_time"
    )
    return content.join(info, "id", "full")


def rejoined_posts(
    messages: DataFrame,
    content_topic: str = CONTENT_TOPIC,
    info_topic: str = INFO_TOPIC,
) -> DataFrame:
    """Return ``get_current_posts`` with ``has_content`` and ``has_info`` flags instead of publish times."""
    return get_current_posts(messages, content_topic, info_topic).select(
        "id",
        F.col("content_time").isNotNull().alias("has_content"),
        F.col("info_time").isNotNull().alias("has_info"),
        *CONTENT.names[1:],
        *INFO.names[1:],
    )


def with_validation_errors(
    messages: DataFrame,
    schemas: Mapping[str, StructType] = RECORD_SCHEMAS,
    key_field: str = "Id",
) -> DataFrame:
    """Return messages from the topics in ``schemas``, with the first validation error or null as ``fault``.

    The checks are, in order: ``empty`` payload, ``not_object``, ``bad_field`` for a wrong
    type or range, ``no_id``, and ``bad_key`` if the key is not the id in decimal. A null
    payload is a tombstone, not an error.
    """
    payload = F.col("payload")

    def get_first_error(parsed: Column) -> Column:
        key = parsed["record"][key_field].cast("string")
        return (
            F.when(F.octet_length(payload) == 0, "empty")
            .when(~parsed["is_object"], "not_object")
            .when(~parsed["fits"], "bad_field")
            .when(key.isNull(), "no_id")
            .when(~key.eqNullSafe(F.col("msg_key")), "bad_key")
        )

    error = F.when(payload.isNull(), F.lit(None))
    for topic, schema in schemas.items():
        parsed = parse_json_record(payload_text(payload), schema)
        error = error.when(F.col("topic") == topic, let(parsed, get_first_error))
    return with_parsed_column(filter_topics(messages, *schemas), "fault", error)


def route_dead_letters(
    messages: DataFrame,
    schemas: Mapping[str, StructType] = RECORD_SCHEMAS,
    dead_letter_topic: str = DEAD_LETTER_TOPIC,
) -> DataFrame:
    """Route invalid record messages to the dead-letter topic and pass valid ones through unchanged.

    A dead letter keeps its id, key and payload. Its error and source topic are added as properties.
    """
    passed_validation = F.col("fault").isNull()
    dead_letter_props = with_properties(
        F.col("props"),
        **{REASON_PROPERTY: F.col("fault"), SOURCE_PROPERTY: F.col("topic")},
    )
    routed = with_validation_errors(messages, schemas).withColumns(
        {
            "props": F.when(passed_validation, F.col("props")).otherwise(
                dead_letter_props
            ),
            "topic": F.when(passed_validation, F.col("topic")).otherwise(
                dead_letter_topic
            ),
        }
    )
    return routed.select(*MESSAGE.names)
