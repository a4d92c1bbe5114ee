"""Convert between rows and messages, for both batch and streaming DataFrames.

Message construction is decoupled from storage, so the output can be written to any sink.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions.json_records import (
    parse_json_record,
    record_json,
    with_parsed_column,
)
from postflow.functions.ordering import order_key
from postflow.functions.text import payload_text, text_payload
from postflow.schemas import PROPERTIES, TOPIC_ORDER, require_columns

OK = "ok"
EMPTY = "empty"
CORRUPT = "corrupt"


@dataclass(frozen=True)
class MessageOrder:
    """Message ordering within a topic, independent of file layout, task scheduling and retries.

    ``time`` is the publish time and defaults to the write time. ``key`` breaks ties between messages with
    the same time, and accepts any values that ``order_key`` supports. The order of remaining ties is undefined.
    """

    time: Column | str | None = None
    key: Sequence[Column | str] = ()

    def at_time_of_storing(self) -> MessageOrder:
        """Return an ordering that appends a batch after existing messages while preserving its relative order."""
        return self if self.time is None else MessageOrder(key=(self.time, *self.key))

    def columns(self, df: DataFrame) -> list[Column]:
        publish_time = F.col(self.time) if isinstance(self.time, str) else self.time
        order_columns = {
            "publish_time": publish_time,
            "order_key": order_key(df, self.key) if self.key else None,
        }
        return [
            value.alias(name)
            for name, value in order_columns.items()
            if value is not None
        ]


UNORDERED = MessageOrder()

# Orderings for derived messages: keep the original publish times, or republish as a new batch.
IN_TOPIC_ORDER = MessageOrder(TOPIC_ORDER[0], TOPIC_ORDER[1:])
RESENT_IN_TOPIC_ORDER = IN_TOPIC_ORDER.at_time_of_storing()


def build_message(
    topic: str | Column,
    payload: Column,
    key: Column | None = None,
    props: Column | None = None,
) -> Column:
    """Build a message struct. Text payloads are encoded as UTF-8, and numeric keys as decimal strings."""
    return F.struct(
        F.lit(topic).alias("topic"),
        F.lit(key).cast("string").alias("msg_key"),
        text_payload(payload).alias("payload"),
        F.lit(props).cast(PROPERTIES).alias("props"),
    )


def build_properties(**values: Column) -> Column:
    """Build a map of message properties, omitting null values."""
    pairs = [
        part
        for name, value in values.items()
        for part in (F.lit(name), value.cast("string"))
    ]
    return F.map_filter(F.create_map(*pairs), lambda _, value: value.isNotNull())


def with_properties(props: Column, **values: Column) -> Column:
    """Merge the given properties into ``props``, overwriting any with the same name."""
    existing_props = F.coalesce(props, F.create_map().cast(PROPERTIES))
    unchanged_props = F.map_filter(existing_props, lambda name, _: ~name.isin(*values))
    return F.map_concat(unchanged_props, build_properties(**values))


def to_messages(
    df: DataFrame, *messages: Column, order: MessageOrder = UNORDERED
) -> DataFrame:
    """Emit the given messages for each row, in a single scan and without a shuffle."""
    if len(messages) == 1:
        return df.withColumn("message", messages[0]).select(
            "message.*", *order.columns(df)
        )
    return explode_messages(df, F.array(*messages), order)


def explode_messages(
    df: DataFrame, messages: Column, order: MessageOrder = UNORDERED
) -> DataFrame:
    """Explode an array of messages into one row per message. The array may vary by row or be null."""
    return df.select(F.inline(messages), *order.columns(df))


def to_text_messages(
    df: DataFrame,
    topic: str,
    text: Column,
    key: Column | None = None,
    props: Column | None = None,
    order: MessageOrder = UNORDERED,
) -> DataFrame:
    """Emit one message per non-null ``text``, with its exact UTF-8 bytes as the payload."""
    return to_messages(
        df.filter(text.isNotNull()), build_message(topic, text, key, props), order=order
    )


def to_record_messages(
    df: DataFrame,
    topic: str,
    schema: StructType,
    key: Column | None = None,
    props: Column | None = None,
    order: MessageOrder = UNORDERED,
) -> DataFrame:
    """Serialize the columns in ``schema`` as one JSON message per row.

    If a batch has duplicate ``key`` values, ``order`` determines the latest message for each key.
    """
    require_columns(df, *schema.names)
    record = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    return to_messages(
        df, build_message(topic, record_json(record, schema), key, props), order=order
    )


def decode_records(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each payload into a ``record`` struct and add ``decode_state``. Invalid payloads never raise.

    The state is ``empty`` for a null or zero-length payload, ``corrupt`` if the payload is
    not a single JSON object or has a mistyped or out-of-range field, and ``ok`` otherwise.
    Invalid fields are set to null, while valid fields keep their values.
    """
    payload = F.col("payload")
    decode_state = (
        F.when(F.coalesce(F.octet_length(payload), F.lit(0)) == 0, EMPTY)
        .when(F.col("_read.fits"), OK)
        .otherwise(CORRUPT)
    )
    decoded = with_parsed_column(
        messages, "_read", parse_json_record(payload_text(payload), schema)
    )
    return decoded.select(
        *messages.columns, decode_state.alias("decode_state"), "_read.record"
    )


def to_payload_lines(messages: DataFrame) -> DataFrame:
    """Convert each payload to unescaped text for export. Null payloads become empty strings."""
    return messages.select(
        F.coalesce(payload_text(F.col("payload")), F.lit("")).alias("value")
    )


def explode_properties(messages: DataFrame) -> DataFrame:
    """Return one row per message property. A message without properties yields one row with a null property."""
    return messages.select(
        "*", F.explode_outer("props").alias("prop_name", "prop_value")
    )
