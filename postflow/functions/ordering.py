"""Order keys: an order-preserving binary encoding of multiple values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from postflow.errors import SchemaMismatchError
from postflow.functions.times import ntz_to_timestamp

_NULL, _PRESENT = b"\x00", b"\x01"
_SIGN_BIT = -(2**63)
_NUMBER_BYTES = 8
_ZERO = "\x00"
_ESCAPED_ZERO = "\x00\x01"
_END = b"\x00\x00"


def order_key(df: DataFrame, sort_cols: Sequence[Column | str]) -> Column:
    """Encode ``sort_cols`` of ``df`` as a binary key that sorts by them from left to right, nulls first.

    Supports integer, boolean, date, timestamp, string and binary columns, including other order keys.
    One stored column can thus hold any publisher's sort order without readers knowing its components.
    """
    values = [F.col(col) if isinstance(col, str) else col for col in sort_cols]
    encoded = [
        _to_sortable_bytes(value, field.dataType)
        for value, field in zip(values, df.select(*values).schema)
    ]
    return F.concat(
        *[F.coalesce(F.concat(F.lit(_PRESENT), part), F.lit(_NULL)) for part in encoded]
    )


def decode_topic_position(key: Column) -> tuple[Column, Column, Column]:
    """Decode a ``key`` built by ``order_key`` into its publish time, nested order key and id.

    A key built from other columns yields meaningless values rather than an error.
    """
    width = len(_PRESENT) + _NUMBER_BYTES

    def decode_long(start: int) -> Column:
        hex_digits = F.hex(F.substring(key, start, _NUMBER_BYTES))
        return F.conv(hex_digits, 16, -10).try_cast("long").bitwiseXOR(_SIGN_BIT)

    size = F.length(key) - 2 * width - len(_PRESENT) - len(_END)
    escaped = F.when(size >= 0, F.substring(key, width + len(_PRESENT) + 1, size))
    nested_key = F.replace(
        escaped.cast("string"), F.lit(_ESCAPED_ZERO), F.lit(_ZERO)
    ).cast("binary")
    return (
        F.timestamp_micros(decode_long(len(_PRESENT) + 1)),
        nested_key,
        decode_long(-_NUMBER_BYTES),
    )


def _to_sortable_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case IntegralType() | BooleanType() | NullType():
            return F.unhex(
                F.lpad(F.hex(value.cast("long").bitwiseXOR(_SIGN_BIT)), 16, "0")
            )
        case DateType():
            return _to_sortable_bytes(F.unix_date(value), LongType())
        case TimestampType():
            return _to_sortable_bytes(F.unix_micros(value), LongType())
        case TimestampNTZType():
            return _to_sortable_bytes(ntz_to_timestamp(value), TimestampType())
        case StringType() | BinaryType():
            # Terminate with two zero bytes so that a prefix sorts before any longer value.
            escaped = F.replace(
                value.cast("string"), F.lit(_ZERO), F.lit(_ESCAPED_ZERO)
            )
            return F.concat(escaped.cast("binary"), F.lit(_END))
    raise SchemaMismatchError(
        f"{data_type.simpleString()} cannot be part of an order key"
    )
