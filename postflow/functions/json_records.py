"""Serialize records of any schema to JSON and parse them back.

A record is serialized as one compact object: fields in schema order, explicit nulls, timestamps
as epoch milliseconds. Parsing is strict. Field names are case-sensitive, unknown fields are
ignored, missing fields are null, and duplicate keys take the last value. Integers must have no
quotes, fraction or exponent, and strings must be quoted.

``from_json`` is fast but lenient: it coerces any value to a string, and it cannot distinguish an
invalid field from malformed JSON. Its result is therefore used only when unambiguous, which covers
nearly all valid records. The rest fall back to field-by-field parsing from a variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from postflow.functions import times
from postflow.functions.binding import let
from postflow.functions.json_values import (
    TIMESTAMP_TYPES,
    TypedValue,
    as_struct,
    as_timestamp,
    parse_json_object,
    allow_duplicate_json_keys,
    read_object_fields,
)
from postflow.plans.barrier import with_pushdown_barrier
from postflow.schemas import LONG, STRING, extend_schema, build_schema

# Types for which from_json never accepts a value that strict parsing would reject.
_SAFE_TYPES = (IntegralType, BooleanType, FloatType, DoubleType)

_SENTINEL_FIELD = "_seal"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches text that may have been coerced from a non-string JSON value. A number that overflows
# a double is rendered as Infinity in quotes.
_NON_STRING_PATTERN = r'^(?:[\[{]|(?:-?\d[\d.eE+-]*|true|false|"-?Infinity")\z)'


def record_json(value: Column, schema: StructType) -> Column:
    """Serialize a struct column to a JSON string."""
    return F.to_json(_with_epoch_millis(value, schema), _KEEP_NULLS_OPTIONS)


def _with_epoch_millis(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return F.unix_millis(value)
    if isinstance(data_type, TimestampNTZType):
        return F.unix_millis(times.ntz_to_timestamp(value))
    if "timestamp" not in data_type.simpleString():
        return value
    if isinstance(data_type, StructType):
        fields = [
            _with_epoch_millis(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _with_epoch_millis(item, data_type.elementType)
        )
    return F.transform_values(
        value, lambda _, item: _with_epoch_millis(item, data_type.valueType)
    )


def with_parsed_column(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add a column derived from ``parse_json_record`` or ``parse_json_object``, parsing each row once."""
    allow_duplicate_json_keys(df.sparkSession)
    return with_pushdown_barrier(df, name, parsed)


def parse_json_record(
    text: Column, schema: StructType, iso_times: bool = False
) -> Column:
    """Parse ``text`` into a struct of ``is_object``, ``fits`` and the typed ``record``.

    ``fits`` is true for a single JSON object with no invalid fields. Invalid fields become null
    while the others keep their values. With ``iso_times``, timestamps are read from ISO-8601 strings.
    """

    def build_result(is_object: Column, is_valid: Column, value: Column) -> Column:
        return F.struct(
            is_object.alias("is_object"), is_valid.alias("fits"), value.alias("record")
        )

    def from_variant(parsed: Column) -> Column:
        value, is_valid = read_object_fields(parsed, schema, iso_times)
        return build_result(parsed.isNotNull(), parsed.isNotNull() & is_valid, value)

    def parse(raw_json: Column) -> Column:
        fallback_result = let(parse_json_object(raw_json), from_variant)
        wire_schema = _get_wire_type(schema, iso_times)
        if wire_schema is None:
            return fallback_result

        def choose_result(wire_value: Column) -> Column:
            round_trips = (
                F.to_json(wire_value.dropFields(_SENTINEL_FIELD), _KEEP_NULLS_OPTIONS)
                == raw_json
            )
            value, is_unambiguous = _cast_wire_value(
                wire_value, schema, iso_times, round_trips
            )
            fast_result = build_result(F.lit(True), F.lit(True), value)
            return F.when(
                wire_value.isNotNull() & is_unambiguous, fast_result
            ).otherwise(fallback_result)

        return let(_quick_parse(raw_json, wire_schema), choose_result)

    return let(text, parse)


def _get_wire_type(data_type: DataType, iso_times: bool) -> DataType | None:
    """Return the type to pass to ``from_json``, or None if it cannot parse ``data_type`` reliably."""
    if isinstance(data_type, StructType):
        fields = {f.name: _get_wire_type(f.dataType, iso_times) for f in data_type}
        return None if None in fields.values() else build_schema(**fields)
    if isinstance(data_type, TIMESTAMP_TYPES):
        return STRING if iso_times else LONG
    return data_type if isinstance(data_type, (StringType, *_SAFE_TYPES)) else None


def _quick_parse(text: Column, schema: StructType) -> Column:
    """Parse a single object using a sentinel as in ``parse_json_object``. Return null on any error."""
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    envelope_schema = build_schema(
        items=ArrayType(extend_schema(schema, **{_SENTINEL_FIELD: LONG})), error=STRING
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.get(parsed["items"], 1)[_SENTINEL_FIELD] == sentinel
        return F.when(parsed["error"].isNull() & has_sentinel, parsed["items"][0])

    return let(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def _cast_wire_value(
    wire_value: Column, data_type: DataType, iso_times: bool, round_trips: Column
) -> TypedValue:
    """Cast a ``from_json`` result to its target type. ``fits`` is true only if it is known to be valid.

    A string that looks like another JSON type may have been coerced. It is still accepted if the
    record ``round_trips``, meaning that serializing it reproduces the input text exactly.
    """
    if isinstance(data_type, StructType):
        fields = [
            _cast_wire_value(wire_value[f.name], f.dataType, iso_times, round_trips)
            for f in data_type
        ]
        struct, is_valid = as_struct(data_type.names, fields)
        return TypedValue(F.when(wire_value.isNotNull(), struct), is_valid)
    if isinstance(data_type, TIMESTAMP_TYPES):
        timestamp = as_timestamp(wire_value, data_type, iso_times)
        return TypedValue(timestamp, wire_value.isNull() | timestamp.isNotNull())
    if isinstance(data_type, StringType):
        return TypedValue(
            wire_value,
            wire_value.isNull() | ~wire_value.rlike(_NON_STRING_PATTERN) | round_trips,
        )
    return TypedValue(wire_value, F.lit(True))
