"""Parse JSON into variants, which preserve JSON types, and convert them strictly to Spark types."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from postflow.errors import SchemaMismatchError
from postflow.functions import times
from postflow.functions.binding import let

JSON_WHITE_SPACE = " \t\r\n"

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

# Maps Spark type names to JSON types. Numbers are omitted because their Spark type varies by format.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

# JSON has no literals for these floating-point values, so they are serialized as strings.
_SPECIAL_FLOATS = ("NaN", "Infinity", "-Infinity")


class TypedValue(NamedTuple):
    """A JSON value converted to a Spark type, and whether it is valid for that type."""

    value: Column
    fits: Column


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys, which Spark rejects by default.

    Spark reads this setting at execution time, so it must stay enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one JSON object.

    Spark's parsers stop after the first value. To detect trailing content, the text is
    wrapped in an array and followed by its own hash as a sentinel. The sentinel is the
    second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text)

    def unwrap(items: Column) -> Column:
        has_sentinel = F.try_variant_get(items, "$[1]", "bigint") == sentinel
        return F.when(has_sentinel, F.try_variant_get(items, "$[0]", "variant"))

    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    starts_with_brace = F.ltrim(text, F.lit(JSON_WHITE_SPACE)).startswith("{")
    return F.when(starts_with_brace, let(F.try_parse_json(wrapped), unwrap))


def member(value: Column, name: str) -> Column:
    """Return a field of a variant object as a variant, or null if it is missing."""
    quote = "'" if '"' in name else '"'
    return F.try_variant_get(value, f"$[{quote}{name}{quote}]", "variant")


def is_json_null(value: Column) -> Column:
    """Check whether a variant is SQL NULL or JSON ``null``."""
    return value.isNull() | F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_map = F.create_map(
        *[F.lit(part) for pair in _JSON_TYPES.items() for part in pair]
    )
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))


def as_struct(names: list[str], fields: list[TypedValue]) -> TypedValue:
    """Combine fields into a struct that is valid only if every field is valid."""
    struct = F.struct(*[field.value.alias(name) for name, field in zip(names, fields)])
    return TypedValue(struct, reduce(operator.and_, [field.fits for field in fields]))


def as_timestamp(wire_value: Column, data_type: DataType, iso_times: bool) -> Column:
    """Convert epoch milliseconds (an ISO-8601 string with ``iso_times``) to a timestamp, or null if invalid."""
    timestamp = (
        times.timestamp_from_iso(wire_value)
        if iso_times
        else times.timestamp_from_millis(wire_value)
    )
    return (
        timestamp
        if isinstance(data_type, TimestampType)
        else times.timestamp_to_ntz(timestamp)
    )


def read_object_fields(
    value: Column,
    schema: StructType,
    iso_times: bool,
    find: Callable[[Column, str], Column] = member,
) -> TypedValue:
    """Convert a variant object to a struct, looking up each field with ``find``. Invalid fields become null."""
    return as_struct(
        schema.names,
        [_read(find(value, f.name), f.dataType, iso_times) for f in schema],
    )


def _read(value: Column, data_type: DataType, iso_times: bool) -> TypedValue:
    if isinstance(data_type, StructType):
        is_object = F.schema_of_variant(value).startswith("OBJECT")
        fields = read_object_fields(value, data_type, iso_times)
        converted = F.when(is_object, fields.value)
        is_valid = is_object & fields.fits
    elif isinstance(data_type, (ArrayType, MapType)):
        converted, is_valid = _read_collection(value, data_type, iso_times)
    else:
        converted = _read_scalar(value, data_type, iso_times)
        is_valid = converted.isNotNull()
    return TypedValue(converted, is_json_null(value) | is_valid)


def _read_collection(
    value: Column, data_type: ArrayType | MapType, iso_times: bool
) -> TypedValue:
    is_array = isinstance(data_type, ArrayType)
    if not is_array and not isinstance(data_type.keyType, StringType):
        raise SchemaMismatchError("only maps with string keys can travel as JSON")

    def read_item(item: Column) -> TypedValue:
        return _read(
            item, data_type.elementType if is_array else data_type.valueType, iso_times
        )

    if is_array:
        items = value.try_cast("array<variant>")
        converted = F.transform(items, lambda item: read_item(item).value)
    else:
        entries = value.try_cast("map<string, variant>")
        items = F.map_values(entries)
        converted = F.transform_values(entries, lambda _, item: read_item(item).value)
    return TypedValue(
        converted,
        F.coalesce(F.forall(items, lambda item: read_item(item).fits), F.lit(False)),
    )


def _read_scalar(value: Column, data_type: DataType, iso_times: bool) -> Column:
    variant_type = F.schema_of_variant(value)

    def cast_if_type(expected_type: str, target_type: str) -> Column:
        return F.when(variant_type == expected_type, value.try_cast(target_type))

    if isinstance(data_type, IntegralType):
        return cast_if_type("BIGINT", data_type.simpleString())
    if isinstance(data_type, (StringType, DateType)):
        return cast_if_type("STRING", data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return cast_if_type("BOOLEAN", "boolean")
    if isinstance(data_type, FractionalType):
        is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
            "DECIMAL"
        )
        is_non_finite = cast_if_type("STRING", "string").isin(*_SPECIAL_FLOATS)
        return F.when(
            is_number | is_non_finite, value.try_cast(data_type.simpleString())
        )
    if isinstance(data_type, TIMESTAMP_TYPES):
        wire_value = (
            cast_if_type("STRING", "string")
            if iso_times
            else cast_if_type("BIGINT", "bigint")
        )
        return as_timestamp(wire_value, data_type, iso_times)
    if isinstance(data_type, BinaryType):
        return F.try_to_binary(cast_if_type("STRING", "string"), F.lit("base64"))
    raise SchemaMismatchError(f"{data_type.simpleString()} cannot travel as JSON")
