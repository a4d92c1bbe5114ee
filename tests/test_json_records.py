"""Tests for encoding and decoding records as JSON payloads. The corrupt payloads are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.errors import SchemaMismatchError
from postflow.operators.messages import decode_records, to_record_messages
from postflow.operators.publishing import build_matching_record_messages
from postflow.schemas import CONTENT_RECORD, INT, LONG, STRING, build_schema
from tests.support import (
    assert_rows_equal,
    time_at,
    make_df,
    messages_of,
    status,
    make_statuses_df,
    make_message,
)

SCHEMA = build_schema(Id=LONG, n=INT, s=STRING)


def decode_payloads(spark, payloads, schema=SCHEMA):
    messages_df = messages_of(
        spark, *[make_message(i, "t", payload) for i, payload in enumerate(payloads)]
    )
    rows = (
        decode_records(messages_df, schema)
        .select("message_id", "decode_state", "record.*")
        .collect()
    )
    return [tuple(row[1:]) for row in sorted(rows, key=lambda row: row[0])]


def reference_decode(payload: bytes | None) -> tuple:
    """Apply the decoding rules using Python's JSON parser, as a reference implementation."""

    def reject_constant(constant):
        raise ValueError(constant)

    if not payload:
        return "empty", None, None, None
    try:
        document = json.loads(
            payload.decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "corrupt", None, None, None
    field_values = [document.get(name) for name in SCHEMA.names]
    type_checks = [
        type(field_values[0]) is int and -(2**63) <= field_values[0] < 2**63,
        type(field_values[1]) is int and -(2**31) <= field_values[1] < 2**31,
        type(field_values[2]) is str,
    ]
    is_ok = all(
        valid or value is None for valid, value in zip(type_checks, field_values)
    )
    return "ok" if is_ok else "corrupt", *[
        value if valid else None for valid, value in zip(type_checks, field_values)
    ]


NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b'[{"Id":1}]',
    b'"Id"',
    b'\xef\xbb\xbf{"Id":1}',
]
MALFORMED_PAYLOADS = [
    b'{"Id":',
    b'{"Id":1,}',
    b"{'Id':1}",
    b"{Id:1}",
    b'{"s":"a\tb"}',
    b'{"s":"\\x"}',
    b'{"x":"\\x"}',
]
TRAILING_BYTES = [
    b"x",
    b"}",
    b"]",
    b",",
    b",0]",
    b'{"Id":2}',
    b',{"Id":2}',
    b"/**/",
    b'],"x":[1',
    b" \r\n\t",
]
NUMBERS = [
    b"1.0",
    b"1e2",
    b"01",
    b"-0",
    b"NaN",
    b"true",
    b'"1"',
    b'""',
    b"[]",
    b"2147483648",
]
BOUNDARY_INTEGERS = [2**53 + 1, 2**63 - 1, 2**63, -(2**63), -(2**63) - 1]
STRINGS = [
    b"1",
    b'"1"',
    b"true",
    b'"true"',
    b'{"a":1,"a":2}',
    b'"{}"',
    b'["a"]',
    b'"caf\xe9"',
    b'""',
]
FIELD_NAME_PAYLOADS = [
    b"{}",
    b'{"id":1}',
    b'{"\\u0049d":3}',
    b'{"Id":1,"_seal":"x"}',
    b'{"Id":1,"error":"x"}',
]
DUPLICATE_KEY_PAYLOADS = [
    b'{"Id":"x","Id":2}',
    b'{"Id":2,"Id":"x"}',
    b'{"Id":2,"Id":null}',
    b'{"s":1,"s":"x"}',
]

EDGE_PAYLOADS = [
    *NON_OBJECT_PAYLOADS,
    *MALFORMED_PAYLOADS,
    *FIELD_NAME_PAYLOADS,
    *DUPLICATE_KEY_PAYLOADS,
    *[b'{"Id":1}' + trailer for trailer in TRAILING_BYTES],
    *[b'{"Id":%s,"n":%s,"s":"kept"}' % (number, number) for number in NUMBERS],
    *[b'{"Id":%d}' % number for number in BOUNDARY_INTEGERS],
    *[b'{"Id":1,"n":null,"s":%s}' % string for string in STRINGS],
    *[b' {"Id":1,"s":%s}' % string for string in [*STRINGS, b'"\\ud83d\\ude00"']],
]


def test_edge_case_payloads_match_reference_decoder(spark):
    assert dict(zip(EDGE_PAYLOADS, decode_payloads(spark, EDGE_PAYLOADS))) == {
        p: reference_decode(p) for p in EDGE_PAYLOADS
    }


def spliced(start: int, length: int, parts: list[str]) -> bytes:
    valid_json = '{"Id":12,"n":3,"s":"text"}'
    return (valid_json[:start] + "".join(parts) + valid_json[start + length :]).encode()


JSON_FRAGMENTS = [*'{}[],:" 1-', '"Id":', '"n":', '"s":', ".5", '"x"', "null"]
SPLICED_PAYLOADS = st.builds(
    spliced,
    st.integers(0, 26),
    st.integers(0, 8),
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=4),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(SPLICED_PAYLOADS, min_size=250, max_size=250))
def test_fuzzed_payloads_match_reference_decoder(spark, payloads):
    assert decode_payloads(spark, payloads) == [
        reference_decode(payload) for payload in payloads
    ]


def test_out_of_range_timestamps_are_marked_corrupt(spark):
    payloads = [
        {"tweetDate": millis}
        for millis in (-62135596800001, 253402300800000, 2**63 - 1, 0)
    ]
    assert [row[0] for row in decode_payloads(spark, payloads, CONTENT_RECORD)] == [
        "corrupt"
    ] * 3 + ["ok"]


def test_content_and_info_records_serialize_to_exact_json(spark):
    post = status(
        2**53 + 1,
        'stream\n"é"\\\r\x1f/',
        None,
        created_at=time_at(microseconds=1999),
        lang=None,
    )
    messages_df = build_matching_record_messages(
        make_statuses_df(spark, post), "content", "info", "stream"
    )
    content_json = (
        r'{"Id":9007199254740993,"text":"stream \"é\"\\\r\u001F/",'
        r'"userScreenName":null,"tweetDate":1709510400001}'
    )
    info_json = '{"Id":9007199254740993,"favCount":0,"retweetCount":0,"tweetLang":null,"country":null}'
    assert_rows_equal(
        messages_df.select("topic", "msg_key", "payload"),
        [
            ("content", "9007199254740993", content_json.encode()),
            ("info", "9007199254740993", info_json.encode()),
        ],
    )


def round_trip(df, schema):
    decoded_df = decode_records(to_record_messages(df, "t", schema), schema)
    assert decoded_df.filter(F.col("decode_state") != "ok").isEmpty()
    return decoded_df.select("record.*")


def test_round_trip_preserves_primitive_and_nested_types(spark):
    schema = StructType.fromDDL(
        "flag boolean, tiny tinyint, ratio float, price decimal(20, 4), day date, bytes binary,"
        " local timestamp_ntz, visits array<struct<at: timestamp, n: int>>, tags map<string, array<string>>,"
        " inner struct<deep: struct<word: string>>"
    )
    rows = [
        (
            True,
            -128,
            0.1,
            Decimal("1234567890123456.7891"),
            date(2024, 2, 29),
            bytes(range(256)),
            datetime(1969, 12, 31, 23, 59, 59, 999_000),
            [(datetime(2024, 3, 4, tzinfo=UTC), 1), (None, None), None],
            {"a": ["x", None], "b": None, "": []},
            (("w",),),
        ),
        (False, 0, float("-inf"), Decimal(0), None, b"", None, [], {}, (None,)),
        (None,) * 10,
    ]
    input_df = make_df(spark, rows, schema)
    assert_rows_equal(round_trip(input_df, schema), input_df)


def test_round_trip_preserves_double_precision(spark):
    input_df = spark.range(20_000).select(
        (F.randn(1) * F.pow(F.lit(10.0), F.col("id") % 80 - 40)).alias("wide"),
        F.round(F.rand(2) * 1e6, 2).alias("price"),
    )
    assert_rows_equal(round_trip(input_df, input_df.schema), input_df)


def test_type_mismatches_in_arrays_and_maps_are_marked_corrupt(spark):
    schema = StructType.fromDDL("a array<int>, m map<string, int>")
    payloads = [
        {"a": [1, "2"]},
        {"a": 1},
        {"m": {"k": 1.5}},
        {"m": [1]},
        {"a": [None], "m": {}},
    ]
    assert decode_payloads(spark, payloads, schema) == [
        ("corrupt", [1, None], None),
        ("corrupt", None, None),
        ("corrupt", None, {"k": None}),
        ("corrupt", None, None),
        ("ok", [None], {}),
    ]


def test_missing_record_column_raises_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError, match="Id"):
        to_record_messages(spark.range(1), "t", SCHEMA)


def test_overflowing_number_in_string_field_is_marked_corrupt(spark):
    # Synthetic corruption: numbers that overflow to infinity in a string field, plus a valid string that renders the same.
    payloads = [
        '{"Id":1,"text":1e400}',
        '{"Id":1,"text":-1e400}',
        '{"Id":1,"text":"\\"Infinity\\""}',
    ]
    expected = [("corrupt", 1, None), ("corrupt", 1, None), ("ok", 1, '"Infinity"')]
    assert (
        decode_payloads(spark, payloads, build_schema(Id=LONG, text=STRING)) == expected
    )
