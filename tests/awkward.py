"""Small edge-case tables with nulls, ties, boundary values, duplicates and one hot key.

All posts, accounts and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa

from postflow import schemas
from tests.support import arrow_table, time_at, append_parquet_file, make_message

HOT_ID = 2**53 + 1
SCREEN_NAMES = [
    None,
    "",
    "Bot",
    "bot",
    "BOT",
    "bot",
    "bot",
    "ann",
    "Ann ",
    "Éva",
    "éva",
    "cy_1",
]
LANGS = [None, "", "en", "en", "EN", "ja", "Ａ", "😀"]
PLACES = [
    None,
    None,
    {"country": None},
    {"country": ""},
    {"country": "Nordia"},
    {"country": 'Süd, "Ost"'},
]
COUNTS = [None, -1, 0, 0, 1, 2, 2**31 - 1]
WORDS = [
    *["stream", "stream", "upstream!", "Stream", "str\neam", "live", "100%"],
    *[
        "a\tb",
        "x\r",
        "\n",
        "",
        " ",
        "\u3000",
        "\x01",
        "\\",
        '"',
        "\xe9",
        "e\u0301",
        "😀",
    ],
    *[
        "#Live",
        "#live_1",
        "##tag",
        "#٣",
        "#İz",
        "#ΟΔΟΣ",
        "@ann",
        "@Bot",
        "@@cy_1",
        "@nobody",
        "a@b.c",
    ],
]
KEYWORDS = [
    "stream",
    "stream",
    "Stream",
    "",
    "live",
    "r\ne",
    "a b",
    ".",
    "%",
    "😀",
    "\\",
    "never",
]
TEXT_TOPICS = ["tweets", "tweets", "tweets", "Tweets", "lab/alerts", "007", "", "配信"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b" ",
    b'{"Id":',
    b'{"Id":1}x',
    b'{"Id":1}{"Id":2}',
    b"\xff",
    b'{"id":1}',
]
RAW_TEXTS = [
    None,
    b"",
    b"\n",
    b"a\r\nb",
    b"a\xffb",
    b"\xf0\x9f",
    b"\xed\xa0\x80",
    "\ufffd".encode(),
    b"\x00",
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near midnight on one of a few days, usually within a microsecond of a five-minute boundary."""
    return time_at(
        days=rng.choice([0, 2, 3, 3, 4, 5, 6]),
        minutes=5 * rng.randint(-14, 14),
        microseconds=rng.choice([0, 0, 0, 1, -1, 999, 20_000_000]),
    )


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "   ", "word " * 3000 + "stream"])
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))


def statuses(rng: random.Random) -> list[dict]:
    deliveries = {}
    for _ in range(900):
        created_at = _random_timestamp(rng)
        delay = timedelta(
            minutes=rng.choice([-1, 0, 10, 10, 60, 60, 3000]),
            microseconds=rng.choice([0, 1]),
        )
        row = {
            "id": HOT_ID if rng.random() < 0.3 else rng.randint(-5, 400),
            "text": _random_text(rng),
            "created_at": rng.choice(
                [created_at] * 18
                + [None, datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC)]
            ),
            "favorite_count": rng.choice(COUNTS),
            "retweet_count": rng.choice(COUNTS),
            "lang": rng.choice(LANGS),
            "author": (
                None
                if rng.random() < 0.05
                else {"screen_name": rng.choice(SCREEN_NAMES)}
            ),
            "place": rng.choice(PLACES),
            "received_at": created_at + delay,
        }
        deliveries[row["id"], row["received_at"]] = row
    rows = list(deliveries.values())
    rows += rng.choices(rows, k=60) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows + _generate_reposts(rows[0])


def _generate_reposts(template: dict) -> list[dict]:
    """Generate a chain of nine reposts with a duplicated source post, plus near misses of the repost format."""
    posts = [
        ("Ann", "a\nb"),
        ("ann", "a\nb"),
        *[("BOT", "RT @bot: " * n + "RT @aNN: a\nb") for n in range(9)],
    ]
    posts += [
        ("x", ""),
        ("y", "RT @x: "),
        ("y", "RT @x:  "),
        ("y", "rt @x: "),
        ("y", "RT @: "),
        (None, "RT @ann: b"),
    ]
    return [
        {**template, "id": 9000 - i, "author": {"screen_name": name}, "text": text}
        for i, (name, text) in enumerate(posts)
    ]


def _record(rng: random.Random, topic: str, post_id: int) -> dict:
    if topic == schemas.CONTENT_TOPIC:
        dates = [None, -1, 1_709_510_400_000, 253_402_300_799_999]
        fields = {
            "text": _random_text(rng),
            "userScreenName": rng.choice(SCREEN_NAMES),
            "tweetDate": rng.choice(dates),
        }
    else:
        fields = {
            "favCount": rng.choice([None, 0, 0, 1]),
            "retweetCount": 0,
            "tweetLang": "en",
            "country": None,
        }
    record = {"Id": post_id, **fields}
    if rng.random() < 0.2:
        invalid_values = [
            "7",
            1.0,
            True,
            [],
            {"a": 1},
            2**31,
            2**63,
            253_402_300_800_000,
            None,
        ]
        record[rng.choice([*record, "extra"])] = rng.choice(invalid_values)
    return record


def topic_messages(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(-100, 5000), 1200):
        props = rng.choice(
            [None, {}, {"a": None}, {"a": "", "A": "1"}, {"replay_of": "x", "b": "2"}]
        )
        if rng.random() < 0.3:
            props = {
                "producer": rng.choice(["p", "P", None]),
                "attempt": rng.choice(["1", "2", "10", "2.5", " 3"]),
            }
        if rng.random() < 0.3:
            payload = rng.choice(RAW_TEXTS) if rng.random() < 0.4 else _random_text(rng)
            topic = rng.choice(TEXT_TOPICS)
            key = rng.choice([None, None, None, "k", ""])
        else:
            topic = rng.choice(
                [schemas.CONTENT_TOPIC, schemas.INFO_TOPIC, schemas.INFO_TOPIC]
            )
            post_id = HOT_ID if rng.random() < 0.35 else rng.randint(1, 90)
            payload = (
                rng.choice(MALFORMED_PAYLOADS)
                if rng.random() < 0.1
                else _record(rng, topic, post_id)
            )
            key = rng.choice([post_id] * 12 + [None, f"0{post_id}"])
        rows.append(
            make_message(message_id, topic, payload, key, _random_timestamp(rng), props)
        )
    return rows


def feed_lines(rng: random.Random) -> list[dict]:
    edge_case_lines = [
        "",
        " \t",
        "\r",
        "junk",
        "[1]",
        "{}",
        '{"limit":{"track":3}}',
        '{"limit":null}',
    ]
    edge_case_lines += [
        '{"delete":{"status":{"id":"3"}}}',
        '{"delete":{"status":{"id":4.0}}}',
        '{"Delete":{"status":{"id":5}}}',
        '{"delete":{"status":{"id":6}}} x',
        '{"\\u0064elete":{"status":{"id":7}}}',
        json.dumps({"id": 8, "text": 'stream {"delete":{"status":{"id":8}}}'}),
        json.dumps({"id": 9, "delete": {"status": {"id": 9}}}),
        json.dumps({"delete": {"status": {"id": HOT_ID}}}),
    ]
    lines = edge_case_lines * 2
    for _ in range(300):
        status = {
            "id": rng.choice([HOT_ID, rng.randint(1, 90)]),
            "text": _random_text(rng),
            "created_at": rng.choice(
                [None, "2024-03-04T00:00:07.179575Z", "2024-03-04T05:30:00-03:30"]
            ),
            "favorite_count": rng.choice(COUNTS),
            "lang": rng.choice(LANGS),
            "user": rng.choice([None, {}, {"screen_name": rng.choice(SCREEN_NAMES)}]),
            "place": rng.choice(PLACES),
        }
        if rng.random() < 0.25:
            invalid_values = [
                "2024-03-04",
                "2024-03-04T00:00:00",
                "2024-02-30T00:00:00Z",
                1.5,
                2**31,
                [],
                {"country": 1},
                None,
            ]
            status[rng.choice(list(status))] = rng.choice(invalid_values)
        line = json.dumps(status, ensure_ascii=rng.random() < 0.5)
        lines.append(line[: rng.randrange(len(line))] if rng.random() < 0.05 else line)
    return [
        {
            "line_id": line_id,
            "file_name": f"feed-{line_id % 3}.jsonl",
            "landed_at": _random_timestamp(rng),
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]


def post_archive(rng: random.Random) -> list[dict]:
    return [
        {
            "id": post_id,
            "text": _random_text(rng),
            "screen_name": rng.choice(SCREEN_NAMES),
            "tweet_date": rng.choice([None, _random_timestamp(rng)]),
            "fav_count": rng.choice(COUNTS),
            "retweet_count": rng.choice(COUNTS),
            "tweet_lang": rng.choice(LANGS),
            "country": rng.choice([None, "", "Nordia"]),
            "updated_at": _random_timestamp(rng),
        }
        for post_id in [HOT_ID - 1, HOT_ID, *range(1, 12), *range(50, 120)]
    ]


def generate_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    routes = [
        {"route_id": route_id, "topic": rng.choice(TEXT_TOPICS), "keyword": keyword}
        for route_id, keyword in enumerate(KEYWORDS)
    ]
    subscriptions = [
        {"topic": "tweets", "sub_mode": None, "read_until": time_at(days=2)},
        {"topic": "lab/alerts", "sub_mode": "FailOver", "read_until": None},
        {"topic": "tweets_info", "sub_mode": " shared", "read_until": time_at(days=9)},
        {"topic": "unused", "sub_mode": "shared", "read_until": None},
    ]
    naive_timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        datetime(2024, 3, 31, 2, 30, 0, 1),
    ]
    doubles = [
        None,
        0.1 + 0.2,
        1e-300,
        1.7976931348623157e308,
        123456789.12345679,
        float("inf"),
        5.0,
    ]
    strings = [None, "", " padded ", '{"k": 1}', "line\nbreak"]
    num_rows = len(naive_timestamps) * len(doubles)

    def cycle_values(values: list) -> list:
        return [values[i % len(values)] for i in range(num_rows)]

    return {
        "statuses": arrow_table(statuses(rng), schemas.STATUS),
        "topic_messages": arrow_table(topic_messages(rng), schemas.MESSAGE),
        "feed_lines": arrow_table(feed_lines(rng), schemas.FEED_LINE),
        "post_archive": arrow_table(post_archive(rng), schemas.ARCHIVED_POST),
        "keyword_routes": arrow_table(routes, schemas.ROUTE),
        "subscriptions": arrow_table(subscriptions, schemas.SUBSCRIPTION),
        "documents": pa.table(
            {
                "text": [_random_text(rng) for _ in range(60)]
                + ["\ufeffmarked", None, ""]
            }
        ),
        "orders": pa.table(
            {
                "o_orderkey": range(num_rows),
                "o_custkey": cycle_values([None, -(2**63), 2**63 - 1]),
                "o_orderstatus": cycle_values(strings),
                "o_totalprice": cycle_values(doubles),
                "o_orderdate": cycle_values(naive_timestamps),
                "o_orderpriority": cycle_values(strings[::-1]),
            }
        ),
        "events": pa.table(
            {
                "event_id": cycle_values([1, 1, 2]),
                "ts": cycle_values(naive_timestamps),
                "user_id": cycle_values([None, -3, 7, 7]),
                "event_type": cycle_values(strings[::-1]),
                "value": cycle_values(doubles),
                "props": cycle_values(strings),
            }
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, pa.Table], files: int = 3) -> str:
    """Write each table as a directory of Parquet files and return the data directory."""
    for name, table in tables.items():
        for part in parts(table, files):
            append_parquet_file(data_dir / f"{name}.parquet", part)
    return str(data_dir)


def parts(table: pa.Table, num_parts: int) -> list[pa.Table]:
    rows_per_part = -(-table.num_rows // num_parts)
    return [table.slice(i * rows_per_part, rows_per_part) for i in range(num_parts)]
