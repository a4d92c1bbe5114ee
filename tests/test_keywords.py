"""Tests for multi-keyword matching against a reference that checks each keyword individually."""

import random

import pytest
from pyspark.sql import functions as F

from postflow.errors import PostflowError
from postflow.operators import keywords
from postflow.operators.keywords import KeywordMatcher, Watchlist
from postflow.schemas import STATUS, TOPIC_ORDER
from postflow.session import settings
from postflow.sources.parquet import BatchLimit, stream_parquet
from postflow.sources.topics import TopicStore
from postflow.streaming import publishers
from tests.support import (
    assert_rows_equal,
    time_at,
    drain,
    delete_last_commit,
    append_parquet_file,
    get_query_plan,
    sum_shuffle_metric,
    status,
)
from tests.test_text import any_token_contains

CHARACTERS = "aaaabbbA  \n\x00.*\\]-^&|(é\u0301\uffff😀😁"


def random_texts(seed, count, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(CHARACTERS, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


TEXTS = [None, "", "   ", "ab" * 15_000, "aab", "aab", *random_texts(0, 200, 30)]


@pytest.mark.parametrize("count", [0, 1, 46, 5000])
def test_routing_matches_per_keyword_reference(spark, count):
    route_keywords = [
        *random_texts(count, count, 6),
        *(["ab" * 2000, *("a" * n for n in range(60))] if count > 1 else []),
    ]
    routes = [(f"topic {i % 700}", keyword) for i, keyword in enumerate(route_keywords)]
    matcher = KeywordMatcher(
        spark.createDataFrame(routes, "topic string, keyword string"), "topic"
    )
    tagged_df = matcher.tag(
        spark.createDataFrame([(text,) for text in TEXTS], "text string")
    )
    expected = [
        (
            text,
            sorted(
                {
                    topic
                    for topic, keyword in routes
                    if any_token_contains(text, keyword)
                }
            ),
        )
        for text in TEXTS
    ]
    assert_rows_equal(tagged_df, expected)


def test_plan_has_single_regex_and_constant_lookup_for_any_route_count(spark, capsys):
    texts_df = spark.createDataFrame([("a",)], "text string")
    for count in (46, 5000):
        routes_df = spark.range(count).select(F.hex("id").alias("keyword"))
        plan = get_query_plan(KeywordMatcher(routes_df).tag(texts_df), capsys)
        assert (
            plan.count("regexp_extract_all") == 1
            and "from_json" not in plan
            and "Exchange" not in plan
        )


def test_exceeding_route_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(keywords, "MOST_ROUTES", 10)
    with pytest.raises(PostflowError, match="watchlist"):
        KeywordMatcher(spark.range(11).select(F.hex("id").alias("keyword")))


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_watchlist_matches_per_keyword_reference(spark, broadcast_bytes):
    names = [None, "ab" * 2000, *random_texts(1, 3000, 6)]
    watchlist = Watchlist(
        spark.createDataFrame([(name,) for name in names], "name string")
    )
    texts_df = spark.createDataFrame(
        [(text, "extra") for text in TEXTS], "text string, keyword string"
    )
    valid_names = {name for name in names if name and " " not in name}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_rows_equal(
            watchlist.hits(texts_df),
            [
                (text, name)
                for text in TEXTS
                for name in valid_names
                if name in (text or "")
            ],
        )


@pytest.mark.parametrize(
    "names",
    [
        [],
        [None, "", "a b"],
        ["ab", "ab", "bA"],
        ["a]", "^", "-b", "\\", "&&"],
        ["a\n", "\x00"],
        ["aé", "😀"],
    ],
    ids=["none", "unusable", "repeated", "pattern syntax", "controls", "beyond ASCII"],
)
def test_characters_outside_keyword_alphabet_do_not_drop_matches(spark, names):
    watchlist = Watchlist(
        spark.createDataFrame([(name,) for name in names], "name string")
    )
    texts_df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    valid_names = {name for name in names if name and " " not in name}
    assert_rows_equal(
        watchlist.hits(texts_df),
        [
            (text, name)
            for text in TEXTS
            for name in valid_names
            if name in (text or "")
        ],
    )


def test_unmatchable_text_adds_no_shuffle_records(spark):
    watchlist = Watchlist(
        spark.createDataFrame([("anna",), ("hannah",)], "name string")
    )
    # The posts and the URL are synthetic.
    baseline_df, padded_df = (
        watchlist.hits(spark.createDataFrame([(text,)], "text string"))
        for text in ("anna", "森の空を@anna, https://a.example/2024/03/04")
    )
    assert_rows_equal(padded_df.select("keyword"), [("anna",)])
    assert sum_shuffle_metric(padded_df) == sum_shuffle_metric(baseline_df)


def test_hash_collisions_do_not_affect_matches(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    watchlist = Watchlist(spark.createDataFrame([("ann",), ("bob",)], "name string"))
    texts_df = spark.createDataFrame(
        [("ann",), ("ann",), ("bob",), ("nob",), ("",), (None,)], "text string"
    )
    assert_rows_equal(
        watchlist.hits(texts_df), [("ann", "ann"), ("ann", "ann"), ("bob", "bob")]
    )


def test_shuffle_size_stays_under_64_bytes_per_token(spark):
    watchlist = Watchlist(
        spark.createDataFrame([(str(digit) * 3,) for digit in range(10)], "name string")
    )
    hundred_tokens = " ".join(map(str, range(400, 500)))
    texts_df = spark.range(0, 1000, 1, 1).select(
        F.concat(F.lit(hundred_tokens + " "), F.hex("id")).alias("text")
    )
    # A shuffled row with a short token and a 32-byte digest would take 64 bytes.
    assert sum_shuffle_metric(watchlist.hits(texts_df), "dataSize") < 100_000 * 64


def test_publish_watchlist_preserves_per_key_order_after_crash(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "topics")
    run_options = drain(tmp_path)
    watchlist = Watchlist(spark.createDataFrame([("ann",), ("anna",)], "name string"))
    for batch in (
        [(2, "@anna ann"), (1, "joanne")],
        [(4, "anna"), (3, "Ann"), (4, "anna")],
    ):
        rows = [
            status(post_id, text, received_at=time_at(seconds=post_id // 3))
            for post_id, text in batch
        ]
        statuses_df = stream_parquet(
            spark,
            append_parquet_file(tmp_path / "statuses", rows, STATUS),
            STATUS,
            BatchLimit(files=1),
        )
        query = publishers.publish_watchlist(
            statuses_df, store, "t", watchlist, run_options
        )
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(rows), "the feed is read once"
        delete_last_commit(run_options)
    timelines = (
        store.read()
        .orderBy("msg_key", *TOPIC_ORDER)
        .select("msg_key", "props.post_id")
        .collect()
    )
    assert timelines == [
        *[("ann", post_id) for post_id in "1244"],
        *[("anna", post_id) for post_id in "244"],
    ]
