"""Keyword matching and other text column expressions."""

import itertools

from pyspark.sql import functions as F

from postflow.functions import text
from tests.support import assert_rows_equal


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(s)
        for n in range(max_length + 1)
        for s in itertools.product(alphabet, repeat=n)
    ]


def any_token_contains(value: str | None, keyword: str) -> bool:
    """Reference keyword matcher: split on spaces, drop trailing empty tokens, and search each token."""
    if value is None:
        return False
    tokens = value.split(" ")
    while value and tokens and not tokens[-1]:
        tokens.pop()
    return any(keyword in token for token in tokens)


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def test_substring_matching_is_equivalent_to_token_matching(spark):
    texts = [None, *enumerate_strings("aA \n", 4)]
    keywords = enumerate_strings("aA \n", 2)
    actual_df = spark.createDataFrame(
        [(value,) for value in texts], "text string"
    ).select(
        "text",
        *[
            text.matches_keyword(F.col("text"), keyword).eqNullSafe(True)
            for keyword in keywords
        ],
    )
    expected = [
        (value, *[any_token_contains(value, keyword) for keyword in keywords])
        for value in texts
    ]
    assert_rows_equal(actual_df.toDF(*map(str, range(len(keywords) + 1))), expected)


def test_keywords_are_matched_literally(spark):
    for keyword in ("s.ream", "st_eam", "str%", "str*"):
        assert apply(
            spark, lambda c: text.matches_keyword(c, keyword), ["stream", keyword]
        ) == [False, True]


def test_one_line_replaces_line_feeds_only(spark):
    assert apply(spark, text.one_line, [" a\nb\r\n\tc  ", None]) == [
        " a b\r \tc  ",
        None,
    ]


def test_tokens_are_split_on_ascii_spaces_only(spark):
    values = ["a  b a ", "a\nb　c", "", None]
    assert apply(spark, text.tokens, values) == [["a", "b"], ["a\nb　c"], [], None]


def test_fold_name_lowercases_ascii_letters_only(spark):
    assert apply(spark, text.fold_name, ["ÉVA_Z ", "K"]) == ["Éva_z ", "K"]


def test_hashtags_and_mentions(spark):
    value = "#Live#live ##a_1 #٣! #ΟΔΟΣ #e\u0301x # x@Ann.b @@ann @é"
    assert apply(spark, text.hashtags, [value]) == [["live", "a_1", "٣", "οδος", "e"]]
    assert apply(spark, text.mentions, [value]) == [["ann"]]


def test_invalid_utf8_replacement_matches_python(spark):
    # Generate every sequence of up to four sample lead, continuation, ASCII and invalid bytes.
    sample_bytes = b"a\x80\x9f\xa0\xc2\xe0\xed\xf0\xf4\xff"
    payloads = [
        bytes(p) for n in range(5) for p in itertools.product(sample_bytes, repeat=n)
    ]
    expected = [payload.decode(errors="replace") for payload in payloads]
    assert apply(spark, text.payload_text, payloads, "binary") == expected
