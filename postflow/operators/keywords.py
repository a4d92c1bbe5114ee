"""Multi-keyword matching: a single-pass regex for configured routes, and a join for tables of any size."""

from __future__ import annotations

import json
import math
import string
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.errors import PostflowError
from postflow.functions.text import fingerprint, has_token, tokens
from postflow.plans.barrier import with_pushdown_barrier
from postflow.plans.materialize import materialize, collect_aggregates
from postflow.schemas import require_columns

# Capped because routes are embedded in the query plan, which is sent to every task.
MOST_ROUTES = 100_000

# Maximum children of a trie node to try sequentially. Larger nodes are first split by character range.
_MAX_LINEAR_ALTERNATIVES = 9
_NUM_RANGES = 4

_DIGEST_BYTES = 32


class KeywordMatcher:
    """Match texts against route keywords, with the same semantics as ``matches_keyword``.

    ``label`` is the column of ``routes`` to report: the keyword itself, or its topic. The keywords are
    compiled into a trie-based regex that scans a text once and captures the longest keyword at each
    position. A hash lookup then returns the labels of that keyword and of any keywords that are its
    prefixes, so the cost per text is nearly independent of the route count. Matching is a single JVM
    projection that supports streaming and needs no shuffle. Above ``MOST_ROUTES``, use a ``Watchlist``.
    """

    def __init__(self, routes: DataFrame, label: str = "keyword"):
        valid_routes = require_columns(routes, "keyword", label).filter(
            ~F.col("keyword").contains(" ")
        )
        route_rows = valid_routes.select(label, "keyword").take(MOST_ROUTES + 1)
        if len(route_rows) > MOST_ROUTES:
            raise PostflowError(
                f"more than {MOST_ROUTES} keywords are no configuration; use a watchlist"
            )
        self._labels: dict[str, set[str]] = defaultdict(set)
        for route_label, keyword in route_rows:
            self._labels[keyword].add(route_label)
        self._labels_of_any_token = sorted(self._labels.pop("", []))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``labels``: the sorted, distinct labels of the routes matching ``text``, or an empty array."""
        text = require_columns(df, "text")["text"]
        empty_array = F.array().cast("array<string>")
        labels = F.when(has_token(text), F.lit(self._labels_of_any_token)).otherwise(
            empty_array
        )
        if self._labels:
            longest_matches = F.regexp_extract_all(
                text, F.lit(f"(?=({_build_trie_pattern(sorted(self._labels))}))"), 1
            )
            matched_labels = F.transform(
                longest_matches,
                lambda keyword: _bucketed_map_lookup(
                    _add_prefix_labels(self._labels), keyword
                ),
            )
            labels = F.concat(
                labels, F.coalesce(F.flatten(matched_labels), empty_array)
            )
        return with_pushdown_barrier(
            df, "labels", F.sort_array(F.array_distinct(labels))
        )


def _build_trie_pattern(keywords: Sequence[str]) -> str:
    """Build a longest-match regex that reads each character once. ``keywords`` must be sorted and distinct."""
    prefix = commonprefix(keywords)
    suffixes = [keyword[len(prefix) :] for keyword in keywords]
    children = [
        list(child) for _, child in groupby(filter(None, suffixes), itemgetter(0))
    ]
    if not children:
        return _escape_regex(prefix)
    return (
        _escape_regex(prefix)
        + f"(?:{_build_alternation(children)})"
        + ("" if suffixes[0] else "?")
    )


def _build_alternation(children: Sequence[list[str]]) -> str:
    """Build an alternation of keywords grouped by first character. Large nodes try a-z first, as it is most common."""
    if len(children) <= _MAX_LINEAR_ALTERNATIVES:
        return "|".join(map(_build_trie_pattern, children))
    lowercase_children = [
        child for child in children if child[0][0] in string.ascii_lowercase
    ]
    other_children = [
        child for child in children if child[0][0] not in string.ascii_lowercase
    ]
    if lowercase_children and other_children:
        return f"{_build_alternation(lowercase_children)}|(?=[^a-z])(?:{_build_alternation(other_children)})"
    batches = batched(
        children, max(_MAX_LINEAR_ALTERNATIVES, math.ceil(len(children) / _NUM_RANGES))
    )
    return "|".join(
        f"(?=[{_escape_regex(batch[0][0][0])}-{_escape_regex(batch[-1][0][0])}])(?:{_build_alternation(batch)})"
        for batch in batches
    )


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


def _add_prefix_labels(labels: Mapping[str, set[str]]) -> dict[str, list[str]]:
    """Map each keyword to its own labels plus those of every keyword that is a prefix of it."""
    merged_labels, prefix_stack = {"": []}, [""]
    for keyword in sorted(labels):
        while not keyword.startswith(prefix_stack[-1]):
            prefix_stack.pop()
        merged_labels[keyword] = sorted(
            labels[keyword].union(merged_labels[prefix_stack[-1]])
        )
        prefix_stack.append(keyword)
    return merged_labels


def _bucketed_map_lookup(table: Mapping[str, list[str]], key: Column) -> Column:
    """Look up ``key`` in ``table``, using as many hash buckets as keys because Spark scans maps linearly."""
    buckets: list[dict] = [{} for _ in table]
    for entry_key, values in table.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = values
    bucket_array = F.from_json(
        F.lit(json.dumps(buckets)), "array<map<string, array<string>>>"
    )
    return F.get(
        bucket_array, (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    )[key]


class Watchlist:
    """Match texts against a keyword table of any size.

    ``keywords`` must have one column. Null and empty keywords are dropped, as are keywords containing a
    space, which never match. Characters that appear in no keyword cannot be part of a match, so they serve
    as token separators. Each distinct token is exploded into its substrings of every keyword length, and
    these are joined to the keywords. The work per text does not grow with the table, and only the distinct
    keyword lengths and characters are collected to the driver.
    """

    def __init__(self, keywords: DataFrame):
        keyword = F.col("keyword")
        valid_keywords = keywords.toDF("keyword").filter(
            (keyword != "") & ~keyword.contains(" ")
        )
        # Use binary so that slicing a long token does not have to scan the preceding characters.
        binary_keywords = valid_keywords.select(keyword.cast("binary").alias("piece"))
        self._pieces = materialize(binary_keywords.distinct(), "watchlist")
        keyword_chars = self._pieces.withColumn(
            "char", F.explode(F.split(F.col("piece").cast("string"), ""))
        )
        stats = collect_aggregates(
            keyword_chars,
            lengths=F.collect_set(F.length("piece")),
            chars=F.collect_set("char"),
        )
        self._lengths = sorted(stats.lengths)
        self._separators = _separators("".join(sorted(stats.chars)))

    def hits(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``keyword`` in its ``text``. ``df`` must be a batch DataFrame and is scanned three times."""
        texts = require_columns(df, "text").withColumn("_text", F.xxhash64("text"))
        normalized_text = F.regexp_replace("text", self._separators, " ")
        text_tokens = texts.select(
            "_text",
            F.explode(tokens(normalized_text).cast("array<binary>")).alias("token"),
        )
        # Every substring carries its token's key through the join, so hash long tokens to keep it short.
        token = F.col("token")
        token_length = F.length("token")
        token_key = F.when(token_length < _DIGEST_BYTES, token).otherwise(
            fingerprint(token)
        )
        text_tokens = text_tokens.filter(
            token_length >= min(self._lengths, default=0)
        ).withColumn("name", token_key)
        max_offset = token_length - F.col("length")
        substrings = (
            text_tokens.select("name", "token")
            .distinct()
            .withColumn("length", F.explode(F.lit(self._lengths).cast("array<int>")))
            .withColumn(
                "skipped",
                F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset))),
            )
            .select(
                "name", F.substr("token", F.col("skipped") + 1, "length").alias("piece")
            )
        )
        token_matches = substrings.join(self._pieces, "piece").distinct()
        keyword = F.col("piece").cast("string").alias("keyword")
        text_matches = (
            text_tokens.join(token_matches, "name").select("_text", keyword).distinct()
        )
        # Text hash collisions can produce false positives, so verify every candidate match.
        candidates = texts.drop("keyword").join(text_matches, "_text").drop("_text")
        return candidates.filter(F.make_valid_utf8("text").contains(F.col("keyword")))


def _separators(alphabet: str) -> str:
    """Build a regex matching runs of characters that are neither spaces nor in ``alphabet``.

    Non-ASCII characters are treated as a single range, since a long list of them would be scanned linearly.
    """
    non_ascii_range = "" if alphabet.isascii() else r"\x{80}-\x{10ffff}"
    return (
        f"[^ {_escape_regex(''.join(filter(str.isascii, alphabet)))}{non_ascii_range}]+"
    )
