"""Column expressions for post text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"


def matches_keyword(text: Column, keyword: str) -> Column:
    """Check whether any space-separated token of ``text`` contains ``keyword``.

    Matching is literal and case-sensitive, and returns null for null text. The text is not
    tokenized: a keyword without spaces cannot span tokens, so a substring match is equivalent
    and, unlike a token search, is pushed down to the Parquet scan. A keyword containing a
    space never matches.
    """
    if " " in keyword:
        return F.lit(False)
    return text.contains(keyword) if keyword else has_token(text)


def has_token(text: Column) -> Column:
    """Check whether the empty keyword matches. Empty text has one empty token; space-only text has none."""
    return (text == "") | (F.trim(text) != "")


def one_line(text: Column) -> Column:
    """Replace each line feed in ``text`` with a space, preserving carriage returns."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def tokens(text: Column) -> Column:
    """Split ``text`` on spaces (U+0020) and return the distinct non-empty tokens."""
    return F.array_remove(F.array_distinct(F.split(text, " ")), "")


def fold_name(name: Column) -> Column:
    """Normalize a screen name for account comparison by lowercasing ASCII letters."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def hashtags(text: Column) -> Column:
    """Extract distinct lowercased hashtags from ``text``, without the leading ``#``."""
    matches = F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(matches, lambda tag: F.lower(tag)))


def mentions(text: Column) -> Column:
    """Extract distinct lowercased account mentions from ``text``, without the leading ``@``."""
    matches = F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1)
    return F.array_distinct(F.transform(matches, lambda name: F.lower(name)))


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle instead of ``text`` when only equality matters."""
    return F.unhex(F.sha2(text, 256))


def text_payload(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes."""
    return text.cast("binary")


def payload_text(payload: Column) -> Column:
    """Decode a payload as UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def payload_size(payload: Column) -> Column:
    """Return the payload size in bytes, or null for a null payload."""
    return F.octet_length(payload).cast("long")
