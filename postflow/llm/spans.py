"""Find, extract and replace text spans with built-in Spark functions.

A span is a struct with ``start``, ``end`` and ``kind``. Positions are zero-based code point offsets,
and the end is exclusive. No expression here rescans the text for each span, so long texts with many
spans stay cheap to process.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.binding import let

CHUNK_CHARS = 512


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix scan of an array of non-negative numbers using ``combine``.

    Appending in a fold copies the accumulator at every step, so the scan runs on blocks of about
    the square root of the array's length.
    """
    zero = F.lit(0).cast("long")

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = scan(
            F.transform(
                blocks,
                lambda block: F.aggregate(
                    block, zero, lambda acc, value: combine(acc, value)
                ),
            ),
            zero,
        )
        return F.flatten(
            F.zip_with(
                blocks,
                F.slice(block_prefixes, 1, F.size(blocks)),
                lambda block, initial: F.slice(scan(block, initial), 1, F.size(block)),
            )
        )

    def split_and_scan(numbers: Column) -> Column:
        block_size = (F.sqrt(F.size(numbers)) + 16).cast("int")
        return let(
            F.transform(
                F.sequence(F.lit(0), F.size(numbers), block_size),
                lambda i: F.slice(numbers, i + 1, block_size),
            ),
            scan_blocks,
        )

    return let(values, split_and_scan)


def find(
    text: Column,
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column] | None = None,
    only_if: Column | None = None,
) -> Column:
    """Return the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``, each with its ``value``.

    ``only_if`` is a cheap prefilter that must be true for the text to match.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        deltas_expr = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = let(
            deltas_expr,
            lambda deltas: F.zip_with(
                exclusive_scan(deltas), deltas, lambda acc, x: acc + x
            ),
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                match.alias("value"),
            ),
        )
        return F.when(
            F.size(matches) > 0,
            (
                spans
                if is_valid is None
                else F.filter(spans, lambda span: is_valid(span["value"]))
            ),
        )

    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)
    return F.coalesce(spans if only_if is None else F.when(only_if, spans), F.array())


def with_replacement(spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """Add a ``replacement`` field to each span and drop its matched ``value``."""
    return F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")],
            replacement(span).alias("replacement"),
        ),
    )


def append_uncovered_spans(base_spans: Column, added_spans: Column) -> Column:
    """Return ``base_spans`` followed by the ``added_spans`` that are not contained in any base span."""

    def tag_spans(spans: Column, is_added: bool) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(is_added).alias("added"),
                span.alias("span"),
            ),
        )

    def filter_uncovered(tagged: Column) -> Column:
        max_ends = exclusive_scan(
            F.transform(
                tagged,
                lambda entry: F.when(entry["added"], 0).otherwise(entry["span"]["end"]),
            ),
            F.greatest,
        )
        return F.array_compact(
            F.zip_with(
                tagged,
                max_ends,
                lambda entry, max_end: F.when(
                    entry["added"] & (entry["span"]["end"] > max_end), entry["span"]
                ),
            )
        )

    def extend(base: Column, added: Column) -> Column:
        tagged = F.sort_array(F.concat(tag_spans(base, False), tag_spans(added, True)))
        return F.when(
            F.size(added) > 0, F.concat(base, let(tagged, filter_uncovered))
        ).otherwise(base)

    return let(
        base_spans, lambda base: let(added_spans, lambda added: extend(base, added))
    )


def chunk_text(text: Column) -> Column:
    """Split the text into fixed-size chunks for ``substring_from_chunks``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)


def substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring from ``start`` to ``end``, at a cost independent of its position."""
    first_chunk = F.floor(start / CHUNK_CHARS).cast("int")
    length = F.greatest(end - start, F.lit(0)).cast("int")
    window_text = F.array_join(
        F.slice(chunks, first_chunk + 1, F.floor(length / CHUNK_CHARS).cast("int") + 2),
        "",
    )
    return F.substr(window_text, (start % CHUNK_CHARS + 1).cast("int"), length)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans are merged and use the first replacement."""

    def rebuild_text(chunks: Column, ordered: Column) -> Column:
        parts = F.zip_with(
            ordered,
            exclusive_scan(ordered["end"], F.greatest),
            lambda span, cursor: F.when(
                span["start"] >= cursor,
                F.concat(
                    substring_from_chunks(chunks, cursor, span["start"]),
                    span["replacement"],
                ),
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            substring_from_chunks(chunks, F.array_max(ordered["end"]), F.length(text)),
        )

    return F.when(
        F.size(spans) > 0,
        let(
            chunk_text(text),
            lambda chunks: let(
                F.sort_array(spans), lambda ordered: rebuild_text(chunks, ordered)
            ),
        ),
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
