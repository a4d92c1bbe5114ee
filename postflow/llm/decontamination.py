"""Detect exact and edited copies of benchmark items in training documents.

Matches are scored by word-level Smith-Waterman alignment, which tolerates substitutions, insertions and
deletions and ignores case and punctuation. Seeds select candidate passages with no false negatives.

Between consecutive matching words, an alignment gains 2 if they are adjacent in both sequences, 1 if at
most one word separates them, and otherwise 0 or less. These word pairs are an item's seeds, so the seed
gains in a passage give an upper bound on its score. Seed frequencies are counted over the whole corpus.
Rare seeds are the join keys between documents and items; the most frequent are assumed to always match.

The join runs map-side against a broadcast block of items of bounded size, so neither texts nor seed hits
are shuffled or materialized. The corpus is scanned once to count seeds, then once per block.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.llm.batches import (
    sizes_to_offsets,
    combine_partial_counts,
    limit_arrow_batch_size,
    list_array,
    map_slices,
    iter_slices,
    tally,
)
from postflow.llm.joins import row_key, anti_join_keys
from postflow.llm.seed_index import FILTER_BITS, SeedFilter, SeedIndex
from postflow.llm.words import ALPHANUMERIC_MAP, GOLDEN_GAMMA, TokenizedTexts, mix64
from postflow.plans.materialize import materialize

logger = logging.getLogger(__name__)

MIN_ITEM_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Distances between two matching words that increase the alignment score.
STEPS = (1, 2)
# An alignment spans fewer than this many document words per item word.
MAX_SPAN_FACTOR = 1 + MATCH // -GAP

# Total item words per block. Each word takes about 70 bytes of task memory.
BLOCK_WORDS = 1 << 20
# Items are hashed into this many buckets, and whole buckets are assigned to blocks.
ITEM_BUCKETS = 1 << 16
# Band size in document words. Seed hits in the same band share one alignment.
BAND_WIDTH = 32

# Non-ASCII dashes, quotes, bullets, spaces and similar characters.
_UNICODE_PUNCTUATION = "[\u00a0-©«»¿\u2000-\u206f\u3000-〃\ufeff]"

MATCH_SCHEMA = "doc_id long, item_id long, score long, similarity double, start_word long, end_word long, row_key long"


class Alignment(NamedTuple):
    score: int
    start: int
    end: int


def _find_alignment_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local score and both exclusive end offsets, preferring the earliest end in ``passage``."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        # Vectorize horizontal gaps: subtract the linear penalty, take the running maximum, then add it back.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if (row[passage_end], -passage_end) > (best[0], -best[2]):
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def align(
    item: np.ndarray, passage: np.ndarray, min_score: float = 0
) -> Alignment | None:
    """Return the best local alignment in ``passage``, or None below ``min_score``. Stores only one DP row."""
    score, item_end, end = _find_alignment_end(item, passage)
    if score < min_score:
        return None
    return Alignment(
        score,
        end - _find_alignment_end(item[:item_end][::-1], passage[:end][::-1])[2],
        end,
    )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        texts.cast(pa.string()), _UNICODE_PUNCTUATION, " "
    )
    return TokenizedTexts(pc.utf8_lower(normalized), ALPHANUMERIC_MAP)


def _extract_bigrams(
    words: TokenizedTexts, predicate: Callable[[np.ndarray], np.ndarray | bool]
) -> tuple[np.ndarray, ...]:
    """Return the hashes, start positions and maximum gains of each text's word pairs that pass ``predicate``."""
    hashes = words.hashes()
    pair_hashes = mix64(
        np.stack(
            [hashes * GOLDEN_GAMMA + np.roll(hashes, -step) for step in STEPS], axis=1
        )
    ).view(np.int64)
    remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
    starts, skips = np.nonzero(
        (remaining_words[:, None] > STEPS) & predicate(pair_hashes)
    )
    return pair_hashes[starts, skips], starts, MATCH + GAP * skips


def _extract_item_features(texts: pa.Array) -> list:
    words = _tokenize_words(texts)
    seeds, starts, gains = _extract_bigrams(words, lambda pair_hashes: True)
    seed_cols = [
        list_array(column, np.searchsorted(starts, words.bounds))
        for column in (seeds, gains)
    ]
    return [list_array(words.hashes().view(np.int64), words.bounds), *seed_cols]


def _count_seed_occurrences(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Count occurrences (``uses``) of each ``seed`` in the documents, including a few filter false positives."""
    bucket = F.pmod("seed", F.lit(FILTER_BITS))
    bit_mask = F.expr("shiftleft(1L, int(seed & 63))")
    bitmap = seeds.groupBy(F.shiftright(bucket, 6)).agg(F.bit_or(bit_mask)).toArrow()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        SeedFilter(*(column.to_numpy() for column in bitmap.columns))
    )

    def count_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = (
            _extract_bigrams(_tokenize_words(batch["text"]), broadcast_filter.value)[0]
            for batch in iter_slices(batches)
        )
        for seed_hashes, counts in combine_partial_counts(map(tally, hits)):
            yield pa.record_batch({"seed": seed_hashes, "uses": counts})

    partial_counts = docs.select("text").mapInArrow(count_seeds, "seed long, uses long")
    return partial_counts.groupBy("seed").agg(F.sum("uses").alias("uses"))


def _select_rare_seeds(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return items with their rare ``seeds``, the seed ``gains`` and the total gain ``needed`` for a match.

    An item's most frequent seeds are dropped while their combined maximum gain is at most half of what a
    match requires, and that gain is subtracted from the threshold. Items whose remaining seeds never
    occur in the corpus cannot match and are omitted.
    """
    seeds = items.select(
        "item",
        "least",
        F.size("words").alias("size"),
        F.inline(F.arrays_zip("seed", "gain")),
    )
    seed_counts = _count_seed_occurrences(docs, seeds)
    seeds = seeds.groupBy("item", "least", "size", "seed").agg(
        F.max("gain").alias("item_gain"), F.sum("gain").alias("worth")
    )
    item_window = Window.partitionBy("item")
    required_gain = F.col("least") - MATCH
    cumulative_gain = F.sum("worth").over(item_window.orderBy(F.desc("uses"), "seed"))
    seed_stats = seeds.join(seed_counts, "seed").withColumn(
        "is_rare", cumulative_gain > required_gain / 2
    )
    assumed_gain = F.sum(F.when(F.col("is_rare"), 0).otherwise(F.col("worth"))).over(
        item_window
    )
    seed_stats = seed_stats.withColumn(
        "needed", (required_gain - assumed_gain).cast("int")
    )
    rare_seeds = (
        seed_stats.where("is_rare")
        .groupBy("item", "needed")
        .agg(F.collect_list(F.struct("seed", "item_gain")).alias("rare"))
    )
    seed_cols = F.col("rare.seed").alias("seeds"), F.col("rare.item_gain").alias(
        "gains"
    )
    return items.join(rare_seeds, "item").select(
        "item", "item_id", "words", "least", "needed", *seed_cols
    )


def _iter_item_blocks(items: DataFrame, block_words: int) -> Iterator[DataFrame]:
    """Yield items in blocks of at most ``block_words`` words. An oversized bucket gets its own block."""
    bucket = F.pmod("item", F.lit(ITEM_BUCKETS))
    start_bucket, total_words = 0, 0
    for bucket_id, bucket_words in sorted(
        items.groupBy(bucket).agg(F.sum(F.size("words"))).collect()
    ):
        if total_words and total_words + bucket_words > block_words:
            yield items.where(bucket.between(start_bucket, bucket_id - 1))
            start_bucket, total_words = bucket_id, 0
        total_words += bucket_words
    if total_words:
        yield items.where(bucket >= start_bucket)


def _find_candidate_passages(
    bands: list[int], item_length: int, text_length: int
) -> list[list[int]]:
    """Return the word ranges an alignment through ``bands`` can cover, merging any that overlap or touch."""
    padding = item_length * MAX_SPAN_FACTOR
    merged = []
    for band in sorted(bands):
        start = max(band * BAND_WIDTH - padding, 0)
        end = min((band + 1) * BAND_WIDTH + padding, text_length)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _find_best_alignment(
    item: np.ndarray, text: np.ndarray, bands: list[int], min_score: float
) -> Alignment | None:
    best = None
    for start, end in _find_candidate_passages(bands, len(item), len(text)):
        if alignment := align(
            item, text[start:end], best.score + 1 if best else min_score
        ):
            best = Alignment(
                alignment.score, start + alignment.start, start + alignment.end
            )
    return best


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


class _ItemBlock:
    """A block of items from ``_select_rare_seeds``, indexed for map-side matching."""

    def __init__(self, items: pa.Table):
        self.item_ids = items["item_id"].to_pylist()
        self.least = items["least"].to_numpy()
        self.words, self.bounds = _flatten_lists(items["words"])
        (seeds, seed_offsets), (gains, _) = _flatten_lists(
            items["seeds"]
        ), _flatten_lists(items["gains"])
        self.index = SeedIndex(
            seeds,
            gains,
            seed_offsets,
            items["needed"].to_numpy(),
            np.diff(self.bounds) * MAX_SPAN_FACTOR,
        )

    def matches(self, docs: pa.RecordBatch) -> Iterator[tuple]:
        """Yield ``MATCH_SCHEMA`` rows for a batch of documents."""
        words = _tokenize_words(docs["text"])
        candidates = list(self._suspects(words))
        hashes = words.hashes().view(np.int64) if candidates else None
        for item_index, doc_index, bands in candidates:
            item = self.words[self.bounds[item_index] : self.bounds[item_index + 1]]
            text = hashes[words.bounds[doc_index] : words.bounds[doc_index + 1]]
            if best := _find_best_alignment(item, text, bands, self.least[item_index]):
                match_fields = (
                    best.score,
                    best.score / (MATCH * len(item)),
                    best.start,
                    best.end,
                )
                yield docs["doc_id"][doc_index].as_py(), self.item_ids[
                    item_index
                ], *match_fields, docs["key"][doc_index].as_py()

    def _suspects(self, words: TokenizedTexts) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (item index, document index, bands) where seed hits reach the required gain within one alignment."""
        for item_indices, positions in self.index.candidates(
            *_extract_bigrams(words, self.index.filter)
        ):
            doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
            bands = (positions - words.bounds[doc_indices]) // BAND_WIDTH
            group_starts = np.flatnonzero(
                np.diff(item_indices, prepend=-1) | np.diff(doc_indices, prepend=-1)
            )
            for start, group_bands in zip(
                group_starts, np.split(bands, group_starts[1:])
            ):
                yield item_indices[start], doc_indices[start], sorted(
                    set(group_bands.tolist())
                )


def _search_block(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find matches for one block, materializing them so tasks never hold two blocks in memory."""
    broadcast_block = docs.sparkSession.sparkContext.broadcast(
        _ItemBlock(items.toArrow())
    )
    schema = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            records = [
                dict(zip(schema.names, match))
                for match in broadcast_block.value.matches(batch)
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    try:
        return materialize(
            docs.mapInArrow(search_partition, MATCH_SCHEMA), "benchmark-matches"
        )
    finally:
        broadcast_block.unpersist()


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    keyed_items = items.withColumn("item", F.xxhash64("item_id", "text"))
    feature_schema = "words array<long>, seed array<long>, gain array<int>"
    return map_slices(
        keyed_items, ["item", "item_id"], feature_schema, _extract_item_features
    )


def find_unchecked_items(
    benchmark: DataFrame, min_item_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items that ``find_contamination`` skips as too short."""
    word_counts = _prepare_items(benchmark).select(
        "item_id", F.size("words").alias("n_words")
    )
    return word_counts.where(F.col("n_words") < min_item_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    long_match_score: int = 26,
    min_score: int = 14,
    min_item_words: int = MIN_ITEM_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the best alignment for each matching pair of document row and benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A matching word scores 2, and a mismatch or gap
    scores -1. ``similarity`` is ``score`` divided by the score of an exact copy. An item matches if it
    reaches ``min_similarity`` or ``long_match_score`` (by default, 13 consecutive words of a longer
    item). Unrelated texts share a few words by chance, so below ``min_score`` (by default, 7 consecutive
    words) only exact copies count. ``start_word`` and ``end_word`` delimit the match, and ``row_key``
    distinguishes rows with the same ID.

    The result is equivalent to aligning every document with every item, regardless of how a copy was
    edited or how often it occurs. Null and empty texts never match. Items are deduplicated, but
    duplicate documents produce duplicate rows. Items with fewer than ``min_item_words`` words (which must
    be at least 2) are skipped as too short to distinguish from ordinary text. Their count is logged, and
    ``find_unchecked_items`` lists them. ``block_words`` limits task memory and does not affect the result.
    """
    if min_item_words < 2:
        raise ValueError("an item needs two words to have a seed")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", row_key().alias("key")
    )
    max_score = MATCH * F.size("words")
    fuzzy_threshold = F.ceil(
        F.least(F.lit(long_match_score), min_similarity * max_score)
    )
    score_threshold = F.least(
        max_score, F.greatest(fuzzy_threshold, F.lit(max(min_score, MATCH + 1)))
    )
    items = materialize(
        _prepare_items(benchmark).withColumn("least", score_threshold),
        "benchmark-items",
    )
    if num_too_short := items.where(F.size("words") < min_item_words).count():
        logger.warning(
            "%d benchmark items have under %d words and are not looked for",
            num_too_short,
            min_item_words,
        )
    items = items.where(F.size("words") >= min_item_words)

    limit_arrow_batch_size(docs.sparkSession)
    seeded_items = materialize(_select_rare_seeds(keyed_docs, items), "benchmark-seeds")
    block_matches = [
        _search_block(keyed_docs, block)
        for block in _iter_item_blocks(seeded_items, block_words)
    ]
    return (
        reduce(DataFrame.union, block_matches)
        if block_matches
        else docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` that appear in ``matches``, the output of ``find_contamination``."""
    return anti_join_keys(
        docs, row_key(), materialize(matches.select("row_key"), "contaminated")
    )
