"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its typical byte n-grams. All filters use the same hash
functions and are stored bit-sliced, with one bit per language in every slot, so a single lookup
returns a bitmask of all languages that contain an n-gram. A text's hits are counted per language
and corrected for each filter's false positive rate, and the top-scoring language is predicted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import (
    sizes_to_offsets,
    combine_partial_counts,
    limit_arrow_batch_size,
    map_slices,
    iter_slices,
    sums,
    tally,
)
from postflow.llm.words import (
    LETTERS_MAP,
    LOW_BYTE_MASKS,
    SPACE,
    sliding_uint64_view,
    translate_bytes,
    mix64,
)
from postflow.plans.materialize import materialize

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SLOTS_PER_GRAM = 12

# An n-gram's bytes are packed into an integer. No byte is zero, so different orders cannot collide.
NGRAM_ORDERS = (3, 5)
LANGUAGE_SHIFT = np.uint64(8 * max(NGRAM_ORDERS))

# Lookup table: row m holds the eight bits of mask m.
MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-grams of lowercased letters and word separators, and the count per text."""
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    data, offsets = translate_bytes(padded, LETTERS_MAP)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    lengths = sums(keep_mask, offsets)
    windows = sliding_uint64_view(data[keep_mask])
    offsets = sizes_to_offsets(lengths)
    for order in NGRAM_ORDERS:
        is_complete = np.ones(len(windows), bool)
        for from_end in range(1, order):
            is_complete[(offsets[1:] - from_end)[lengths >= from_end]] = False
        yield windows[is_complete] & LOW_BYTE_MASKS[order], np.maximum(
            lengths - order + 1, 0
        )


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two Bloom filter slots of each n-gram. ``num_slots`` must be a power of two."""
    hashes = mix64(ngrams).view(np.int64)
    return hashes & (num_slots - 1), (hashes >> 32) & (num_slots - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``k`` is stored in bit ``k % 8`` of row ``planes[k // 8]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        ngram_totals = np.zeros(len(texts))
        for ngrams, counts in _extract_ngrams(texts):
            slot1, slot2 = _hash_to_slots(ngrams, self.planes.shape[1])
            row_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            for plane_idx, plane in enumerate(self.planes):
                mask_counts = np.bincount(
                    row_offsets + (plane[slot1] & plane[slot2]),
                    minlength=256 * len(texts),
                )
                hits[:, 8 * plane_idx : 8 * plane_idx + 8] += (
                    mask_counts.reshape(-1, 256) @ MASK_BITS
                )
            ngram_totals += counts
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_totals, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return labels.take(best_idx), scores.max(axis=1).clip(0, 1) * has_letter


def _select_typical_ngrams(rates_df: DataFrame, max_ratio: float) -> DataFrame:
    per_ngram_df = rates_df.groupBy("gram").agg(
        F.collect_list(F.struct("language", "rate")).alias("rates"),
        F.max("rate").alias("top"),
    )
    typical_rates = F.filter(
        "rates", lambda entry: entry["rate"] * max_ratio >= F.col("top")
    )
    return per_ngram_df.select(
        "gram", F.explode(typical_rates["language"]).alias("language")
    )


def _build_bit_planes(
    ngrams_df: DataFrame, num_planes: int, num_slots: int
) -> np.ndarray:
    """Set each n-gram's filter bits. Collecting 64-bit words bounds the driver's input by the filter size."""

    def compute_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = batch.column("language").to_numpy().astype(np.int64)
            for slot in _hash_to_slots(
                batch.column("gram").to_numpy().view(np.uint64), num_slots
            ):
                bit_idx = (language_ids // 8 * num_slots + slot) * 8 + language_ids % 8
                yield pa.record_batch(
                    {"word": bit_idx // 64, "bits": np.int64(1) << bit_idx % 64}
                )

    words = (
        ngrams_df.mapInArrow(compute_bits, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_planes * num_slots // 8, "<i8")
    bitset[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitset.view(np.uint8).reshape(num_planes, num_slots)


def fit_filters(
    docs: DataFrame, min_rate: float = 1e-6, max_ratio: float = 3.0
) -> LanguageFilters:
    """Fit one Bloom filter per language on the rows with non-null ``text`` and ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``, unless
    it is over ``max_ratio`` times as frequent in another language. ``max_ratio`` excludes quoted
    and mislabelled text. ``min_rate`` limits each filter to ``1 / min_rate`` n-grams, regardless
    of corpus size. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    languages = tuple(
        sorted(
            row.lang
            for row in labelled_df.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_partial_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in iter_slices(batches):
                language_ids = (
                    pc.index_in(batch.column("lang"), pa.array(languages, pa.string()))
                    .to_numpy()
                    .astype(np.uint64)
                )
                for ngrams, counts in _extract_ngrams(batch.column("text")):
                    yield tally(
                        ngrams | np.repeat(language_ids << LANGUAGE_SHIFT, counts)
                    )

        for keys, counts in combine_partial_counts(iter_partial_counts()):
            language_ids, ngrams = (
                keys >> LANGUAGE_SHIFT,
                keys & LOW_BYTE_MASKS[max(NGRAM_ORDERS)],
            )
            yield pa.record_batch(
                {
                    "language": language_ids.astype(np.int32),
                    "gram": ngrams.view(np.int64),
                    "uses": counts,
                }
            )

    counts_df = labelled_df.mapInArrow(
        count_ngrams, "language int, gram long, uses long"
    )
    counts_df = materialize(
        counts_df.groupBy("language", "gram").agg(F.sum("uses").alias("uses")),
        "language-grams",
    )
    totals_df = counts_df.groupBy("language").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("grams")
    )
    totals = {row.language: row for row in totals_df.collect()}
    planes = np.zeros((len(languages) // 8 + 1, 1), np.uint8)
    if totals:
        capacity = min(max(row.grams for row in totals.values()), int(1 / min_rate))
        total_counts = [
            totals[lang_id].uses if lang_id in totals else 1
            for lang_id in range(len(languages))
        ]
        rate = F.col("uses") / F.lit(total_counts)[F.col("language")]
        rates_df = counts_df.select("language", "gram", rate.alias("rate")).filter(
            F.col("rate") >= min_rate
        )
        planes = _build_bit_planes(
            _select_typical_ngrams(rates_df, max_ratio),
            len(planes),
            1 << (SLOTS_PER_GRAM * capacity).bit_length(),
        )
    set_bit_counts = np.concatenate(
        [np.bincount(plane, minlength=256) @ MASK_BITS for plane in planes]
    )
    fill_ratios = set_bit_counts[: len(languages)] / planes.shape[1]
    return LanguageFilters(languages, planes, fill_ratios**2)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each document's language, returning the ``keep`` columns, ``lang_pred`` and ``score``.

    ``score`` is the fraction of n-grams typical of the predicted language. Texts that are null or have
    no letters get ``und`` with score 0, as do all texts if no language was learned. Ties resolve to the
    first language in sorted order. Texts are never truncated, duplicate rows are preserved, and empty
    input produces empty output.
    """
    filters_broadcast = docs.sparkSession.sparkContext.broadcast(vars(filters))
    return map_slices(
        docs,
        keep,
        "lang_pred string, score double",
        lambda texts: LanguageFilters(**filters_broadcast.value).predict(texts),
    )


def filter_identified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Keep the documents in a learned language and set ``lang`` to the prediction.

    Documents with no letters, or scoring below ``min_score`` for every language, are dropped.
    If no language was learned, every document containing a letter is kept with its original ``lang``.
    """
    if not filters.planes.any():
        logger.warning(
            "no language was learned, so no document is rejected for its language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    packed_df = docs.select(
        F.struct(*[f"`{name}`" for name in docs.columns if name != "text"]).alias(
            "others"
        ),
        "text",
    )
    predictions_df = identify_language(packed_df, filters, ("others", "text"))
    predictions_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    overrides = {"lang": F.col("lang_pred"), "text": F.col("text")}
    return predictions_df.select(
        *[
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )
