"""An inverted index from rare seeds to benchmark items, which each task joins locally with its texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from postflow.llm.batches import sizes_to_offsets

# Number of hash buckets in a filter, at one bit per bucket.
FILTER_BITS = 1 << 27
# The item range is split when joining it with the hits would produce more rows than this.
JOINED_ROWS = 1 << 21

_POSITION_BITS = 32


class SeedFilter:
    """A bitmap that rejects most non-seed hashes. Only 64-bit ``words`` with some ``bits`` set are sent to tasks."""

    def __init__(self, words: np.ndarray, bits: np.ndarray):
        self.words, self.bits = words, bits

    @cached_property
    def _table(self) -> np.ndarray:
        bitmap = np.zeros(FILTER_BITS // 64, np.int64)
        np.bitwise_or.at(bitmap, self.words, self.bits)
        return bitmap

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._table[(hashes & (FILTER_BITS - 1)) >> 6] >> (hashes & 63) & 1
        ).astype(bool)


class SeedIndex:
    """An inverted index where ``bounds[i]:bounds[i + 1]`` selects item ``i``'s distinct ``seeds`` and their ``gains``.

    The item is a candidate where its seed hits score at least ``min_scores[i]`` in fewer than ``reach[i]`` words.
    """

    def __init__(
        self,
        seeds: np.ndarray,
        gains: np.ndarray,
        bounds: np.ndarray,
        min_scores: np.ndarray,
        reach: np.ndarray,
    ):
        self.needed, self.reach = min_scores, reach
        self.seeds, seed_ids, counts = np.unique(
            seeds, return_inverse=True, return_counts=True
        )
        postings = (seed_ids << _POSITION_BITS) + np.repeat(
            np.arange(len(min_scores)), np.diff(bounds)
        )
        order = np.argsort(postings)
        self.postings = postings[order]
        self.gains = gains[order].astype(np.int8)
        self.bounds = sizes_to_offsets(counts)

    @cached_property
    def filter(self) -> SeedFilter:
        return SeedFilter((self.seeds & (FILTER_BITS - 1)) >> 6, 1 << (self.seeds & 63))

    def candidates(
        self, hashes: np.ndarray, positions: np.ndarray, gains: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted batches of (items, start positions) that reach the minimum score. No item spans batches."""
        if not len(self.seeds):
            return
        seed_ids = np.searchsorted(self.seeds, hashes).clip(max=len(self.seeds) - 1)
        is_hit = self.seeds[seed_ids] == hashes
        seed_ids = seed_ids[is_hit]
        positions = positions[is_hit]
        gains = gains[is_hit].astype(np.int8)
        pending = [
            (0, len(self.needed), self.bounds[seed_ids], self.bounds[seed_ids + 1])
        ]
        while pending:
            low, high, starts, ends = pending.pop()
            if (ends - starts).sum() <= JOINED_ROWS or high - low == 1:
                yield self._dense(self._points(starts, ends - starts, positions, gains))
            else:
                middle = (low + high) // 2
                splits = np.searchsorted(
                    self.postings, (seed_ids << _POSITION_BITS) + middle
                )
                pending += [(middle, high, splits, ends), (low, middle, starts, splits)]

    def _points(
        self,
        starts: np.ndarray,
        counts: np.ndarray,
        positions: np.ndarray,
        gains: np.ndarray,
    ) -> np.ndarray:
        """Return sorted, packed (item, position) keys, repeated once per point that the hit can score."""
        offsets = sizes_to_offsets(counts)
        posting_indices = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], counts
        )
        # The shift drops a posting's seed id and leaves its item id.
        hits = (self.postings[posting_indices] << _POSITION_BITS) + np.repeat(
            positions, counts
        )
        return np.sort(
            np.repeat(
                hits, np.minimum(self.gains[posting_indices], np.repeat(gains, counts))
            )
        )

    def _dense(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        items = hits >> _POSITION_BITS
        last_indices = np.arange(len(hits)) + self.needed[items] - 1
        is_dense = (last_indices < len(hits)) & (
            hits.take(last_indices, mode="clip") - hits < self.reach[items]
        )
        return items[is_dense], hits[is_dense] & ((1 << _POSITION_BITS) - 1)
