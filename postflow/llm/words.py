"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postflow.llm.batches import sizes_to_offsets, flatten_bytes

SPACE = 0x20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words longer than this many bytes are hashed individually.
SHORT_WORD_BYTES = 32


def _build_byte_map(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


_NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# Byte translation tables for normalizing text. Each maps word separators to a space.
CASE_SENSITIVE_MAP = _build_byte_map(string.whitespace, lower=False)
LOWERCASE_MAP = _build_byte_map(string.whitespace, lower=True)
ALPHANUMERIC_MAP = _build_byte_map(_NOT_ALPHANUMERIC, lower=True)
LETTERS_MAP = _build_byte_map(_NOT_ALPHANUMERIC + string.digits, lower=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def translate_bytes(texts: pa.Array, byte_map: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts like ``flatten_bytes``, prefixing each with a space and applying ``byte_map``."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
    )
    return np.frombuffer(data.tobytes().translate(byte_map), np.uint8), offsets


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, padding the end with spaces."""
    padded = np.concatenate([data, np.full(8, SPACE, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans word indices ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: pa.Array, byte_map: bytes):
        self.data, self.byte_bounds = translate_bytes(texts, byte_map)
        word_boundaries = np.flatnonzero(
            np.diff(self.data != SPACE, prepend=False, append=False)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        window = sliding_uint64_view(self.data)
        starts = self.starts
        lengths = self.ends - self.starts
        hashes = mix64(
            (window[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    window[starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, first-word indices and per-text offsets of each text's ``size``-word n-grams."""
        hashes = self.hashes()
        counts = np.maximum(self.counts - size + 1, 0)
        offsets = sizes_to_offsets(counts)
        start_indices = np.arange(offsets[-1]) + np.repeat(
            self.bounds[:-1] - offsets[:-1], counts
        )
        rolling_hashes = hashes[: max(len(hashes) - size + 1, 0)]
        for step in range(1, size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + hashes[step : step + len(rolling_hashes)]
            )
        return mix64(rolling_hashes[start_indices]), start_indices, offsets
