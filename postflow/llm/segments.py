"""Encode each distinct word once, for tokenizers whose tokens never cross the start of a word."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from postflow.llm.batches import binary_array, flatten_bytes
from postflow.llm.words import SPACE

ID = np.dtype("<u4")

# Each worker caches the first segments it sees, without eviction, since frequent ones appear early.
SEGMENT_CACHE_SIZE = 700_000
MAX_CACHED_SEGMENT_BYTES = 40


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_before_spaces(
    data: np.ndarray, offsets: np.ndarray, extra_splits: Sequence[int] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of spaces and at ``extra_splits``. Return the segments and per-text segment offsets."""
    is_start = np.append(data == SPACE, True)
    is_start[1:-1] &= data[:-1] != SPACE
    is_start[offsets] = is_start[np.asarray(extra_splits, np.int64)] = True
    splits = np.flatnonzero(is_start)
    return binary_array(data, splits), np.searchsorted(splits, offsets)


def encode_segments(
    segments: pa.Array,
    offsets: np.ndarray,
    encode: Callable[[list[bytes]], Sequence[bytes]],
    cache: dict[bytes, bytes],
    capacity: int = SEGMENT_CACHE_SIZE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all segments and each text's offset into them.

    ``encode`` converts segments to packed token ids. It is called only on segments missing from ``cache``,
    which grows up to ``capacity`` entries.
    """
    dict_encoded = segments.dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    packed_ids = list(map(cache.get, distinct))
    cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
    for i, ids in zip(cache_misses, encode([distinct[i] for i in cache_misses])):
        packed_ids[i] = ids
        if len(cache) < capacity and len(distinct[i]) <= MAX_CACHED_SEGMENT_BYTES:
            cache[distinct[i]] = ids
    data, byte_offsets = flatten_bytes(
        pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
    )
    return data.view(ID), byte_offsets[offsets] // ID.itemsize


def add_boundary_tokens(
    ids: np.ndarray, offsets: np.ndarray, prefix: Sequence[int], suffix: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Add ``prefix`` and ``suffix`` to each id sequence, and return the new ids and offsets."""
    if not prefix and not suffix:
        return ids, offsets
    positions = np.stack(
        [offsets[:-1]] * len(prefix) + [offsets[1:]] * len(suffix), axis=1
    ).ravel()
    boundary_ids = np.tile(np.array([*prefix, *suffix], ID), len(offsets) - 1)
    return np.insert(ids, positions, boundary_ids), offsets + np.arange(
        len(offsets)
    ) * (len(prefix) + len(suffix))
