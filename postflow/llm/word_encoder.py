"""Run a Hugging Face ``tokenizers`` tokenizer once per distinct word instead of on every text."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Container, Iterable, Sequence
from functools import cached_property
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postflow.llm.batches import binary_array, sizes_to_offsets, flatten_bytes
from postflow.llm.segments import ID, split_before_spaces
from postflow.llm.words import (
    CASE_SENSITIVE_MAP,
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    translate_bytes,
    mix64,
)

# Each 64-byte cache slot holds a word and its length, followed by its token count and token IDs.
CACHE_SLOTS = 1 << 21
WORD_BYTES, WORD_IDS = 23, 9
_COUNT_INDEX = (WORD_BYTES + 1) // ID.itemsize

# Number of code points in ASCII, Latin-1 and Latin Extended-A.
LATIN_CODE_POINTS = 0x180

# These are encoded both whole and word by word to detect tokenizers that use context across word boundaries.
PROBE_TEXTS = [
    "It's  a test.\nof, a.b,. x.'s 12\x0bwords ,\r\n  é \u0301x\x0c<b>\t漢 字 café. É, ×. ÷,",
    string.ascii_lowercase * 5,
    *(f"a{mark}s B{mark}{mark}t é{mark}" for mark in string.punctuation),
]


class WordCache:
    """A fixed-size, direct-mapped cache of token IDs for short words. A collision evicts the old entry."""

    def __init__(self, slots: int = CACHE_SLOTS):
        self.slots = np.zeros((slots, _COUNT_INDEX + 1 + WORD_IDS), ID)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token IDs as bytes, calling ``encode`` to compute them only for cache misses."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        window = sliding_uint64_view(np.append(data, np.zeros(WORD_BYTES, np.uint8)))
        keys = [
            window[offsets[:-1] + chunk_start]
            & LOW_BYTE_MASKS[np.clip(lengths - chunk_start, 0, 8)]
            for chunk_start in (0, 8, 16)
        ]
        keys[2] |= (lengths + 1).astype(np.uint64) << np.uint64(56)
        slot_indices = (
            mix64(keys[0] + GOLDEN_GAMMA * (keys[1] + GOLDEN_GAMMA * keys[2]))
            % len(self.slots)
        ).astype(np.int64)
        keys = np.column_stack(keys).view(ID)
        slots = self.slots.take(slot_indices, axis=0)
        is_hit = (lengths <= WORD_BYTES) & (slots[:, :_COUNT_INDEX] == keys).all(axis=1)

        hits = slots[is_hit, _COUNT_INDEX:]
        cached_ids = binary_array(
            hits[:, 1:][np.arange(WORD_IDS) < hits[:, :1]], sizes_to_offsets(hits[:, 0])
        )
        miss_indices = np.flatnonzero(~is_hit)
        new_ids = encode(words.take(miss_indices))
        cacheable = np.flatnonzero(
            (lengths[miss_indices] <= WORD_BYTES) & (_count_tokens(new_ids) <= WORD_IDS)
        )
        self._store(
            slot_indices[miss_indices[cacheable]],
            keys[miss_indices[cacheable]],
            new_ids.take(cacheable),
        )
        return _interleave(is_hit, cached_ids, new_ids)

    def _store(
        self, slot_indices: np.ndarray, keys: np.ndarray, token_ids: pa.Array
    ) -> None:
        counts = _count_tokens(token_ids).astype(ID)[:, None]
        padded = np.zeros((len(token_ids), WORD_IDS), ID)
        padded[np.arange(WORD_IDS) < counts] = flatten_bytes(token_ids)[0].view(ID)
        self.slots[slot_indices] = np.hstack([keys, counts, padded])


class WordEncoder:
    """Produces the same IDs as the tokenizer, encoding per distinct word if the tokenizer drops whitespace."""

    def __init__(self, definition: str):
        self.definition = definition
        tokenizer = _load_tokenizer(definition)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.is_mark = _make_byte_predicate(
            set(string.punctuation) - set("".join(added_tokens))
        )
        self.forms = pa.array(
            [
                _normalize_character(tokenizer, chr(code))
                for code in range(LATIN_CODE_POINTS)
            ],
            pa.large_string(),
        )
        letters = [
            chr(code) for code in range(LATIN_CODE_POINTS) if chr(code).isalpha()
        ]
        self.letters = "".join(
            letter for letter in letters if self._is_steady(tokenizer, letter)
        )
        probes = pa.array(
            [*PROBE_TEXTS, *added_tokens, *(f"x{token}x" for token in added_tokens)]
        )
        per_word_ids = self._encode_words(tokenizer, self._cut_words(probes)[0])
        self.by_word = np.array_equal(
            flatten_bytes(per_word_ids)[0],
            flatten_bytes(_encode_each(tokenizer, probes))[0],
        )

    @cached_property
    def _in_worker(self) -> tuple[Tokenizer, WordCache]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return _load_tokenizer(self.definition), WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset into them. Nulls are treated as empty."""
        tokenizer, cache = self._in_worker
        if self.by_word:
            words, word_offsets = self._cut_words(texts)
            dict_encoded = words.dictionary_encode()
            token_ids = cache.ids_of(
                dict_encoded.dictionary,
                lambda misses: self._encode_words(tokenizer, misses),
            )
            data, offsets = flatten_bytes(token_ids.take(dict_encoded.indices))
            return data.view(ID), offsets[word_offsets] // ID.itemsize
        data, offsets = flatten_bytes(_encode_each(tokenizer, texts))
        return data.view(ID), offsets // ID.itemsize

    def _cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts on whitespace and between a Latin-1 letter and a following punctuation mark."""
        data, offsets = translate_bytes(texts, CASE_SENSITIVE_MAP)
        punct_positions = np.flatnonzero(self.is_mark(data))
        prev_bytes = data[punct_positions - 1]
        # Characters with UTF-8 lead byte 0xC3 are letters, except for the multiplication and division signs.
        is_accented = (
            (data[punct_positions - 2] == 0xC3)
            & (prev_bytes != "×".encode()[1])
            & (prev_bytes != "÷".encode()[1])
        )
        return split_before_spaces(
            data,
            offsets,
            punct_positions[
                is_accented | _make_byte_predicate(string.ascii_letters)(prev_bytes)
            ],
        )

    def _encode_words(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        texts = pc.ascii_ltrim(words.view(pa.large_string()), " ")
        use_fast_path = pc.match_substring_regex(
            texts, f"^[ {self.letters}]*$"
        ).to_numpy(zero_copy_only=False)
        fallback_ids = _encode_each(tokenizer, texts.filter(~use_fast_path))
        return _interleave(
            use_fast_path,
            self._encode_plain(tokenizer, texts.filter(use_fast_path)),
            fallback_ids,
        )

    def _encode_plain(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode words of context-independent letters directly with the tokenizer's model, which is 4x faster."""
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-16-le"), "<u2"
        )
        data, char_offsets = flatten_bytes(self.forms.take(code_points))
        normalized_words = binary_array(
            data, char_offsets[sizes_to_offsets(pc.utf8_length(words).to_numpy())]
        ).view(pa.large_string())
        tokens = list(
            map(
                tokenizer.model.tokenize,
                normalized_words.to_numpy(zero_copy_only=False),
            )
        )
        return _pack_token_ids(
            tokens, map(attrgetter("id"), chain.from_iterable(tokens))
        )

    def _is_steady(self, tokenizer: Tokenizer, letter: str) -> bool:
        """Check whether a letter is normalized the same way regardless of its position in a word."""
        words = pa.array([letter, f"a{letter}{letter}a", f"{letter}A{letter}"])
        return self._encode_plain(tokenizer, words) == _encode_each(tokenizer, words)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_byte_predicate(
    characters: Container[str],
) -> Callable[[np.ndarray], np.ndarray]:
    table = bytes(chr(code) in characters for code in range(256))
    return lambda data: np.frombuffer(data.tobytes().translate(table), bool)


def _normalize_character(tokenizer: Tokenizer, character: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
    normalized = (
        tokenizer.normalizer.normalize_str(character)
        if tokenizer.normalizer
        else character
    )
    pieces = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if tokenizer.pre_tokenizer
        else [[normalized]]
    )
    return "".join(piece[0] for piece in pieces)


def _pack_token_ids(sequences: Sequence[list], token_ids: Iterable[int]) -> pa.Array:
    return binary_array(
        np.fromiter(token_ids, ID),
        sizes_to_offsets(np.fromiter(map(len, sequences), np.int64)),
    )


def _count_tokens(packed_ids: pa.Array) -> np.ndarray:
    return pc.binary_length(packed_ids).to_numpy() // ID.itemsize


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded = [
        text.decode(errors="replace")
        for text in binary_array(*flatten_bytes(texts)).to_pylist()
    ]
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]
    return _pack_token_ids(token_ids, chain.from_iterable(token_ids))


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Interleave two arrays according to ``mask``, preserving the order within each."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
