"""A backtracking SentencePiece BPE encoder and its decoder.

BPE always merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on a
tie. A sequence of pieces is the BPE encoding if and only if every adjacent pair is *compatible*:
re-running BPE on its characters returns the same two pieces. The encoder therefore never merges a
whole text. It takes the longest piece that an Aho-Corasick automaton matches at the current
position, tries shorter ones if that is incompatible with the previous piece, and backtracks when
none is compatible. Only one valid sequence can end at a position, so failed positions are recorded
in a bitset and never retried. This makes encoding linear in the length of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from postflow.llm.batches import binary_array, flatten_bytes, map_slices
from postflow.llm.segments import (
    ID,
    split_before_spaces,
    encode_segments,
    add_boundary_tokens,
)

# Represents a space in a model's pieces, and is treated as a space in input text.
SPACE_MARK = "▁"

# Per-worker cache limits, about 70 MB in total.
WORD_CACHE_SIZE = 250_000
PAIR_CACHE_SIZE = 300_000

_SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``scores`` and ``ids`` hold the normal pieces, with literal spaces."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file on the driver.

        Raises ``ValueError`` if this encoder would not match SentencePiece's output for the model.
        """
        proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        piece_type = proto.SentencePiece
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        ids = {
            entry.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, entry in enumerate(proto.pieces)
            if entry.type == piece_type.NORMAL
        }
        byte_to_id = {
            int(entry.piece[3:5], 16): piece_id
            for piece_id, entry in enumerate(proto.pieces)
            if entry.type == piece_type.BYTE
        }
        requirements = {
            "BPE with byte fallback": trainer.model_type == trainer.BPE
            and len(byte_to_id) == 256,
            "no normalisation": not normalizer.precompiled_charsmap
            and not normalizer.remove_extra_whitespaces,
            "no user-defined or unused pieces": all(
                entry.type not in (piece_type.USER_DEFINED, piece_type.UNUSED)
                for entry in proto.pieces
            ),
            "spaces only at the start of pieces": not any(
                " " in piece.lstrip(" ") for piece in ids
            ),
            "a piece for each character of its pieces": set("".join(ids)) <= ids.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} is not supported; it needs {', '.join(unmet)}")

        surfaces = [
            trainer.unk_surface.encode() if entry.type == piece_type.UNKNOWN else b""
            for entry in proto.pieces
        ]
        for piece, piece_id in ids.items():
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in byte_to_id.items():
            surfaces[piece_id] = bytes([byte])
        scores = {
            piece: proto.pieces[piece_id].score for piece, piece_id in ids.items()
        }
        byte_ids = [byte_to_id[byte] for byte in range(256)]
        return cls(
            scores,
            ids,
            byte_ids,
            surfaces,
            trainer.bos_id,
            trainer.eos_id,
            normalizer.add_dummy_prefix,
        )


class PieceEncoder:
    """A BPE encoder that holds a model's lookup tables and one worker's pair and word caches."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.pieces = {
            piece_id: piece
            for piece, piece_id in model.ids.items()
            if self.merged(piece) == [piece]
        }
        self.lengths = [
            len(self.pieces.get(piece_id, ""))
            for piece_id in range(len(model.surfaces))
        ]
        self.shorter = [-1] * len(model.surfaces)
        self.automaton = ahocorasick.Automaton()
        for piece_id, piece in self.pieces.items():
            self.automaton.add_word(piece, (len(piece) - 1, piece_id))
            prefix_ids = (
                model.ids.get(piece[:end]) for end in range(len(piece) - 1, 0, -1)
            )
            self.shorter[piece_id] = next(
                (prefix_id for prefix_id in prefix_ids if prefix_id in self.pieces), -1
            )
        self.automaton.make_automaton()
        self.alphabet = frozenset(piece for piece in model.ids if len(piece) == 1)
        self.compatible: dict[int, bool] = {}
        self.memory: dict[bytes, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Apply naive BPE merging. Used only on single pieces and pairs of pieces."""
        scores, parts = self.model.scores, list(text)
        while True:
            best_index, best_score = -1, None
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best_score is None or score > best_score):
                    best_index, best_score = i, score
            if best_index < 0:
                return parts
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]

    def _check_pair(self, left_id: int, right_id: int) -> bool:
        if len(self.compatible) >= PAIR_CACHE_SIZE:
            self.compatible.clear()
        pair = [self.pieces[left_id], self.pieces[right_id]]
        is_compatible = self.compatible[left_id << 32 | right_id] = (
            self.merged("".join(pair)) == pair
        )
        return is_compatible

    def backtrack(self, text: str) -> list[int]:
        """Encode ``text`` to piece ids. It must be non-empty and contain only characters in the alphabet."""
        lengths = self.lengths
        prefix_ids = self.shorter
        get_cached = self.compatible.get
        n_chars = len(text)
        longest_match = [0] * n_chars
        for last_pos, (offset, piece_id) in self.automaton.iter(text):
            longest_match[last_pos - offset] = piece_id
        failed_positions = bytearray(n_chars // 8 + 1)
        ids, pos, piece_id = [], 0, longest_match[0]
        while True:
            end = pos + lengths[piece_id]
            if failed_positions[end >> 3] >> (end & 7) & 1:
                is_valid = False
            elif not ids:
                is_valid = True
            elif (is_valid := get_cached(ids[-1] << 32 | piece_id)) is None:
                is_valid = self._check_pair(ids[-1], piece_id)
            if is_valid:
                ids.append(piece_id)
                if end == n_chars:
                    return ids
                pos, piece_id = end, longest_match[end]
                continue
            while (piece_id := prefix_ids[piece_id]) < 0:
                failed_positions[pos >> 3] |= 1 << (pos & 7)
                piece_id = ids.pop()
                pos -= lengths[piece_id]

    def _segment_ids(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        if self.alphabet.issuperset(text):
            return array("I", self.backtrack(text)).tobytes()
        ids, start = array("I"), 0
        for pos in [
            *(i for i, char in enumerate(text) if char not in self.alphabet),
            len(text),
        ]:
            if pos > start:
                ids.extend(self.backtrack(text[start:pos]))
            ids.extend(
                self.model.byte_ids[byte] for byte in text[pos : pos + 1].encode()
            )
            start = pos + 1
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        if self.model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        segments, offsets = split_before_spaces(*flatten_bytes(texts))
        return encode_segments(
            segments,
            offsets,
            lambda uncached: map(self._segment_ids, uncached),
            self.memory,
            WORD_CACHE_SIZE,
        )


class PieceDecoder:
    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.loses_space = {
            piece_id
            for piece, piece_id in model.ids.items()
            if model.dummy_prefix and piece.startswith(" ")
        }

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        first_nonempty = (
            np.searchsorted(piece_offsets, text_offsets[:-1], side="right") - 1
        )
        texts = []
        for start, end, first_index in zip(
            text_offsets[:-1].tolist(),
            text_offsets[1:].tolist(),
            first_nonempty.tolist(),
        ):
            raw = data[
                start
                + (end > start and int(ids[first_index]) in self.loses_space) : end
            ].tobytes()
            try:
                texts.append(raw.decode())
            except UnicodeDecodeError:
                texts.append(
                    _SURROGATE_ESCAPE_PATTERN.sub(
                        "�", raw.decode(errors="surrogateescape")
                    )
                )
        return texts


def _cache_per_worker(df: DataFrame, model: PieceModel, factory: type):
    """Return a getter that lazily builds ``factory(model)`` once per worker and reuses it across tasks."""
    broadcast = df.sparkSession.sparkContext.broadcast({"model": vars(model)})

    def get_instance():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(PieceModel(**broadcast.value["model"]))
        return broadcast.value["built"]

    return get_instance


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    marks: bool = True,
) -> DataFrame:
    """Tokenize documents, returning the ``keep`` columns, ``n_tokens`` and ``ids`` as little-endian uint32.

    If ``marks`` is set, the ids are wrapped in BOS and EOS tokens. Null texts are treated as empty.
    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    get_encoder = _cache_per_worker(docs, model, PieceEncoder)
    bos_ids, eos_ids = ([model.begin_id], [model.end_id]) if marks else ([], [])

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = add_boundary_tokens(
            *get_encoder().encode(texts), bos_ids, eos_ids
        )
        return [np.diff(offsets), binary_array(ids, offsets)]

    return map_slices(docs, keep, "n_tokens long, ids binary", encode_batch)


def decode(
    encoded: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids``, returning the ``keep`` columns and ``text``. Null ids decode to an empty string.

    Control tokens produce no output, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_decoder = _cache_per_worker(encoded, model, PieceDecoder)

    def decode_batch(packed_ids: pa.Array) -> list:
        data, offsets = flatten_bytes(packed_ids)
        return [get_decoder().decode(data.view(ID), offsets // ID.itemsize)]

    return map_slices(encoded, keep, "text string", decode_batch, source="ids")
