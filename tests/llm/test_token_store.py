"""Test varint and token store round trips, and check token IDs against the tokenizers library."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postflow.llm import queries, token_store, varint
from postflow.llm.segments import ID, resolve_tokenizer_path
from postflow.llm.word_encoder import WordCache, WordEncoder
from postflow.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    edge_case_rows,
    load_sample_rows,
)
from tests.support import assert_rows_equal

BOUNDARY_IDS = st.sampled_from(
    [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]
)


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [np.array([*encoding.ids, 1], ID).tobytes() for encoding in encodings]


@given(
    st.lists(st.lists(BOUNDARY_IDS | st.integers(0, 2**32 - 1), max_size=9), max_size=6)
)
def test_varint_round_trip(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    offsets = np.cumsum([0, *map(len, sequences)])
    (control, _), (data, data_offsets) = varint.encode(values, offsets)
    assert np.diff(data_offsets).tolist() == [
        sum(max(1, (value.bit_length() + 7) // 8) for value in sequence)
        for sequence in sequences
    ]
    assert varint.decode(control, data, offsets).tolist() == values.tolist()


def test_varint_encodes_expected_bytes_and_rejects_truncated_stream():
    offsets = np.array([0, 5])
    (control, _), (data, _) = varint.encode(
        np.array([1, 0x0302, 4, 0x070605, 8]), offsets
    )
    assert (control.tolist(), data.tolist()) == (
        [0b10_00_01_00, 0],
        [1, 2, 3, 4, 5, 6, 7, 8],
    )
    with pytest.raises(ValueError):
        varint.decode(control, data[:-1], offsets)


def test_word_encoder_matches_tokenizers_on_arbitrary_text():
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    encoder = WordEncoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    assert encoder.by_word and set("aÉß") <= set(encoder.letters)
    fragments = [
        *"aAstéÉßİıΣ×÷ªµ.,'!|= \u0338\n\x00\x1c\x85\xa0\u0301",
        "<|endoftext|>",
        "tion" * 6,
    ]

    @hypothesis_settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments) | st.characters(codec="utf-8")).map(
                "".join
            )
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected

    assert_matches_reference()


@given(
    st.lists(
        st.lists(
            st.binary(max_size=2) | st.binary(min_size=22, max_size=25), unique=True
        )
    )
)
def test_word_cache_returns_correct_ids_despite_collisions(batches):
    def encode(words):
        return pa.array(
            [
                np.array([*word[-10:]], ID).tobytes()[len(word) % 2 * 4 :]
                for word in words
            ],
            "large_binary",
        )

    cache = WordCache(slots=3)
    for words in batches * 2:
        actual = cache.ids_of(
            pa.array(words, "large_binary"), lambda misses: encode(misses.to_pylist())
        )
        assert actual == encode(words)


def test_query_matches_tokenizers(spark, medium_data, tmp_path):
    rows = sorted(
        [
            *enumerate(EDGE_CASE_TEXTS, -20),
            *(row[:2] for row in load_sample_rows(spark, medium_data)),
        ]
    )
    ids = reference_token_ids(queries.WORD_TOKENIZER, [text for _, text in rows])
    starts = itertools.accumulate((len(id_bytes) // 4 for id_bytes in ids), initial=0)
    expected = [
        (row[0], start, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for row, start, id_bytes in zip(rows, starts, ids)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            queries.stored_token_ids(
                spark, write_data_folder(spark, tmp_path, rows[::-1])
            ),
            expected,
        )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_stores_edge_case_rows_in_order_and_ranks_vocabulary_by_frequency(
    spark, tmp_path, name
):
    rows = edge_case_rows()
    store_path = str(tmp_path / "store")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_store.write_tokens(
            token_store.tokenize(
                make_documents_df(spark, rows), resolve_tokenizer_path(name), 1
            ),
            store_path,
        )
    actual_df = token_store.read_tokens(spark, store_path)
    assert_rows_equal(
        actual_df.select("doc_id", "ids"),
        list(
            zip(
                [row[0] for row in rows],
                reference_token_ids(name, [row[1] for row in rows]),
            )
        ),
    )

    sorted_rows = actual_df.orderBy("start").collect()
    assert [row.start for row in sorted_rows] == list(
        itertools.accumulate([0, *(row.n_tokens for row in sorted_rows[:-1])])
    )
    stored_doc_ids = [
        doc_id
        for path in sorted((tmp_path / "store" / "shards").glob("part-*"))
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in sorted_rows]
        == [*sorted(row[0] for row in rows[:-1]), None]
    )
    token_counts = (
        pq.read_table(tmp_path / "store" / "vocabulary")
        .sort_by("rank")["uses"]
        .to_pylist()
    )
    assert token_counts == sorted(token_counts, reverse=True)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.stored_token_ids(
            spark, write_data_folder(spark, tmp_path, [])
        ).collect()
        == []
    )
