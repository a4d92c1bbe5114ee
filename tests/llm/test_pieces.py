"""Check the backtracking tokenizer against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from postflow.llm import pieces, queries
from postflow.llm.segments import ID, resolve_tokenizer_path
from tests.llm.support import (
    write_data_folder,
    make_documents_df,
    edge_case_rows,
    load_sample_rows,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.PieceEncoder(model)


def test_query_matches_sentencepiece(spark, medium_data, tmp_path, library):
    rows = edge_case_rows() + load_sample_rows(spark, medium_data)
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, ID).tobytes(), library.decode(ids).encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(
        queries.piece_round_trip(spark, write_data_folder(spark, tmp_path, rows)),
        expected,
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(max_size=40) | st.text(" ▁\n=-*.abet", max_size=120),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece_on_arbitrary_text(library, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == library.encode(texts)


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_spaces(
    library, model, encoder
):
    rng = random.Random(0)
    vocabulary = list(model.ids)
    texts = [
        "".join(rng.choices(vocabulary, k=6)).replace(" ", "", 4) for _ in range(5000)
    ]
    texts += [" " * count + suffix for count in range(70) for suffix in ("", "a", "\n")]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(library, model):
    rng = random.Random(0)
    sequences = [
        [1, *rng.choices([0, *range(3, 300), 28705], k=rng.randrange(8)), 2]
        for _ in range(2000)
    ]
    decoded = pieces.PieceDecoder(model).decode(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert decoded == library.decode(sequences)


def test_load_rejects_model_with_normalisation(tmp_path, library):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        library.serialized_model_proto()
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="no normalisation"):
        pieces.PieceModel.load(str(tmp_path / "other.model"))


def test_handles_empty_input_disabled_bos_eos_and_null_ids(spark, model):
    assert (
        pieces.decode(
            pieces.encode(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
    encoded_df = pieces.encode(
        make_documents_df(spark, [(1, None), (2, "a")]), model, marks=False
    )
    assert_rows_equal(encoded_df.select("doc_id", "n_tokens"), [(1, 0), (2, 1)])
    assert_rows_equal(
        pieces.decode(
            spark.createDataFrame([(1, None)], "doc_id long, ids binary"), model
        ),
        [(1, "")],
    )
