"""Check that each corpus pipeline stage removes exactly the content it targets."""

import random

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from postflow.llm.queries import PIECE_MODEL
from postflow.llm.segments import ID, resolve_tokenizer_path
from tests.llm.support import (
    write_data_folder,
    make_documents_df,
    edge_case_rows,
    random_prose,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id long, text string"


def test_pipeline_removes_bad_content_and_encodes_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (i, random_prose(rng, 150, lang), lang)
        for i, lang in enumerate(["en", "fi", "ru"] * 20)
    ]
    benchmark_text = random_prose(rng, 30)
    body = random_prose(rng, 80)
    dirty_rows = [
        (100, None, "en"),
        (101, "1234 5678", None),
        (102, clean_rows[0][1], "en"),
        (103, clean_rows[1][1] + " kuki", None),
        clean_rows[2],
        (
            104,
            f"{random_prose(rng, 50)} {benchmark_text} {random_prose(rng, 50)}",
            "en",
        ),
        # A fake credential.
        (105, f"{body} password: hunter2hunter2", None),
    ]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        clean_rows + dirty_rows,
        benchmark=spark.createDataFrame([(1, benchmark_text)], BENCHMARK_SCHEMA),
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    actual = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, ID).tolist()), row.lang)
        for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
    assert sorted(actual) == [*clean_rows, (105, f"{body} [SECRET]", "en")]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_data, name, stage, rows
):
    actual_df = stage(
        spark, make_documents_df(spark, [(*row, "en") for row in rows]), small_data
    )
    if name == "pieces":
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(PIECE_MODEL)
        )
        expected_ids = [
            np.array(
                tokenizer.encode(text or "", add_bos=True, add_eos=True), ID
            ).tobytes()
            for _, text in rows
        ]
        assert_rows_equal(
            actual_df.select("doc_id", "ids"),
            [(row[0], id_bytes) for row, id_bytes in zip(rows, expected_ids)],
        )
        return
    expected = {
        "language": [row for row in rows if any(map(str.isalpha, row[1] or ""))],
        "near_duplicates": [row for row in dict.fromkeys(rows) if row[1] != "one"],
    }
    assert tuple(actual_df.columns) == corpus_pipeline.COLUMNS
    assert_rows_equal(actual_df.select("doc_id", "text"), expected.get(name, rows))


@pytest.mark.parametrize(
    "labelled", [[], [(3, "", "en")]], ids=["no label", "no labelled letter"]
)
def test_language_filter_keeps_alphabetic_documents_without_training_data(
    spark, small_data, caplog, labelled
):
    docs = make_documents_df(
        spark, [(0, "some words"), (1, "слова"), (2, "1234"), *labelled]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, small_data)
    assert_rows_equal(filtered_df.select("doc_id", "lang"), [(0, None), (1, None)])
    assert "no language was learned" in caplog.text
