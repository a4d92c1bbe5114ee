"""Test language identification against held-out labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postflow.llm import language, queries
from tests.llm.support import SYLLABLES, make_documents_df, edge_case_rows, random_prose
from tests.support import assert_rows_equal


def test_predicts_language_of_held_out_documents(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, medium_data)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_handles_multiple_scripts_edge_cases_and_unidentified_text(spark):
    rng = random.Random(0)
    training_rows = [
        (i, random_prose(rng, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 40)
    ]
    filters = language.fit_filters(
        make_documents_df(
            spark,
            [*training_rows, (1, None, "en"), (2, "ignored", None), (3, "12", "none")],
        )
    )
    test_rows = [
        (i, random_prose(rng, 8, lang).upper(), "wrong")
        for i, lang in enumerate(SYLLABLES)
    ]
    docs_df = make_documents_df(
        spark,
        [*test_rows, (10, None), (11, "12 + 3 😀"), (12, "漢字 文章 言語 識別 試験")],
    )
    predictions = {
        row.doc_id: row[1:]
        for row in language.identify_language(docs_df, filters).collect()
    }
    assert [predictions[i][0] for i in range(3)] == list(SYLLABLES) and predictions[
        10
    ] == predictions[11] == ("und", 0.0)
    identified_df = language.filter_identified(docs_df, filters)
    assert identified_df.columns == docs_df.columns
    assert_rows_equal(
        identified_df.select("doc_id", "lang"), list(enumerate(SYLLABLES))
    )
    edge_case_results = language.identify_language(
        make_documents_df(spark, edge_case_rows()), filters
    ).collect()
    assert len(edge_case_results) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in edge_case_results
    )


def reference_ngrams(text):
    padded = f" {text} ".encode()
    return [
        padded[i : i + order]
        for order in language.NGRAM_ORDERS
        for i in range(len(padded) - order + 1)
    ]


def test_bloom_filters_approximate_exact_ngram_sets(spark):
    rng = random.Random(0)
    training_rows = [
        (i, random_prose(rng, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    counts_by_lang = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in training_rows:
        counts_by_lang[lang].update(reference_ngrams(text))
    lang_freqs = [
        {ngram: count / counts.total() for ngram, count in counts.items()}
        for counts in counts_by_lang.values()
    ]
    profiles = [
        {
            ngram
            for ngram in freqs
            if 3 * freqs[ngram] >= max(other.get(ngram, 0) for other in lang_freqs)
        }
        for freqs in lang_freqs
    ]

    test_texts = [
        f"{random_prose(rng, 300, primary)} {random_prose(rng, 100, secondary)}"
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    expected = np.array(
        [
            [
                np.mean([ngram in profile for ngram in reference_ngrams(text)])
                for profile in profiles
            ]
            for text in test_texts
        ]
    )
    filters = language.fit_filters(make_documents_df(spark, training_rows))
    predictions = sorted(
        language.identify_language(
            make_documents_df(spark, list(enumerate(test_texts))), filters
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        list(SYLLABLES)[i] for i in expected.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=0.02
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(i, "the same text", lang) for i, lang in enumerate("bac")]
    )
    assert_rows_equal(
        language.identify_language(docs_df, language.fit_filters(docs_df)),
        [(i, "a", 1.0) for i in range(3)],
    )


def test_supports_languages_spanning_multiple_filter_planes(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{i:02}": [chr(0x4E00 + 8 * i + k) for k in range(8)] for i in range(19)
    }
    rows = [
        (0, "".join(rng.choices(letters, k=300)), lang)
        for lang, letters in alphabets.items()
    ]
    docs_df = make_documents_df(spark, rows)
    assert_rows_equal(
        language.identify_language(
            docs_df, language.fit_filters(docs_df), keep=["lang"]
        ).drop("score"),
        list(zip(alphabets, alphabets)),
    )


def test_scores_are_corrected_for_false_positives():
    # Randomly set 80% of the first filter's bits, giving a 64% false positive rate.
    plane = (np.random.default_rng(0).random(1 << 16) < 0.8).astype(np.uint8)
    filters = language.LanguageFilters(("noisy",), plane[None, :], np.array([0.64]))
    assert (
        abs(filters.shares(pa.array([random_prose(random.Random(0), 3000)]))[0, 0])
        < 0.1
    )


def test_handles_empty_training_set_and_empty_input(spark):
    filters = language.fit_filters(make_documents_df(spark, []))
    assert (
        language.identify_language(make_documents_df(spark, []), filters).collect()
        == []
    )
    assert_rows_equal(
        language.identify_language(make_documents_df(spark, [(1, "text")]), filters),
        [(1, "und", 0.0)],
    )
