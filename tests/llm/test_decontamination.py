"""Test alignment against a Smith-Waterman reference, and contamination search against injected benchmark items."""

import random
import re

import numpy as np
import pytest

from postflow.llm import decontamination, queries, seed_index
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_prose,
    load_sample_rows,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (2 if item_word == passage_word else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return scores.max()


def test_alignment_matches_smith_waterman_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item = rng.integers(5, size=rng.integers(1, 15))
        passage = rng.integers(5, size=rng.integers(40))
        score, start, end = decontamination.align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_query_returns_exactly_the_documents_containing_benchmark_items(
    spark, medium_data
):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        (row.item_id, normalize(row.text))
        for row in spark.read.parquet(f"{medium_data}/benchmark.parquet").collect()
    ]
    texts = [
        (row[0], normalize(row[1])) for row in load_sample_rows(spark, medium_data)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_matches(spark, medium_data).select("doc_id", "item_id"),
        expected,
    )


def test_detects_edited_partial_and_high_frequency_copies(spark):
    rng = random.Random(0)
    items = [random_prose(rng, 40) for _ in range(20)]

    def wrap_in_prose(text):
        return f"{random_prose(rng, 100)} {text} {random_prose(rng, 50)}"

    def perturb(text):
        words = replace_random_words(rng, text, 0.1).split()
        return (
            " ".join([*words[:12], "“an", "aside”", *words[12:25], *words[27:]])
            .upper()
            .replace(" ", ", ", 9)
        )

    contaminated_rows = [
        (i, wrap_in_prose(perturb(item)), i) for i, item in enumerate(items)
    ]
    contaminated_rows += [(100 + i, wrap_in_prose(items[0]), 0) for i in range(150)]
    contaminated_rows += [
        (300 + i, wrap_in_prose(" ".join(items[5].split()[:15])), 5) for i in range(150)
    ]
    contaminated_rows += [
        (50, wrap_in_prose(" ".join(items[1].split()[10:25])), 1),
        (None, wrap_in_prose(items[2]), 2),
        (51, random_prose(rng, 30_000) + " " + items[3], 3),
    ]
    clean_rows = [(1000 + i, wrap_in_prose("")) for i in range(150)] + [
        (52, wrap_in_prose(" ".join(items[4].split()[:6]))),
        (0, "clean twin"),
    ]
    docs_df = make_documents_df(
        spark, [row[:2] for row in contaminated_rows] + clean_rows + edge_case_rows()
    )
    benchmark_df = spark.createDataFrame(
        [*enumerate(items), (0, items[0]), (90, None), (91, ""), (92, "the the")],
        BENCHMARK_SCHEMA,
    )

    matches_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"),
        [(doc_id, item_id) for doc_id, _, item_id in contaminated_rows],
    )
    assert_rows_equal(
        matches_df.filter("doc_id = 100").select(
            "similarity", "start_word", "end_word"
        ),
        [(1.0, 100, 140)],
    )
    decontaminated_df = decontamination.drop_contaminated(docs_df, matches_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows_equal(
        decontaminated_df.select("doc_id", "text"), clean_rows + edge_case_rows()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    single_row = [(1, "one two three")]
    for rows, items, expected in (
        ([], single_row, 0),
        (single_row, [], 0),
        (single_row, single_row, 1),
    ):
        assert (
            decontamination.find_contamination(
                make_documents_df(spark, rows),
                spark.createDataFrame(items, BENCHMARK_SCHEMA),
            ).count()
            == expected
        )


def replace_every_nth_word(text, step):
    return " ".join(
        "changed" if i % step == 0 else word for i, word in enumerate(text.split(), 1)
    )


def test_detects_edited_copy_regardless_of_frequency(spark):
    # Corrupt a synthetic item so that at most three consecutive words remain intact.
    rng = random.Random(0)
    item = random_prose(rng, 39)
    rows = [
        (
            i,
            f"{random_prose(rng, 30)} {replace_every_nth_word(item, 4)} {random_prose(rng, 30)}",
        )
        for i in range(150)
    ]
    clean_rows = [(1000 + i, random_prose(rng, 100)) for i in range(50)]
    docs_df = make_documents_df(spark, rows + clean_rows)
    matches_df = decontamination.find_contamination(
        docs_df, spark.createDataFrame([(7, item)], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "score"),
        [(doc_id, 7, 51) for doc_id, _ in rows],
    )
    assert_rows_equal(
        decontamination.drop_contaminated(docs_df, matches_df).select("doc_id", "text"),
        clean_rows,
    )


def test_detects_copies_without_intact_trigrams(spark):
    # Corrupt a synthetic item with word substitutions, insertions and deletions.
    rng = random.Random(0)
    item = random_prose(rng, 39)
    words = item.split()
    copies = [
        replace_every_nth_word(item, 3),
        " aside ".join(words),
        " ".join(words[::2] + words[-1:]),
    ]
    copies += [" ".join(word for i, word in enumerate(words, 1) if i % 3)]
    rows = [
        (i, f"{random_prose(rng, 30)} {copy} {random_prose(rng, 30)}")
        for i, copy in enumerate(copies)
    ]
    matches_df = decontamination.find_contamination(
        make_documents_df(spark, rows),
        spark.createDataFrame([(7, item)], BENCHMARK_SCHEMA),
    )
    assert_rows_equal(matches_df.select("doc_id", "score"), [(0, 40), (1, 40), (3, 40)])


@pytest.mark.parametrize("min_score", [3, 14])
def test_search_matches_all_pairs_alignment(spark, min_score):
    # Generate synthetic items with many common words, then corrupt copies at random edit rates.
    rng = random.Random(0)
    vocabulary = [f"w{rank}" for rank in range(300)]
    weights = [1 / rank for rank in range(1, 301)]

    def sample_words(count):
        return rng.choices(vocabulary, weights, k=count)

    def corrupt(item, edit_rate):
        edits = [
            rng.choice([[], sample_words(1), [word, *sample_words(2)]]) for word in item
        ]
        return sum(
            (
                edit if rng.random() < edit_rate else [word]
                for word, edit in zip(item, edits)
            ),
            [],
        )

    items = [sample_words(count) for count in (3, 4, 6, 10, 15, 20, 26, 40, 60, 120)]
    texts = [
        sample_words(rng.randrange(300))
        + corrupt(items[i % 10], rng.random())
        + sample_words(rng.randrange(300))
        for i in range(300)
    ]
    thresholds = [
        min(2 * len(item), max(min_score, min(26, len(item)))) for item in items
    ]
    expected = [
        (doc_id, item_id, *alignment)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            alignment := decontamination.align(
                np.array(item), np.array(text), thresholds[item_id]
            )
        )
    ]
    matches_df = decontamination.find_contamination(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        spark.createDataFrame(list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
        min_score=min_score,
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "score", "start_word", "end_word"),
        expected,
    )


def test_short_items_cause_no_false_positives_and_unchecked_items_are_reported(
    spark, caplog
):
    rng = random.Random(0)
    items = [
        (1, "Capital of the moon?"),
        (2, "which one of the four is in the right order"),
        (3, "of the"),
        (4, None),
    ]
    rows = [
        (
            i,
            f"{random_prose(rng, 40)} one of the {random_prose(rng, 2)} in the {random_prose(rng, 40)}",
        )
        for i in range(50)
    ]
    rows += [
        (100, "The CAPITAL of the moon."),
        (101, "capital of the"),
        (102, "which one of the 4 is in the right order"),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    assert_rows_equal(
        decontamination.find_contamination(docs_df, benchmark_df).select(
            "doc_id", "item_id"
        ),
        [(100, 1), (102, 2)],
    )
    assert_rows_equal(
        decontamination.find_unchecked_items(benchmark_df), [(3, 2), (4, 0)]
    )
    assert "2 benchmark items" in caplog.text


def test_splitting_benchmark_into_blocks_preserves_results(spark):
    # The synthetic items share a prefix, as questions from the same benchmark do.
    rng = random.Random(0)
    items = [
        (i or None, f"which of the following is {random_prose(rng, 20)}")
        for i in range(12)
    ]
    rows = [
        (i, f"{random_prose(rng, 50)} {text} {items[i - 1][1]}")
        for i, (_, text) in enumerate(items)
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows())
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df, block_words=100
    )
    expected = [
        (i, items[i - offset][0], 50 + 25 * offset)
        for i in range(12)
        for offset in (0, 1)
    ]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "start_word"), expected)
    assert len({file.rpartition("/")[0] for file in matches_df.inputFiles()}) == 3


@pytest.mark.parametrize("joined_rows", [1, 200, seed_index.JOINED_ROWS])
def test_seed_index_matches_brute_force_hit_scoring(monkeypatch, joined_rows):
    monkeypatch.setattr(seed_index, "JOINED_ROWS", joined_rows)
    rng = np.random.default_rng(0)
    seeds = np.array([rng.choice(40, 6, replace=False) - 20 for _ in range(30)])
    weights = rng.integers(1, 3, seeds.shape)
    thresholds = rng.integers(1, 9, 30)
    window_sizes = rng.integers(2, 30, 30)
    hashes = rng.integers(-30, 30, 400)
    positions = np.arange(400) // 2
    doc_weights = rng.integers(1, 3, 400)

    expected = set()
    for item in range(30):
        weight_by_seed = dict(zip(seeds[item], weights[item]))
        hit_scores = np.minimum(
            doc_weights, [weight_by_seed.get(seed, 0) for seed in hashes]
        )
        for start in positions[hit_scores > 0]:
            if (
                hit_scores[
                    (positions >= start) & (positions < start + window_sizes[item])
                ].sum()
                >= thresholds[item]
            ):
                expected.add((item, start))
    index = seed_index.SeedIndex(
        seeds.ravel(), weights.ravel(), np.arange(31) * 6, thresholds, window_sizes
    )
    assert expected and index.filter(seeds).all()
    assert {
        pair
        for batch in index.candidates(hashes, positions, doc_weights)
        for pair in zip(*batch)
    } == expected
