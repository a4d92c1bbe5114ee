"""Check token counts against a Python reference and evaluate the language model on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postflow.llm import lm_scoring, maxent, queries
from tests.llm.support import (
    write_data_folder,
    make_documents_df,
    edge_case_rows,
    random_prose,
    load_sample_rows,
    split_words,
)


def tokens(text):
    return [*split_words(text, lower=True), None]


def test_query_matches_reference_counts_and_beats_unigram_baseline(
    spark, medium_data, tmp_path
):
    rows = edge_case_rows() + load_sample_rows(spark, medium_data)
    held_out_ids = {
        row[0]
        for row in rows
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 2
    }
    token_counts = Counter(
        token for row in rows if row[0] not in held_out_ids for token in tokens(row[1])
    )
    total = sum(token_counts.values())
    expected = Counter()
    for doc_id, text, *_ in rows:
        base_score = sum(
            math.log10((token_counts[token] + 1) / (total + len(token_counts) + 1))
            for token in tokens(text)
        )
        n_known = sum(token in token_counts for token in tokens(text))
        expected[
            doc_id,
            doc_id in held_out_ids,
            len(tokens(text)),
            n_known,
            total,
            round(base_score, 3),
        ] += 1

    scored = queries.language_model_scores(
        spark, write_data_folder(spark, tmp_path, rows)
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 3)) for row in scored) == expected
    assert all(math.isfinite(row.score) and row.score < 0 for row in scored)
    held_out_rows = [row for row in scored if row.held_out and row.doc_id < 9000]
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.1
    )


def test_learns_word_order_and_rare_word_join_preserves_scores(spark):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(40)]
    starts = [rng.randrange(40) for _ in range(2000)]
    rows = [
        (i, " ".join((cycle * 2)[start : start + 30]) + f" rare{i % 700}")
        for i, start in enumerate(starts)
    ]
    model = lm_scoring.train(make_documents_df(spark, rows))
    eval_df = make_documents_df(
        spark,
        [
            (1, " ".join(cycle[:30]) + " rare5 new"),
            (2, " ".join(cycle[:30][::-1]) + " rare5 new"),
        ],
    )
    ordered_row, reversed_row = sorted(lm_scoring.score(eval_df, model).collect())
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        ordered_row.score > ordered_row.base_score + 20
        and reversed_row.score < reversed_row.base_score
    )
    joined_row = min(lm_scoring.score(eval_df, model, common_one_in=100).collect())
    assert tuple(joined_row) == pytest.approx(tuple(ordered_row))


@pytest.mark.parametrize("word_levels", [0, 2])
def test_next_token_probabilities_sum_to_one(spark, word_levels):
    words = [f"w{i}" for i in range(400)]
    rng = random.Random(1)
    docs = make_documents_df(
        spark, [(i, " ".join(rng.choices(words, k=50))) for i in range(200)]
    )
    model = lm_scoring.train(docs, word_levels=word_levels)
    token_counts = dict(model.vocabulary.collect())
    history, _ = maxent.hash_tokens(pa.array(["w1 w2"]))
    # All vocabulary tokens, plus one out-of-vocabulary token per suffix bucket.
    outcomes = np.array(
        [
            *token_counts,
            *range(maxent.NUM_SUFFIX_BUCKETS, 2 * maxent.NUM_SUFFIX_BUCKETS),
        ],
        np.int64,
    )
    sequences = np.array(
        [
            [*history[:2], outcome, maxent.END_TOKEN]
            for outcome in outcomes.view(np.uint64)
        ],
        np.uint64,
    )
    offsets = np.arange(len(sequences) + 1) * 4
    log_factors = maxent.MaxEnt(**model.parameters).log_leaf_factors(
        sequences.ravel(), offsets
    )[2::4]
    assert np.exp(log_factors) @ [
        token_counts.get(outcome, 0) + 1 for outcome in outcomes
    ] == pytest.approx(1, abs=1e-4)


def test_multi_partition_training_gain_is_close_to_single_partition(spark, medium_data):
    docs = queries.table(spark, medium_data, "documents")

    def compute_held_out_gain(num_partitions):
        model = lm_scoring.train(
            docs.filter("doc_id % 7 != 0").repartition(num_partitions)
        )
        scored_df = lm_scoring.score(docs.filter("doc_id % 7 = 0"), model)
        return scored_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[
            0
        ]

    assert compute_held_out_gain(32) > 0.9 * compute_held_out_gain(1) > 0.15


def test_score_matches_reference_hierarchical_softmax(spark):
    rng = random.Random(0)
    texts = [random_prose(rng, 300) for _ in range(40)]
    model = lm_scoring.train(
        make_documents_df(spark, list(enumerate(texts))), word_levels=1
    )
    maxent_model = maxent.MaxEnt(**model.parameters)
    token_counts = dict(model.vocabulary.collect())
    masses = model.parameters["masses"].reshape(16, 16, 16)
    weights = model.parameters["weights"]

    def reference_score(text):
        hashes, offsets = maxent.hash_tokens(pa.array([text]))
        leaves, total = maxent_model.leaves(hashes), 0.0
        for token, leaf, features in zip(
            hashes.view(np.int64),
            leaves,
            maxent_model.features(hashes, leaves, offsets).T,
        ):
            path = np.unravel_index(leaf, masses.shape)
            rows = [int(feature) >> 47 for feature in features]
            levels = [
                (masses.sum(axis=(1, 2)), 0, rows),
                (masses[path[0]].sum(axis=1), 1 + path[0], rows),
            ]
            levels.append((masses[path[:2]], 17 + leaf // 16, rows[:1]))
            for (counts, node, active_rows), outcome in zip(levels, path):
                odds = counts * np.exp(
                    sum(weights[(row + node) % len(weights)] for row in active_rows)
                )
                total += math.log10(odds[outcome] / odds.sum())
            total += math.log10((token_counts.get(token, 0) + 1) / masses[path])
        return total

    eval_texts = ["", texts[0], random_prose(rng, 200), random_prose(rng, 20, "fi")]
    scored = sorted(
        lm_scoring.score(
            make_documents_df(spark, list(enumerate(eval_texts))), model
        ).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, eval_texts)), rel=1e-5
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = lm_scoring.train(make_documents_df(spark, []))
    assert lm_scoring.score(make_documents_df(spark, []), model).collect() == []
    (row,) = lm_scoring.score(make_documents_df(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(maxent.NUM_SUFFIX_BUCKETS))
