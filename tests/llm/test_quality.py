"""Check quality signals against a Python reference and calibrated thresholds against their risk bound."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from postflow.llm import binomial, quality, queries
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    load_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_signals_match_reference_metrics(spark, medium_data):
    rows = edge_case_rows() + load_sample_rows(spark, medium_data)
    actual_df = quality.evaluate_quality(
        make_documents_df(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    expected = [
        (
            row[0],
            *reference_quality_metrics(row[1]),
            not reference_quality_metrics(row[1])[-1],
        )
        for row in rows
    ]
    assert_rows_equal(
        actual_df.select("doc_id", *quality.SIGNALS[:5], "base_failed", "kept"),
        expected,
    )


def test_binomial_tails_are_exact():
    for events, trials, rate in (
        (0, 59, 0.05),
        (3, 100, 0.05),
        (58, 96, 0.8),
        (5, 5, 0.3),
    ):
        terms = [
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(events + 1)
        ]
        assert binomial.binomial_cdf(events, trials, rate) == pytest.approx(sum(terms))
    assert binomial.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05**0.01
    )


def test_chosen_level_meets_risk_bound_with_required_confidence():
    # Each level rejects more bad documents, so only the binomial test limits the chosen level.
    rng = np.random.default_rng(0)
    rate_per_level = 0.0065
    risk = 0.05
    error = 0.1
    probabilities = [
        0,
        *[rate_per_level] * quality.LEVELS,
        1 - rate_per_level * quality.LEVELS,
    ]
    bad_counts = np.array([0, *[1000] * (quality.LEVELS + 1)])
    levels = np.array(
        [
            quality.choose_level(
                rng.multinomial(400, probabilities), bad_counts, risk, error
            )[0]
            for _ in range(200)
        ]
    )
    assert (levels * rate_per_level > risk).mean() <= error and np.median(levels) >= 3


def test_calibrates_threshold_per_stratum(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1260):
        lang = ("code" if doc_id % 2 else "en") if doc_id < 1200 else None
        is_good = doc_id % 10 > 1
        # Good documents in one stratum have as many symbols as bad documents in the other.
        num_symbols = {"code": (12, 60)}.get(lang, (0, 12))[not is_good]
        rows.append((doc_id, random_prose(rng, 40) + " " + "#" * num_symbols, lang))
        labels.append((doc_id, int(is_good)))
    labels_df = spark.createDataFrame(
        [*labels, *labels[:50], (None, 1), (2, None), (-5, 0)], LABEL_SCHEMA
    )
    is_kept = dict(
        quality.evaluate_quality(make_documents_df(spark, rows), labels_df)
        .select("doc_id", "kept")
        .collect()
    )
    assert all(is_kept[doc_id] == bool(label) for doc_id, label in labels[:1200])
    # 48 positive labels are too few to certify a threshold for the pooled stratum, so all its documents are kept.
    assert all(is_kept[doc_id] for doc_id, _ in labels[1200:])


def test_query_separates_good_and_bad_documents(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    results = (
        queries.quality_verdicts(spark, medium_data)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in results if row.quality]) >= 0.98
    assert np.mean([row.kept for row in results if not row.quality]) <= 0.15


def test_filter_matches_reference_calibration_and_meets_held_out_risk_bound(spark):
    rng, risk, error = random.Random(0), 0.05, 0.05
    is_good = [rng.random() < 0.7 for _ in range(3000)]
    symbol_counts = [
        int(rng.expovariate(1 / (3 + 3 * (i % 2)))) + (0 if good else 8)
        for i, good in enumerate(is_good)
    ]
    rows = [
        (i, f"{random_prose(rng, 40)} {'#' * count}", "ab"[i % 2])
        for i, count in enumerate(symbol_counts)
    ]
    calibration_ids = range(2000)
    held_out_ids = range(2000, 3000)
    docs = make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(
        [(i, int(is_good[i])) for i in calibration_ids], LABEL_SCHEMA
    )
    failed_levels_df = quality.compute_quality_signals(docs).select(
        "doc_id", *[rule.first_failed_level() for rule in quality.RULES]
    )
    first_failed_levels = {row[0]: min(row[1:]) for row in failed_levels_df.collect()}

    def reference_level(stratum):
        good_levels, bad_levels = (
            [
                first_failed_levels[i]
                for i in calibration_ids[stratum::2]
                if is_good[i] == label
            ]
            for label in (1, 0)
        )
        net_gains = [0]
        for level in range(1, quality.LEVELS + 1):
            false_rejects, true_rejects = (
                sum(x <= level for x in group) for group in (good_levels, bad_levels)
            )
            p_value = sum(
                math.comb(len(good_levels), k)
                * risk**k
                * (1 - risk) ** (len(good_levels) - k)
                for k in range(false_rejects + 1)
            )
            # Bonferroni correction across the two strata and the pooled stratum.
            if p_value > error / 3:
                break
            net_gains.append(true_rejects - false_rejects)
        return net_gains.index(max(net_gains))

    levels = [reference_level(0), reference_level(1)]
    is_kept = dict(
        quality.evaluate_quality(docs, labels_df, risk=risk, error=error)
        .select("doc_id", "kept")
        .collect()
    )
    assert levels[0] > levels[1] > 0 and is_kept == {
        i: first_failed_levels[i] > levels[i % 2] for i in first_failed_levels
    }
    assert np.mean([not is_kept[i] for i in held_out_ids if is_good[i]]) <= risk


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(
            make_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )
