"""Check secret patterns against reference regexes and evaluate the Markov models on held-out strings."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from postflow.llm import queries, secret_scan
from tests.llm.support import (
    write_data_folder,
    make_documents_df,
    edge_case_rows,
    random_prose,
    uses_python_udf,
    load_sample_rows,
)
from tests.support import assert_rows_equal

# Fake credential fragments, concatenated at random to build test inputs.
FRAGMENTS = [
    *"=: \"'.x\n😀",
    "Token",
    "API_KEY",
    "paſswd",
    "secret",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
]

RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_report(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_patterns_match_reference_regexes(spark, small_data, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(80))) for _ in range(1500)]
    texts += ["token=token: abcdefg", "😀 token=abcdefg " * 3000]
    rows = [
        *enumerate(texts, 20_000),
        *edge_case_rows(),
        *load_sample_rows(spark, small_data),
    ]
    actual_df = queries.secret_spans(spark, write_data_folder(spark, tmp_path, rows))
    assert not uses_python_udf(actual_df)
    assert_rows_equal(
        actual_df.drop("spans"), [(row[0], *reference_report(row[1])) for row in rows]
    )


def test_distinguishes_held_out_keys_from_identifiers(spark):
    rng = random.Random(0)
    corpus_df = make_documents_df(
        spark, [(i, random_prose(rng, 100)) for i in range(200)]
    )
    model = secret_scan.RandomnessModel.fit(
        secret_scan.generate_labelled_samples(corpus_df)
    )
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        secret_scan.ALPHABET,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    formatters = [
        lambda text: text.title().replace(" ", ""),
        lambda text: text.replace(" ", "_").upper(),
        lambda text: text.replace(" ", "/") + "-2024",
    ]
    identifiers = [formatter(random_prose(rng, 7)) for formatter in formatters * 100]
    scanned_df = secret_scan.scan_secrets(
        make_documents_df(
            spark,
            [(i, f"é {candidate} é") for i, candidate in enumerate(keys + identifiers)],
        ),
        model,
    )
    is_redacted = np.array(
        [
            row.redacted == "é [SECRET] é"
            for row in scanned_df.orderBy("doc_id").collect()
        ]
    )
    assert is_redacted[:300].mean() >= 0.99 and is_redacted[300:].mean() <= 0.01


def test_untrained_model_redacts_only_pattern_matches(spark):
    model = secret_scan.RandomnessModel.fit(
        secret_scan.generate_labelled_samples(make_documents_df(spark, []))
    )
    assert secret_scan.scan_secrets(make_documents_df(spark, []), model).collect() == []
    # Fake credentials.
    docs = make_documents_df(
        spark, [(1, f"a token = {'0a' * 20} b Zq8Xv3Kp1Lm9Wc4Rt7Yb2N"), (2, None)]
    )
    assert_rows_equal(
        secret_scan.scan_secrets(docs, model).select("redacted"),
        [("a [SECRET] b Zq8Xv3Kp1Lm9Wc4Rt7Yb2N",), (None,)],
    )


@pytest.mark.parametrize("min_random_chars", [8, 20, 30])
def test_random_spans_match_reference_markov_models(spark, min_random_chars):
    # Synthetic keys and identifiers.
    rng = random.Random(0)

    def generate_sample(is_random):
        key = "".join(rng.choices(secret_scan.ALPHABET, k=rng.randint(6, 40)))
        return (
            key if is_random else random_prose(rng, rng.randint(1, 7)).replace(" ", "_")
        )

    samples = [
        (generate_sample(is_random), is_random) for is_random in [False, True] * 1000
    ]
    transition_counts = Counter(
        (label, *transition)
        for text, label in samples
        for transition in pairwise("^" + text)
    )
    state_counts = Counter(
        (label, prev_char) for text, label in samples for prev_char in "^" + text[:-1]
    )

    def transition_prob(label, prev_char, next_char):
        return (transition_counts[label, prev_char, next_char] + 0.5) / (
            state_counts[label, prev_char] + secret_scan.NUM_STATES / 2
        )

    def log_ratio(transition):
        p_text = transition_prob(False, *transition)
        p_key = transition_prob(True, *transition)
        return round(
            math.log((0.97 * p_key + 0.03 * p_text) / (0.97 * p_text + 0.03 * p_key)), 3
        )

    # Halfway between two possible scores, so floating-point summation order cannot affect the result.
    threshold = 12.0005
    texts = [
        " é ".join(generate_sample(rng.random() < 0.5) for _ in range(8))
        for _ in range(100)
    ]
    expected = [
        (i, match.start(), match.end())
        for i, text in enumerate(texts)
        for match in re.finditer(r"[^ é]+", text)
        if len(match[0]) >= min_random_chars
        and sum(map(log_ratio, pairwise("^" + match[0]))) >= threshold
    ]
    model = secret_scan.RandomnessModel.fit(
        spark.createDataFrame(samples, "text string, is_random boolean")
    )
    scanned_df = secret_scan.scan_secrets(
        make_documents_df(spark, list(enumerate(texts))),
        model,
        threshold,
        min_random_chars,
    )
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "inline(spans)").select(
            "doc_id", "start", "end"
        ),
        expected,
    )
