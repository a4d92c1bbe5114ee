"""Credential detection by pattern matching and randomness scoring.

Patterns match assignments to names such as ``token``, access keys and long hexadecimal strings.
Any other long run of key-like characters is scored by two first-order Markov models, one for
random strings and one for ordinary identifiers, and is flagged as a secret if the log-likelihood
ratio favours the first. Text is processed only with built-in Spark functions.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.binding import let
from postflow.llm import spans
from postflow.llm.batches import text_or_empty
from postflow.plans.barrier import with_pushdown_barrier

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}+"
MIN_ACCESS_CHARS = 20
HEX_PATTERN = r"[0-9a-f]{24,}+"

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
KEY_CHAR = r"[A-Za-z0-9+/_=-]"
MIN_RANDOM_CHARS = 20

# State 0 represents the start of a string and any character outside the alphabet.
NUM_STATES = len(ALPHABET) + 1
# Each model is interpolated with the other by this weight, which bounds the score of any one transition.
SMOOTHING_WEIGHT = 0.03
REPLACEMENT = "[SECRET]"


def _encode_transitions(value: Column) -> Column:
    """Encode each (previous character, current character) transition as one integer."""
    states_expr = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(ALPHABET), char)
    )
    return let(
        states_expr,
        lambda states: F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * NUM_STATES
            + state,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, in nats, of random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model from transition counts in ``samples``, which has ``text`` and the label ``is_random``.

        Null and empty samples are ignored. If either class has no samples, all log ratios are zero.
        """
        valid_samples = samples.filter(
            F.col("is_random").isNotNull() & (F.length("text") > 0)
        )
        transitions = valid_samples.select(
            F.col("is_random").cast("int").alias("label"),
            F.explode(_encode_transitions(F.col("text"))).alias("step"),
        )
        counts = np.zeros((2, NUM_STATES, NUM_STATES))
        for label, transition, count in (
            transitions.groupBy("label", "step").count().collect()
        ):
            counts[label].flat[transition] = count
        if not counts.sum(axis=(1, 2)).all():
            return cls((0.0,) * NUM_STATES**2)
        ordinary, random = (counts + 0.5) / (counts + 0.5).sum(axis=2, keepdims=True)
        ratios = (random + SMOOTHING_WEIGHT * (ordinary - random)) / (
            ordinary + SMOOTHING_WEIGHT * (random - ordinary)
        )
        return cls(tuple(np.log(ratios).round(3).ravel().tolist()))

    def log_ratio(self, value: Column) -> Column:
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _encode_transitions(value),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def generate_labelled_samples(docs: DataFrame, max_samples: int = 20_000) -> DataFrame:
    """Generate up to ``max_samples`` synthetic training samples per label from an unlabelled corpus.

    Ordinary samples join adjacent words of the corpus in common identifier styles, so the model
    covers the corpus's languages. Random samples are digests of the same phrases in common key
    encodings. The words come from about one document per twenty samples.
    """
    sampling_modulus = max(1, 20 * docs.count() // max_samples)
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(sampling_modulus)) == 0
    )
    words_expr = F.regexp_extract_all(
        text_or_empty(),
        F.lit(rf"(?<!{KEY_CHAR})[A-Za-z]{{2,{MIN_RANDOM_CHARS - 1}}}+(?!{KEY_CHAR})"),
        0,
    )
    word_groups = let(
        words_expr,
        lambda words: F.filter(
            F.transform(words, lambda _, i: F.slice(words, i + 1, 3)),
            lambda _, i: i % 3 == 0,
        ),
    )
    phrases = sampled_docs.select(F.explode(word_groups).alias("words")).select(
        F.lower(F.array_join("words", " ")).alias("phrase")
    )
    phrases = (
        phrases.distinct()
        .select("phrase", F.xxhash64("phrase").alias("draw"))
        .orderBy("draw")
        .limit(max_samples)
    )

    phrase = F.col("phrase")
    phrase_hash = F.col("draw")
    numeric_suffix = F.pmod(phrase_hash, F.lit(10**7)).cast("string")
    identifiers = [
        F.translate(F.initcap(phrase), " ", ""),
        F.translate(phrase, " ", ""),
        F.translate(phrase, " ", "_"),
        F.translate(phrase, " ", "/"),
        F.upper(F.translate(phrase, " ", "_")),
        F.upper(F.translate(phrase, " ", "")),
        F.concat_ws("-", F.translate(phrase, " ", "-"), numeric_suffix),
    ]
    digest = F.sha2(phrase, 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 40)
    base36 = F.concat(
        *[F.conv(F.substring(digest, start, 15), 16, 36) for start in (1, 16, 31)]
    )
    keys = [
        base64,
        F.translate(base64, "+/", "-_"),
        F.translate(base64, "+/", ""),
        base36,
        F.lower(base36),
        F.substring(digest, 1, 32),
    ]

    def build_sample(styles: list[Column], is_random: bool) -> Column:
        style = F.array(*styles)[F.pmod(F.hash(phrase_hash), F.lit(len(styles)))]
        return F.struct(style.alias("text"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(F.array(build_sample(identifiers, False), build_sample(keys, True)))
    )


def _build_key_run_pattern(min_chars: int) -> str:
    return rf"(?<!{KEY_CHAR}){KEY_CHAR}{{{min_chars},}}+"


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float = 12.0,
    min_random_chars: int = MIN_RANDOM_CHARS,
) -> Column:
    """Return the secret spans in a non-null text, sorted by position and then in the order of ``KINDS``.

    The model scores every run of at least ``min_random_chars`` key-like characters. A shorter key
    gives less evidence, and lowering the threshold also scores ordinary long words. A run that
    is contained in a pattern match is not reported again as ``random``.
    """

    def has_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 1))
            >= MIN_ASSIGNED_CHARS
        )

    def is_random(candidate: Column) -> Column:
        return model.log_ratio(candidate) >= min_log_ratio

    def detect_spans(has_key_run: Column) -> Column:
        pattern_spans = F.concat(
            spans.find(
                text,
                "assign",
                ASSIGNMENT_PATTERN,
                has_min_length,
                text.contains("=") | text.contains(":"),
            ),
            spans.find(text, "access", ACCESS_KEY_PATTERN, only_if=has_key_run),
            spans.find(text, "hex", HEX_PATTERN, only_if=has_key_run),
        )
        return spans.append_uncovered_spans(
            pattern_spans,
            spans.find(
                text,
                "random",
                _build_key_run_pattern(min_random_chars),
                is_random,
                has_key_run,
            ),
        )

    has_key_run_expr = text.rlike(
        _build_key_run_pattern(min(min_random_chars, MIN_ACCESS_CHARS))
    )
    secret_spans = spans.with_replacement(
        let(has_key_run_expr, detect_spans), lambda _: F.lit(REPLACEMENT)
    )
    sortable_spans = F.transform(
        secret_spans,
        lambda span: F.struct(
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span.alias("span"),
        ),
    )
    return F.sort_array(sortable_spans)["span"]


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 12.0,
    min_random_chars: int = MIN_RANDOM_CHARS,
) -> DataFrame:
    """Add two columns to the documents: the ``spans`` from ``find_secret_spans`` and the ``redacted`` text.

    Existing columns with those names are replaced. A null text has no spans and stays null. Texts are
    never truncated, duplicate rows are preserved, and empty input produces no rows.
    """
    secrets = find_secret_spans(text_or_empty(), model, min_log_ratio, min_random_chars)
    spans_df = with_pushdown_barrier(docs.drop("spans", "redacted"), "spans", secrets)
    return spans_df.withColumn("redacted", spans.redact(F.col("text"), F.col("spans")))
