"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Every rule has a sequence of cutoffs from lenient to strict, fixed before any label is seen. A
*level* selects the cutoff at the same index for every rule. For each stratum, levels are tested in
order on labelled good documents with an exact binomial test, until one fails. This fixed-sequence
testing spends the error budget only once, and the budget is split across strata with a Bonferroni
correction ("Learn then Test", Angelopoulos et al., 2021). All passing levels are then
simultaneously valid, so it is safe to choose the one with the fewest errors on the labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm import binomial
from postflow.llm.batches import map_slices, sums
from postflow.llm.words import CASE_SENSITIVE_MAP, GOLDEN_GAMMA, SPACE, TokenizedTexts
from postflow.plans.materialize import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LEVELS = 16

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document in which ``numerator / denominator`` is above the cutoff."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        return np.geomspace(self.lenient, self.strict, LEVELS).tolist()

    def first_failed_level(self) -> Column:
        """Return the first level a document fails (1-based), or ``LEVELS + 1`` if it passes every cutoff."""
        ratio = F.col(self.numerator) / F.greatest(F.col(self.denominator), F.lit(1))
        return (
            F.size(F.filter(F.lit(self.cutoffs()), lambda cutoff: ratio <= cutoff)) + 1
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 1.0, 0.01),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.3, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.7, 0.08),
    QualityRule("long_words", "word_chars", "n_words", 20.0, 7.0),
)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_hashes, ngram_starts, offsets = words.ngrams(REPEAT_WINDOW)
    keys = ngram_hashes + np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64) * GOLDEN_GAMMA, np.diff(offsets)
    )
    sorted_keys = np.sort(keys)
    repeat_starts = ngram_starts[
        np.isin(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for i in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + i] = True
    return sums(is_repeated, words.bounds)


def _compute_signals(texts: pa.Array) -> list:
    words = TokenizedTexts(texts, CASE_SENSITIVE_MAP)
    data, offsets = words.data, words.byte_bounds
    lines_per_text = [
        [line for line in (text or b"").split(b"\n") if line.strip()]
        for text in pc.cast(texts, pa.large_binary()).to_pylist()
    ]
    return [
        words.counts,
        sums((data != SPACE) & (data & 0xC0 != 0x80), offsets),
        sums(np.isin(np.arange(256), list(SYMBOLS))[data], offsets),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_per_text],
        sums((data >= ord("A")) & (data <= ord("Z")), offsets),
    ]


def compute_quality_signals(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, the ``SIGNALS`` and ``base_failed``. All signals are zero for null text.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by 8-grams that occur more than once
    in the text. The base rule rejects texts that are very short or highly repetitive.
    """
    signals = map_slices(
        docs, keep, ", ".join(f"{name} long" for name in SIGNALS), _compute_signals
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return signals.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def choose_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, error: float
) -> tuple[int, int, float]:
    """Return the best level for a stratum, its false rejection count, and an upper bound on that rate.

    ``good_counts[k]`` and ``bad_counts[k]`` count the labelled documents that first fail at level ``k``.
    Level 0 rejects nothing. Ties go to the most lenient level.
    """
    n_good = int(good_counts.sum())
    false_rejections = np.cumsum(good_counts)
    true_rejections = np.cumsum(bad_counts)
    max_valid_level = 0
    while (
        max_valid_level < LEVELS
        and binomial.binomial_cdf(
            int(false_rejections[max_valid_level + 1]), n_good, risk
        )
        <= error
    ):
        max_valid_level += 1
    level = int(np.argmax((true_rejections - false_rejections)[: max_valid_level + 1]))
    return (
        level,
        int(false_rejections[level]),
        (
            binomial.clopper_pearson_upper_bound(
                int(false_rejections[level]), n_good, error
            )
            if level
            else 0.0
        ),
    )


def calibrate(
    scored_docs: DataFrame, labels: DataFrame, risk: float, error: float
) -> DataFrame:
    """Choose a level for each stratum with enough labels, pooling the rest under a null stratum.

    ``scored_docs`` has ``doc_id``, ``stratum`` and ``failed_level``. The result has ``stratum``,
    ``level``, ``n_good``, ``n_false`` and ``risk_bound``. Each labelled id is counted once, using
    its row with the lowest ``failed_level``, and is treated as good if any of its labels is good.
    """
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("quality") > 0).alias("good"))
    )
    worst_rows = (
        scored_docs.groupBy("doc_id")
        .agg(F.min(F.struct("failed_level", "stratum")).alias("row"))
        .select("doc_id", "row.*")
    )
    levels = range(LEVELS + 2)

    def count_by_level(condition: Column) -> Column:
        return F.array(
            *[
                F.count_if(condition & (F.col("failed_level") == level))
                for level in levels
            ]
        )

    counts = worst_rows.join(doc_labels, "doc_id").groupBy("stratum")
    counts = counts.agg(
        F.count_if("good").alias("n_good"),
        count_by_level(F.col("good")).alias("good"),
        count_by_level(~F.col("good")).alias("bad"),
    )
    counts = materialize(counts, "quality-counts")

    def min_sample_size(error_budget: float) -> int:
        """Return twice the number of good documents needed to validate a level with no false rejections."""
        return 2 * math.ceil(math.log(error_budget) / math.log1p(-risk))

    stratum_error = error / (
        counts.filter(
            F.col("stratum").isNotNull() & (F.col("n_good") >= min_sample_size(error))
        ).count()
        + 1
    )
    pooled_counts = counts.groupBy(
        F.when(
            F.col("n_good") >= min_sample_size(stratum_error), F.col("stratum")
        ).alias("stratum")
    ).agg(
        F.sum("n_good").alias("n_good"),
        *[
            F.array(*[F.sum(F.col(name)[level]) for level in levels]).alias(name)
            for name in ("good", "bad")
        ],
    )

    def calibrate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histograms = zip(
                batch.column("good").to_pylist(), batch.column("bad").to_pylist()
            )
            results = zip(
                *[
                    choose_level(np.array(good), np.array(bad), risk, stratum_error)
                    for good, bad in histograms
                ]
            )
            columns = dict(
                zip(("level", "n_false", "risk_bound"), map(pa.array, results))
            )
            yield pa.record_batch(
                {
                    "stratum": batch.column("stratum"),
                    "n_good": batch.column("n_good"),
                    **columns,
                }
            )

    schema = "stratum string, n_good long, level long, n_false long, risk_bound double"
    return materialize(
        pooled_counts.mapInArrow(calibrate_batches, schema), "quality-levels"
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
    rules: tuple[QualityRule, ...] = RULES,
) -> DataFrame:
    """Return each document's quality signals, ``base_failed``, ``kept``, ``level`` and ``failed_rules``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); null labels are ignored.
    With probability ``1 - error``, the cutoffs reject at most a ``risk`` fraction of the good
    documents that pass the base rule, in all strata simultaneously. This assumes that labelled
    documents are an independent sample of their stratum.

    The null stratum and strata with too few labels are pooled, and the guarantee applies to the
    pool as a whole. If no level passes for the pool either, only the base rule applies.
    """
    stratified_docs = docs.select(
        "doc_id", "text", F.col(stratum).cast("string").alias("stratum")
    )
    signals = materialize(
        compute_quality_signals(stratified_docs, ("doc_id", "stratum")),
        "quality-signals",
    )
    scored_docs = signals.withColumn(
        "failed_level",
        F.array_min(F.array(*[rule.first_failed_level() for rule in rules])),
    )
    calibration = calibrate(
        scored_docs.filter(~F.col("base_failed")),
        labels.select("doc_id", "quality"),
        risk,
        error,
    )
    pooled_row = calibration.filter(F.col("stratum").isNull()).first()
    level = F.coalesce("level", F.lit(pooled_row["level"] if pooled_row else 0))
    failed_rules = F.array_compact(
        F.array(
            *[F.when(rule.first_failed_level() <= level, rule.name) for rule in rules]
        )
    )
    return scored_docs.join(
        calibration.select("stratum", "level"), "stratum", "left"
    ).select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~F.col("base_failed") & (F.col("failed_level") > level)).alias("kept"),
        "stratum",
        level.alias("level"),
        failed_rules.alias("failed_rules"),
    )
