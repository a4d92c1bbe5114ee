"""Train a language model on a corpus and score texts with it.

The vocabulary is a table of exact counts that grows with the corpus. The ``maxent`` weights are
trained by iterative parameter mixing (McDonald, Hall and Mann, 2010): in each round, every task
runs gradient updates on its partition, starting from the shared weights, and Spark merges the
deltas. A weight row's step size decays with its update count, so each delta is first rescaled to its
gradient sum, and the total is applied with the step size a single task would have used. The model thus
learns about as much from many tasks as from one. All rounds together make up one epoch.

Words are split on ASCII whitespace, with A-Z lowercased, and are identified by a 64-bit
hash. An end token is appended to each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import (
    sizes_to_offsets,
    combine_partial_counts,
    flatten_bytes,
    list_array,
    map_slices,
    iter_slices,
    sums,
    tally,
)
from postflow.llm.maxent import (
    NUM_SUFFIX_BUCKETS,
    DEDICATED_SLOTS,
    PRIOR_UPDATES,
    SLOTS,
    WIDTH,
    MaxEnt,
    hash_tokens,
)
from postflow.plans.materialize import materialize, collect_aggregates
from postflow.plans.reduce import get_top_n_per_group

# Counts are broadcast for words that occur at least once per this many tokens, which also caps
# the number of broadcast entries at this value. Rarer words are looked up with a join.
COMMON_TOKEN_INVERSE_RATE = 1 << 23

BLOCK_ROWS = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has ``token`` and ``uses``; ``parameters`` are ``MaxEnt`` arguments."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    parameters: dict[str, np.ndarray]


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, counts in combine_partial_counts(
        tally(hash_tokens(batch.column("text"))[0]) for batch in iter_slices(batches)
    ):
        yield pa.record_batch({"token": tokens.view(np.int64), "uses": counts})


def _build_leaves(vocabulary: DataFrame, word_levels: int) -> dict[str, np.ndarray]:
    """Assign dedicated leaves to frequent tokens and compute each leaf's add-one count.

    Each suffix bucket also counts one unknown word.
    """
    by_frequency = [F.desc("uses"), F.col("token")]
    leaves_per_slot = WIDTH**word_levels
    top_tokens = vocabulary.orderBy(*by_frequency).limit(DEDICATED_SLOTS).toArrow()
    tail_df = vocabulary.where(~F.col("token").isin(top_tokens["token"].to_pylist()))
    tail_df = tail_df.withColumn(
        "first_leaf",
        (DEDICATED_SLOTS + F.pmod("token", F.lit(NUM_SUFFIX_BUCKETS)))
        * leaves_per_slot,
    )
    ranked = get_top_n_per_group(
        tail_df, ["first_leaf"], by_frequency, leaves_per_slot - 1
    ).toArrow()
    first_leaves, ranks, counts = (
        ranked[name].to_numpy() for name in ("first_leaf", "rank_no", "uses")
    )

    masses = np.zeros(SLOTS * leaves_per_slot)
    masses[DEDICATED_SLOTS * leaves_per_slot :: leaves_per_slot] = 1
    for first_leaf, mass in (
        tail_df.groupBy("first_leaf").agg(F.sum(F.col("uses") + 1)).collect()
    ):
        masses[first_leaf] += mass
    np.subtract.at(masses, first_leaves, counts + 1)
    dedicated_leaves = np.concatenate(
        [np.arange(len(top_tokens)) * leaves_per_slot, first_leaves + ranks]
    )
    masses[dedicated_leaves] = (
        np.concatenate([top_tokens["uses"].to_numpy(), counts]) + 1
    )
    dedicated_tokens = np.concatenate(
        [top_tokens["token"].to_numpy(), ranked["token"].to_numpy()]
    ).view(np.uint64)
    return {
        "own_tokens": dedicated_tokens,
        "own_leaves": dedicated_leaves,
        "masses": masses,
    }


def _sum_block_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the update counts and scaled weight deltas for each row of each block."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        deltas = (
            flatten_bytes(batch.column("changes"))[0]
            .view(np.float16)
            .reshape(-1, BLOCK_ROWS, WIDTH)
        )
        update_counts, scales = (
            flatten_bytes(batch.column(name))[0]
            .view(np.float32)
            .reshape(-1, BLOCK_ROWS, 1)
            for name in ("updates", "scales")
        )
        for block, delta, count, scale in zip(
            batch.column("block").to_pylist(), deltas, update_counts, scales
        ):
            totals[block] = totals.get(block, 0.0) + np.hstack(
                [count, delta * scale]
            ).astype(np.float64)
    for block, total in totals.items():
        yield pa.record_batch(
            {
                "block": pa.array([block], pa.int32()),
                "total": [total.astype(np.float32).tobytes()],
            }
        )


def _train_round(
    texts_df: DataFrame, parameters: dict[str, np.ndarray], update_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one training round and return the new weights and each row's cumulative update count."""
    state_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (parameters, update_counts)
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_params, initial_counts = state_broadcast.value
        model = MaxEnt(
            **{**initial_params, "weights": initial_params["weights"].copy()}
        )
        local_counts = initial_counts.copy()
        for batch in iter_slices(batches):
            model.learn(*hash_tokens(batch.column("text")), local_counts)
        deltas = (
            (model.weights - initial_params["weights"])
            .astype(np.float16)
            .reshape(-1, BLOCK_ROWS * WIDTH)
        )
        counts, scales = np.float32(
            [local_counts - initial_counts, local_counts + PRIOR_UPDATES]
        ).reshape(2, -1, BLOCK_ROWS)
        updated_blocks = np.flatnonzero(counts.any(axis=1)).astype(np.int32)
        serialized = [
            pa.array(map(bytes, rows[updated_blocks]), pa.binary())
            for rows in (deltas, counts, scales)
        ]
        yield pa.record_batch(
            [pa.array(updated_blocks), *serialized],
            names=["block", "changes", "updates", "scales"],
        )

    deltas_df = texts_df.mapInArrow(
        train_partition, "block int, changes binary, updates binary, scales binary"
    )
    block_sums = (
        deltas_df.repartition("block")
        .mapInArrow(_sum_block_updates, "block int, total binary")
        .toArrow()
    )
    state_broadcast.unpersist()
    totals = np.zeros(
        (len(update_counts) // BLOCK_ROWS, BLOCK_ROWS, 1 + WIDTH), np.float32
    )
    raw_bytes, _ = flatten_bytes(block_sums.column("total").combine_chunks())
    totals[block_sums.column("block").to_numpy()] = raw_bytes.view(np.float32).reshape(
        -1, *totals.shape[1:]
    )
    counts, scaled_deltas = np.hsplit(totals.reshape(len(update_counts), -1), [1])
    update_counts = update_counts + counts.ravel()
    return (
        parameters["weights"]
        + np.float32(scaled_deltas / (update_counts + PRIOR_UPDATES)[:, None]),
        update_counts,
    )


def train(
    docs: DataFrame, rounds: int = 2, hash_bits: int = 17, word_levels: int = 1
) -> LanguageModel:
    """Train a model on ``text``, treating nulls as empty. The weights have shape ``(2 ** hash_bits, 16)``.

    The model predicts ``128 * 16 ** word_levels`` individual words from context, the most frequent in
    the corpus and in each suffix bucket, at the cost of one softmax per level. For other words it predicts
    only the suffix bucket. Counts are exact, but the weights depend on how the input is partitioned.
    Rows are not deduplicated. On empty input the model is uniform over the unknown words.
    """
    texts_df = docs.select("text")
    counts_df = (
        texts_df.mapInArrow(_count_tokens, "token long, uses long")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
    )
    vocabulary = materialize(counts_df, "lm-vocabulary")
    vocab_stats = collect_aggregates(
        vocabulary, tokens=F.coalesce(F.sum("uses"), F.lit(0)), distinct=F.count("*")
    )
    weights = np.zeros((1 << hash_bits, WIDTH), np.float32)
    parameters = {**_build_leaves(vocabulary, word_levels), "weights": weights}
    update_counts = np.zeros(1 << hash_bits)
    for round_idx in range(rounds):
        shard_df = texts_df.where(
            F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx
        )
        weights, update_counts = _train_round(shard_df, parameters, update_counts)
        parameters = {**parameters, "weights": weights}
    return LanguageModel(
        vocabulary, vocab_stats.tokens, vocab_stats.distinct, parameters
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    common_one_in: int = COMMON_TOKEN_INVERSE_RATE,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` under the add-one
    unigram model. A null text is treated as empty and has only the end token. Texts are never truncated,
    duplicate rows are preserved, and empty input produces empty output. ``common_one_in`` trades
    broadcast size against shuffle size and does not affect the results.
    """
    is_common = F.col("uses") >= model.n_tokens / common_one_in
    common_vocab = model.vocabulary.where(is_common).toArrow()
    state_broadcast = docs.sparkSession.sparkContext.broadcast(
        {
            "parameters": model.parameters,
            "tokens": common_vocab.column("token").to_numpy(),
            "logs": np.log10(common_vocab.column("uses").to_numpy() + 1.0),
        }
    )

    def score_batch(texts: pa.Array) -> list:
        state = state_broadcast.value
        if "index" not in state:
            state.update(
                index=pd.Index(state["tokens"]),
                model=MaxEnt(**state["parameters"]),
                logs=np.append(state["logs"], 0.0),
            )
        tokens, offsets = hash_tokens(texts)
        vocab_idx = state["index"].get_indexer(tokens.view(np.int64))
        rare_tokens = list_array(
            tokens[vocab_idx < 0].view(np.int64),
            sizes_to_offsets(sums(vocab_idx < 0, offsets)),
        )
        log_factors = sums(
            state["model"].log_leaf_factors(tokens, offsets), offsets
        ) / math.log(10)
        return [
            np.diff(offsets),
            sums(state["logs"][vocab_idx], offsets),
            log_factors,
            rare_tokens,
        ]

    packed_df = docs.select(
        F.struct(*[f"`{name}`" for name in keep]).alias("kept"), "text"
    )
    partial_scores_df = map_slices(
        packed_df,
        ["kept"],
        "n_tokens long, common_logs double, factors double, rare array<long>",
        score_batch,
    )
    partial_scores_df = materialize(
        partial_scores_df.select(
            "*",
            F.size("rare").alias("n_rare"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "lm-scores",
    )
    rare_df = partial_scores_df.select("row", F.explode("rare").alias("token")).join(
        model.vocabulary.where(~is_common), "token"
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("uses") + 1)).alias("rare_logs"),
    )

    log_count_sum = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    log_prob = log_count_sum + F.col("factors")
    metrics = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_tokens")
        - F.col("n_rare")
        + F.coalesce("rare_known", F.lit(0)),
        "base_score": log_count_sum
        - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1),
        "score": log_prob,
        "perplexity": F.pow(10.0, -log_prob / F.col("n_tokens")),
    }
    passthrough_cols = [
        F.col("kept")[name].alias(name) for name in keep if name.lower() not in metrics
    ]
    return partial_scores_df.join(rare_df, "row", "left").select(
        *passthrough_cols, *[expr.alias(name) for name, expr in metrics.items()]
    )
