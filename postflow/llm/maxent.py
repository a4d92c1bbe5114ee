"""NumPy implementation of a hashed maximum-entropy language model.

Every word maps to one of ``WIDTH * WIDTH`` slots: frequent words get a dedicated slot, and the rest
are bucketed by suffix. The slots form ``WIDTH`` classes. Each suffix bucket is a subtree with branching
factor ``WIDTH``, with a leaf for each of its most frequent words and one shared leaf for the rest:

    P(word | history) = P(class | history) * P(slot | class, history) * ... * P(word | leaf)

Every factor but the last is a softmax over ``WIDTH`` outcomes. Its logits are the outcome's log
frequency plus one weight row per feature of the history, selected by feature hashing
(Mikolov et al., 2011). The last factor is the word's fraction of its leaf's add-one counts. With all
weights zero, this reduces to the add-one unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from postflow.llm.words import GOLDEN_GAMMA, LOWERCASE_MAP, TokenizedTexts, mix64

WIDTH = 16
SLOT_LEVELS = 2
SLOTS = WIDTH**SLOT_LEVELS
NUM_SUFFIX_BUCKETS = 128
DEDICATED_SLOTS = SLOTS - NUM_SUFFIX_BUCKETS

# Nodes below the slot level see few tokens, so they use only this many of the coarsest features.
FEATURES_BELOW_SLOTS = 1

# Marks the end of every text, and also pads the history before its first word.
END_TOKEN = np.uint64(0)

BATCH_TOKENS = 4096
# After n updates, a weight row's step size is LEARNING_RATE / (n + PRIOR_UPDATES).
LEARNING_RATE = 4.0
PRIOR_UPDATES = 150.0


class Softmax(NamedTuple):
    """One level's output: indices of ``tokens``, weight ``rows``, ``probabilities`` and true ``outcomes``."""

    tokens: np.ndarray
    rows: np.ndarray
    probabilities: np.ndarray
    outcomes: np.ndarray


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, returning a flat token array and per-text offsets.

    A word's token is its hash, with a hash of its last two bytes in the lowest bits.
    """
    words = TokenizedTexts(texts, LOWERCASE_MAP)
    suffixes = (
        words.data[words.ends - 2].astype(np.uint64) << np.uint64(8)
        | words.data[words.ends - 1]
    )
    tokens = words.hashes() * np.uint64(NUM_SUFFIX_BUCKETS) + (
        suffixes * GOLDEN_GAMMA >> np.uint64(32)
    ) % np.uint64(NUM_SUFFIX_BUCKETS)
    return np.insert(tokens, words.bounds[1:], END_TOKEN), words.bounds + np.arange(
        len(words.bounds)
    )


def _lag_values(values: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Shift ``values`` by ``lag`` tokens within each text, padding with the end token's value."""
    lagged = np.roll(values, lag)
    for position in range(lag):
        lagged[(offsets[:-1] + position)[np.diff(offsets) > position]] = values[-1]
    return lagged


class MaxEnt:
    """Hierarchical softmax model with feature-hashed ``weights``.

    ``own_tokens`` map to the dedicated leaves ``own_leaves``, and ``masses`` holds every leaf's count.
    All slots have the same number of leaves; the first is shared by words without a dedicated leaf.
    """

    def __init__(
        self,
        own_tokens: np.ndarray,
        own_leaves: np.ndarray,
        masses: np.ndarray,
        weights: np.ndarray,
    ):
        self.own_tokens = pd.Index(own_tokens)
        self.own_leaves = np.append(own_leaves, 0)
        self.weights = weights
        self.shift = np.uint64(64 - (len(weights).bit_length() - 1))
        self.slot_leaves = len(masses) // SLOTS
        self.log_masses = np.log(np.maximum(masses, 1e-30))
        self.biases: list[np.ndarray] = []
        while len(masses) > 1:
            siblings = masses.reshape(-1, WIDTH)
            masses = siblings.sum(axis=1)
            priors = siblings / np.maximum(masses, 1)[:, None]
            self.biases.insert(0, np.log(np.maximum(priors, 1e-30)).astype(np.float32))

    def leaves(self, tokens: np.ndarray) -> np.ndarray:
        dedicated_idx = self.own_tokens.get_indexer(tokens)
        suffix_slots = DEDICATED_SLOTS + (tokens % np.uint64(NUM_SUFFIX_BUCKETS)).view(
            np.int64
        )
        return np.where(
            dedicated_idx >= 0,
            self.own_leaves[dedicated_idx],
            suffix_slots * self.slot_leaves,
        )

    def features(
        self, tokens: np.ndarray, leaves: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Hash each token's context: slots at lag 1 and 2 (skip-gram), previous word and previous bigram."""
        token_lag1 = _lag_values(tokens, offsets, 1)
        token_lag2 = _lag_values(tokens, offsets, 2)
        slots = leaves // self.slot_leaves
        slot_lag1, slot_lag2 = (
            _lag_values(slots, offsets, lag).view(np.uint64) for lag in (1, 2)
        )
        bigram = (token_lag1 + GOLDEN_GAMMA) * GOLDEN_GAMMA + token_lag2
        return mix64(
            np.stack(
                [
                    slot_lag1,
                    slot_lag2 + np.uint64(SLOTS),
                    token_lag1 + np.uint64(2 * SLOTS),
                    bigram,
                ]
            )
        )

    def _softmaxes(self, features: np.ndarray, leaves: np.ndarray) -> Iterator[Softmax]:
        """Yield one softmax per tree level, from the classes down, over the tokens that reach that level."""
        hashed = (features >> self.shift).view(np.int64)
        token_idx = np.arange(len(leaves))
        node_offset = 0
        for level, biases in enumerate(self.biases):
            if level == SLOT_LEVELS:
                token_idx = np.flatnonzero(leaves >= DEDICATED_SLOTS * self.slot_leaves)
                hashed = hashed[:FEATURES_BELOW_SLOTS, token_idx]
                leaves = leaves[token_idx]
            nodes, outcomes = np.divmod(
                leaves // WIDTH ** (len(self.biases) - 1 - level), WIDTH
            )
            rows = (hashed + (node_offset + nodes)) & (len(self.weights) - 1)
            node_offset += len(biases)
            logits = biases.take(nodes, axis=0)
            for feature_rows in rows:
                logits += self.weights.take(feature_rows, axis=0)
            probs = np.exp(np.minimum(logits, 60, out=logits), out=logits)
            probs *= (1 / np.einsum("ij->i", probs))[:, None]
            yield Softmax(token_idx, rows, probs, outcomes)

    def log_leaf_factors(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``log P(word | history)`` minus the log of the word's add-one count, for each token."""
        leaves = self.leaves(tokens)
        features = self.features(tokens, leaves, offsets)
        log_factors = -self.log_masses[leaves]
        for start in range(0, len(tokens), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            for token_idx, _, probs, outcomes in self._softmaxes(
                features[:, batch], leaves[batch]
            ):
                target_probs = probs[np.arange(len(token_idx)), outcomes]
                log_factors[start + token_idx] += np.log(
                    np.maximum(target_probs, 1e-37)
                )
        return log_factors

    def learn(
        self, tokens: np.ndarray, offsets: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Run one pass of mini-batch gradient ascent, incrementing the per-row ``update_counts`` in place.

        Mini-batches are strided so that a single repetitive text cannot fill a batch.
        """
        leaves = self.leaves(tokens)
        features = self.features(tokens, leaves, offsets)
        num_batches = len(tokens) // BATCH_TOKENS + 1
        # Adding pairs of weights as complex numbers halves the number of scatter writes.
        weight_pairs = self.weights.view(np.complex64).ravel()
        columns = np.arange(WIDTH // 2)
        for start in range(num_batches):
            batch = slice(start, None, num_batches)
            for _, rows, gradients, outcomes in self._softmaxes(
                features[:, batch], leaves[batch]
            ):
                gradients[np.arange(len(outcomes)), outcomes] -= 1
                np.add.at(update_counts, rows.ravel(), 1.0)
                for feature_rows in rows:
                    steps = (
                        gradients
                        * np.float32(
                            -LEARNING_RATE
                            / (update_counts[feature_rows] + PRIOR_UPDATES)
                        )[:, None]
                    )
                    np.add.at(
                        weight_pairs,
                        (feature_rows[:, None] * len(columns) + columns).ravel(),
                        steps.view(np.complex64).ravel(),
                    )
