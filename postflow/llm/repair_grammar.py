"""Minimum-cost paths through an automaton for a batch of sequences, using a shared grammar.

Re-Pair replaces frequent pairs of adjacent symbols with rules. Every symbol has a min-plus transfer
matrix: the minimum cost between each pair of states while reading that symbol. A rule's matrix is
the product of its two children's matrices and is computed only once. Each rule also stores the
intermediate state of every minimum-cost path, so it acts as a rope that expands into the full path.

Ties are broken without comparing strings. Every matrix also ranks its paths from each state, and
among equal-cost paths through a rule, the one with the lower-ranked left half is chosen. This matches
the sort order of their audit texts, provided that a terminal's texts from each state are prefix-free.
"""

from __future__ import annotations

import numpy as np

from postflow.llm.batches import sizes_to_offsets

INFINITE_COST = 1 << 60


class Grammar:
    """A Re-Pair grammar over terminals whose ``cost`` and ``rank`` are indexed by ``[symbol, entry, exit]``."""

    def __init__(self, cost: np.ndarray, rank: np.ndarray):
        self.cost = cost.astype(np.int64)
        self.rank = rank.astype(np.int8)
        self.terminals, self.states = cost.shape[:2]
        self.halves = np.zeros((self.terminals, 2), np.int64)
        self.via = np.zeros(cost.shape, np.int8)

    def reduce(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Add rules until each sequence delimited by ``offsets`` is one symbol, and return those symbols.

        Once no pair repeats, the remaining symbols of each sequence are merged as a balanced tree.
        Sequences must be non-empty.
        """
        symbols = symbols.astype(np.int64)
        seq_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        while len(positions := np.flatnonzero(seq_ids[1:] == seq_ids[:-1])):
            pairs, pair_ids, counts = np.unique(
                symbols[positions] << 32 | symbols[positions + 1],
                return_inverse=True,
                return_counts=True,
            )
            selected = _select_non_overlapping(
                positions, _select_frequent_pairs(pairs, counts)[pair_ids]
            )
            rule_pair_ids, rules = np.unique(pair_ids[selected], return_inverse=True)
            symbols[positions[selected]] = len(self.cost) + rules
            self._add_rules(*np.divmod(pairs[rule_pair_ids], 1 << 32))
            symbols = np.delete(symbols, positions[selected] + 1)
            seq_ids = np.delete(seq_ids, positions[selected] + 1)
        return symbols

    def best_exits(
        self, symbols: np.ndarray, entry: int, exit_cost: np.ndarray
    ) -> np.ndarray:
        """Return the exit state of each symbol's minimum-cost path, including the per-state ``exit_cost``."""
        return _argmin_cost(
            self.cost[symbols, entry] + exit_cost, self.rank[symbols, entry], axis=1
        )

    def unfold(
        self, symbols: np.ndarray, entries: np.ndarray, exits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand the symbols into a flat array of terminals, with the entry and exit state of each."""
        while (is_rule := symbols >= self.terminals).any():
            rules, sizes = symbols[is_rule], is_rule + 1
            left_indices = sizes_to_offsets(sizes)[:-1][is_rule]
            mid_states = self.via[rules, entries[is_rule], exits[is_rule]]
            symbols, entries, exits = (
                np.repeat(column, sizes) for column in (symbols, entries, exits)
            )
            symbols[left_indices], symbols[left_indices + 1] = self.halves[rules].T
            exits[left_indices] = entries[left_indices + 1] = mid_states
        return symbols, entries, exits

    def _add_rules(self, left_ids: np.ndarray, right_ids: np.ndarray) -> None:
        # Indexed by rule, entry state, intermediate state and exit state.
        path_costs = (
            self.cost[left_ids][:, :, :, None] + self.cost[right_ids][:, None, :, :]
        )
        via = _argmin_cost(path_costs, self.rank[left_ids][:, :, :, None], axis=2)
        left_ranks = np.take_along_axis(self.rank[left_ids], via, axis=2).astype(
            np.int64
        )
        sort_keys = left_ranks * self.states + np.take_along_axis(
            self.rank[right_ids], via, axis=1
        )
        self.cost = np.concatenate(
            [self.cost, np.minimum(path_costs.min(axis=2), INFINITE_COST)]
        )
        self.rank = np.concatenate(
            [self.rank, compute_ranks(sort_keys).astype(np.int8)]
        )
        self.halves = np.concatenate(
            [self.halves, np.column_stack([left_ids, right_ids])]
        )
        self.via = np.concatenate([self.via, via.astype(np.int8)])


def compute_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each value along the last axis."""
    return values.argsort(axis=-1).argsort(axis=-1)


def _argmin_cost(costs: np.ndarray, rank: np.ndarray, axis: int) -> np.ndarray:
    is_min = costs == costs.min(axis=axis, keepdims=True)
    return np.where(is_min, rank, costs.shape[axis]).argmin(axis=axis)


def _select_frequent_pairs(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to replace in one pass. If no pair repeats, select all of them.

    Select the most frequent pair, plus those at least half as frequent that cannot overlap an
    already selected pair. Replacing these sequentially would produce the same rules.
    """
    is_selected = np.full(len(pairs), counts.max() == 1)
    left_ids = set()
    right_ids = set()
    frequent = np.flatnonzero(counts >= max(2, counts.max() / 2))
    for i in frequent[np.argsort(-counts[frequent], kind="stable")].tolist():
        left, right = divmod(int(pairs[i]), 1 << 32)
        if left not in right_ids and right not in left_ids:
            is_selected[i] = True
            left_ids.add(left)
            right_ids.add(right)
    return is_selected


def _select_non_overlapping(positions: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the indices selected by ``mask``, keeping every other one in a run of consecutive positions."""
    indices = np.flatnonzero(mask)
    candidates = positions[indices]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
    )
    return indices[(candidates - run_starts) % 2 == 0]
