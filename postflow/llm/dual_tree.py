"""Assign integer points to their nearest codebook entries using a dual k-d tree traversal.

A node pair is pruned when the minimum distance between its bounding boxes exceeds an upper bound on the
distance to another entry. A query node with one remaining candidate is assigned in bulk using its cached
count and sum. Per-point distances are computed only for leaves that still have multiple candidates.
All arithmetic is on integers, so the result is identical to a brute-force search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from postflow.llm.batches import sizes_to_offsets

LEAF_POINTS = 16


class TreeLevel(NamedTuple):
    """Nodes at one tree depth. The points of node ``i`` begin at offset ``starts[i]``."""

    starts: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


class Assignment(NamedTuple):
    """Nearest entry per point, point count and sum per entry, and the number of distances computed."""

    nearest: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    measured: int


class KdTree:
    """A balanced k-d tree that splits node ``i`` along its widest axis into ``2i`` and ``2i + 1``."""

    def __init__(self, points: np.ndarray, leaf_points: int):
        self.points = points
        self.order = np.arange(len(points))
        self.levels = [self._level(0)]
        while (level := self.levels[-1]).counts.max() > leaf_points:
            widths = level.high - level.low
            nodes = np.repeat(np.arange(len(widths)), level.counts)
            split_axes = widths.argmax(axis=1)[nodes]
            axis_offsets = (
                self.points[np.arange(len(nodes)), split_axes]
                - level.low[nodes, split_axes]
            )
            sort_order = np.argsort(nodes * (widths.max() + 1) + axis_offsets)
            self.points, self.order = self.points[sort_order], self.order[sort_order]
            self.levels.append(self._level(len(self.levels)))

    def _level(self, depth: int) -> TreeLevel:
        offsets = np.arange(2**depth + 1) * len(self.points) >> depth
        aggregates = (
            ufunc.reduceat(self.points, offsets[:-1])
            for ufunc in (np.minimum, np.maximum, np.add)
        )
        return TreeLevel(offsets[:-1], np.diff(offsets), *aggregates)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _get_point_indices(level: TreeLevel, nodes: np.ndarray) -> np.ndarray:
    """Return the indices of the points in ``nodes``, concatenated in node order."""
    counts = level.counts[nodes]
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(
        level.starts[nodes] - offsets[:-1], counts
    )


def _min_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the group minimum for each value."""
    minima = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, groups, values)
    return minima[groups]


def _nearest_per_group(
    distances: np.ndarray, entries: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return the nearest entry in each row's group, breaking ties by lowest index."""
    is_closest = distances == _min_per_group(distances, groups)
    return _min_per_group(np.where(is_closest, entries, np.iinfo(np.int64).max), groups)


def _expand_to_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: TreeLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Expand node pairs by replacing each of ``nodes`` with its non-empty children."""
    children = (2 * nodes[:, None] + np.arange(2)).ravel()
    is_nonempty = child_level.counts[children] > 0
    return children[is_nonempty], np.repeat(paired_nodes, 2)[is_nonempty]


def _passes_distance_bound(
    level: TreeLevel,
    nodes: np.ndarray,
    codebook_level: TreeLevel,
    codebook_nodes: np.ndarray,
) -> np.ndarray:
    """Return a mask of box pairs whose minimum distance is within the query node's tightest upper bound."""
    gap_above = codebook_level.low[codebook_nodes] - level.high[nodes]
    gap_below = level.low[nodes] - codebook_level.high[codebook_nodes]
    lower_bounds = squared_norms(np.maximum(np.maximum(gap_above, gap_below), 0))
    return lower_bounds <= _min_per_group(
        squared_norms(np.minimum(gap_above, gap_below)), nodes
    )


def _can_be_nearest(
    level: TreeLevel, nodes: np.ndarray, entries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a mask of ``candidates`` not dominated at their best box corner by the entry nearest the box center."""
    low = level.low[nodes]
    high = level.high[nodes]
    candidate_coords = entries[candidates]
    best_indices = _nearest_per_group(
        squared_norms(candidate_coords - (low + high) // 2), candidates, nodes
    )
    best_coords = entries[best_indices]
    corners = np.where(candidate_coords > best_coords, high, low)
    distance_diff = squared_norms(candidate_coords - corners) - squared_norms(
        best_coords - corners
    )
    return (distance_diff < 0) | ((distance_diff == 0) & (candidates <= best_indices))


def assign(
    points: np.ndarray, entries: np.ndarray, leaf_points: int = LEAF_POINTS
) -> Assignment:
    """Assign each point to its nearest entry by squared distance (lowest index on ties). Inputs must be non-empty."""
    tree = KdTree(points, leaf_points)
    codebook = KdTree(entries, 1)
    nearest = np.empty(len(points), np.int64)
    counts = np.zeros(len(entries), np.int64)
    sums = np.zeros(entries.shape, np.int64)
    level = tree.levels[0]
    codebook_level = codebook.levels[0]
    nodes = codebook_nodes = np.zeros(1, np.int64)

    for depth in range(max(len(tree.levels), len(codebook.levels))):
        if 0 < depth < len(tree.levels):
            nodes, codebook_nodes = _expand_to_children(
                nodes, codebook_nodes, level := tree.levels[depth]
            )
        if 0 < depth < len(codebook.levels):
            codebook_nodes, nodes = _expand_to_children(
                codebook_nodes, nodes, codebook_level := codebook.levels[depth]
            )
        keep_mask = _passes_distance_bound(level, nodes, codebook_level, codebook_nodes)
        nodes = nodes[keep_mask]
        codebook_nodes = codebook_nodes[keep_mask]
        if codebook_level is not codebook.levels[-1]:
            continue
        candidates = codebook.order[codebook_level.starts[codebook_nodes]]
        keep_mask = _can_be_nearest(level, nodes, entries, candidates)
        is_resolved = keep_mask & (np.bincount(nodes, keep_mask)[nodes] == 1)
        resolved_nodes = nodes[is_resolved]
        assigned_entries = candidates[is_resolved]
        nearest[tree.order[_get_point_indices(level, resolved_nodes)]] = np.repeat(
            assigned_entries, level.counts[resolved_nodes]
        )
        np.add.at(counts, assigned_entries, level.counts[resolved_nodes])
        np.add.at(sums, assigned_entries, level.sums[resolved_nodes])
        nodes = nodes[keep_mask & ~is_resolved]
        codebook_nodes = codebook_nodes[keep_mask & ~is_resolved]

    point_indices = _get_point_indices(level, nodes)
    candidates = np.repeat(
        codebook.order[codebook_level.starts[codebook_nodes]], level.counts[nodes]
    )
    is_nearest = candidates == _nearest_per_group(
        squared_norms(tree.points[point_indices] - entries[candidates]),
        candidates,
        point_indices,
    )
    nearest[tree.order[point_indices[is_nearest]]] = candidates[is_nearest]
    np.add.at(counts, candidates[is_nearest], 1)
    np.add.at(sums, candidates[is_nearest], tree.points[point_indices[is_nearest]])
    return Assignment(nearest, counts, sums, len(point_indices))
