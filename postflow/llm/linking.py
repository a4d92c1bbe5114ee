"""Connected components within each group, without enumerating all pairs.

Each group is split into blocks that fit in a task, and its most central member, the leader, is
replicated to every block. A task finds a block's components by graph traversal, never comparing two
members it has already connected. Members connected to the leader form one component across all
blocks. Only the remaining, unmatched members are then compared with the other blocks. A large group
of near-duplicates therefore takes linear time, and no edge between components is missed. Before this
second pass, an optional prefilter can drop members that cannot have an edge, such as pages that share
only a template.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.components import build_star_edges
from postflow.llm.joins import join_skewed_aggregate
from postflow.plans.materialize import materialize

BLOCK_MEMBERS = 1024
BLOCK_BYTES = 4 << 20

# Builds a predicate for a batch that compares one row index with candidate indices and returns a match mask.
Linker = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile spans batches, yielding each batch with its tile offsets."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        key_changes = np.diff(batch.column("group").to_numpy()) | np.diff(
            batch.column("tile").to_numpy()
        )
        offsets = [0, *(np.flatnonzero(key_changes) + 1).tolist()]
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        pending = batch.slice(offsets[-1])
    if pending is not None:
        yield pending, [0, len(pending)]


def _label_tile_components(
    first: int,
    end: int,
    is_linked: Callable[[int, np.ndarray], np.ndarray],
    labels: np.ndarray,
) -> None:
    """Label each row of a tile with the first row index of its component, updating ``labels`` in place."""
    unvisited = np.arange(first, end)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            match_mask = is_linked(stack.pop(), unvisited)
            if match_mask.any():
                labels[unvisited[match_mask]] = root
                stack.extend(unvisited[match_mask])
                unvisited = unvisited[~match_mask]


def _connect(tiles: DataFrame, linker: Linker) -> DataFrame:
    """Return ``(node, root)`` edges, plus a row with ``group`` and a null ``root`` per unmatched member."""

    def connect_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_tiles(batches):
            is_linked = linker(batch)
            labels = np.arange(len(batch))
            for first, end in pairwise(offsets):
                _label_tile_components(first, end, is_linked, labels)
            nodes = batch.column("node").to_numpy()
            edges = build_star_edges(nodes, nodes[labels])
            yield edges.append_column("group", pa.nulls(len(edges), pa.int64()))
            track_unmatched = batch.column("may_stray").to_numpy(zero_copy_only=False)
            unmatched = batch.filter(
                track_unmatched & (labels != np.repeat(offsets[:-1], np.diff(offsets)))
            )
            yield pa.record_batch(
                {
                    "node": unmatched.column("node"),
                    "root": pa.nulls(len(unmatched), pa.int64()),
                    "group": unmatched.column("group"),
                }
            )

    sorted_df = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", F.desc("leads")
    )
    return sorted_df.mapInArrow(connect_partition, "node long, root long, group long")


def build_spanning_edges(
    members: DataFrame,
    linker: Linker,
    block_members: int = BLOCK_MEMBERS,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(node, root)`` edges that give the same components as all linked pairs in each group.

    ``members`` is a materialized DataFrame with ``group``, ``node``, ``centrality``, the row ``size`` in
    bytes, and the columns that ``linker`` reads. ``prefilter`` receives complete groups and must retain
    every member that has an edge.
    """

    def count_blocks() -> Column:
        return F.greatest(
            F.ceil(F.count("*") / block_members), F.ceil(F.sum("size") / BLOCK_BYTES)
        )

    def hash_to_block(num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(num_blocks_col))

    def explode_tiles(
        df: DataFrame, tiles: Column, is_leader: Column, track_unmatched: Column
    ) -> DataFrame:
        return df.select(
            *members.columns,
            F.explode(tiles).alias("tile"),
            is_leader.alias("leads"),
            track_unmatched.alias("may_stray"),
        )

    def summarize_groups(df: DataFrame) -> DataFrame:
        leader = F.max(F.struct("centrality", "node"))["node"]
        stats_df = df.groupBy("group").agg(
            F.count("*").alias("members"),
            count_blocks().alias("blocks"),
            leader.alias("leader"),
        )
        return stats_df.filter(F.col("members") > 1)

    groups_df = materialize(summarize_groups(members), "link-groups")
    is_leader = F.col("node") == F.col("leader")
    num_blocks = F.col("blocks")
    tiles = F.when(is_leader, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(hash_to_block("blocks"))
    )
    first_pass_df = materialize(
        _connect(
            explode_tiles(
                members.join(groups_df, "group"), tiles, is_leader, num_blocks > 1
            ),
            linker,
        ),
        "links",
    )

    edges_df = first_pass_df.filter(F.col("root").isNotNull())
    unmatched_keys_df = first_pass_df.filter(F.col("root").isNull())
    if unmatched_keys_df.isEmpty():
        return edges_df.select("node", "root")
    if prefilter:
        candidates_df = join_skewed_aggregate(
            members, unmatched_keys_df.select("group").distinct(), "group"
        )
        members = materialize(prefilter(candidates_df), "link-screened")
        groups_df = summarize_groups(members)
    unmatched_df = members.join(
        unmatched_keys_df.select("group", "node"), ["group", "node"]
    )
    block_counts_df = materialize(
        unmatched_df.groupBy("group")
        .agg(count_blocks().alias("stray_blocks"))
        .join(groups_df, "group"),
        "link-strays",
    )
    unmatched_tiles = F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda block: hash_to_block("stray_blocks") * num_blocks + block,
    )
    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("stray_blocks") - 1),
        lambda block: block * num_blocks + hash_to_block("blocks"),
    )
    false_lit = F.lit(False)
    tiles = explode_tiles(
        unmatched_df.join(block_counts_df, "group"),
        unmatched_tiles,
        false_lit,
        false_lit,
    ).union(
        explode_tiles(
            members.join(block_counts_df, "group"), member_tiles, is_leader, false_lit
        )
    )
    return edges_df.union(_connect(tiles, linker)).select("node", "root")
