"""Connected components for graphs that may contain very high-degree nodes and long chains."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.joins import join_skewed_aggregate
from postflow.plans.materialize import materialize

MAX_BUFFERED_EDGES = 1 << 21


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each component into a star, with an edge from each ``node`` to the smallest node, ``root``."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices[: len(src)], node_indices[len(src) :]
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        return build_star_edges(
            *[column.to_numpy() for column in pa.Table.from_batches(pending).columns]
        )

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= MAX_BUFFERED_EDGES:
            yield flush()
            pending = []
    if pending:
        yield flush()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every non-root node has exactly one root and no root has an outgoing edge."""
    endpoints_df = edges_df.select(
        F.inline(
            F.array(
                F.struct(F.col("node"), F.lit(1).alias("out")),
                F.struct(F.col("root").alias("node"), F.lit(0).alias("out")),
            )
        )
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.sum("out").alias("out"), F.count("*").alias("all"))
        .filter("out > 0 and all > 1")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has two columns of node ids. Each iteration applies pointer jumping, then shuffles
    each node's edges to one task, which contracts its edges into stars. Edges are partitioned by
    their larger endpoint, so the center of a large star does not cause partition skew.
    """
    src_col, dst_col = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        edges_df = materialize(
            edges_df.distinct()
            .repartition("node")
            .mapInArrow(_contract_edges, "node long, root long"),
            "components",
        )
        if _has_converged(edges_df):
            return edges_df
        parents_df = edges_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges_df = join_skewed_aggregate(edges_df, parents_df, "root", "left")
        edges_df = edges_df.select("node", F.coalesce("above", "root").alias("root"))
