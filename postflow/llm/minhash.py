"""Near-duplicate detection using an inverted index on MinHash coordinates.

1. Documents with identical shingle sets are deduplicated into one node with one signature.
2. Each node is indexed by every (coordinate, value) pair of its signature. Two nodes that match in
   ``needed`` of ``K`` coordinates must share one of their ``K - needed + 1`` rarest postings, so
   only that prefix is joined, which skips the long posting lists of common passages.
3. Within a posting list, collisions are counted over full signatures, skipping members that are
   already connected. Matching nodes form candidate clusters.
4. Within a cluster, matches are verified on the full shingle sets. The connected components of the
   verified edges are the duplicate groups. A set with too many shingles that occur in no other set
   is pruned without any comparison.

Candidate pairs are never materialized, and no posting list or cluster has to fit in a single task
(see ``linking``). Shingles and shingle sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm import binomial
from postflow.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    map_slices,
    sums,
)
from postflow.llm.components import connected_components
from postflow.llm.joins import (
    join_skewed_aggregate,
    prefilter_by_keys,
    transform_candidate_rows,
    row_key,
)
from postflow.llm.linking import BLOCK_MEMBERS, build_spanning_edges
from postflow.llm.words import GOLDEN_GAMMA, LOWERCASE_MAP, TokenizedTexts, mix64
from postflow.plans.materialize import materialize

SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Links documents whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``min_percent``.

    A pair exactly at the threshold is missed with probability at most ``miss_rate``, and more
    similar pairs are missed far less often. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-5
    block_members: int = BLOCK_MEMBERS

    @property
    def needed(self) -> int:
        """The highest collision threshold that keeps the false negative rate within ``miss_rate``."""
        thresholds = range(self.coordinates, 0, -1)
        return next(
            (
                threshold
                for threshold in thresholds
                if binomial.binomial_cdf(
                    threshold - 1, self.coordinates, self.min_percent / 100
                )
                <= self.miss_rate
            ),
            1,
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text with too few words forms one shingle."""
        words = TokenizedTexts(texts, LOWERCASE_MAP)
        shingles, _, offsets = words.ngrams(self.shingle_words)
        shingle_sets = []
        for i, hashes in enumerate(np.split(shingles, offsets[1:-1])):
            if not len(hashes) and words.counts[i]:
                text_bytes = words.data[
                    words.byte_bounds[i] : words.byte_bounds[i + 1]
                ].tobytes()
                hashes = np.array(
                    [xxhash.xxh3_64_intdigest(b" ".join(text_bytes.split()))], np.uint64
                )
            hashes = np.sort(hashes)
            shingle_sets.append(
                np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each shingle set.

        Each coordinate has its own hash function, so a value alone identifies its posting list.
        """
        multipliers = mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )[:, None] | np.uint64(1)
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (multipliers * shingles[start : start + SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=signature,
                )
        return min_hashes

    def reach[Number: (np.ndarray, Column)](
        self, size: Number, n_exclusive: Number
    ) -> Number:
        """Return the largest set size that can match a set with ``n_exclusive`` shingles found in no other."""
        return (100 * size - (100 + self.min_percent) * n_exclusive) / self.min_percent

    def linker(self, batch: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate that tests one row of the batch against candidate rows.

        It counts collisions using one byte per coordinate, then verifies the Jaccard similarity if
        the batch has a ``shingles`` column.
        """
        sketches = flatten_bytes(batch.column("sketch"))[0].reshape(
            len(batch), self.coordinates
        )
        min_collisions = self.needed

        def match_sketches(row: int, candidates: np.ndarray) -> np.ndarray:
            return (sketches[candidates] == sketches[row]).sum(axis=1) >= min_collisions

        if "shingles" not in batch.column_names:
            return match_sketches
        data, offsets = flatten_bytes(batch.column("shingles"))
        encoded = pa.array(data.view(np.uint64)).dictionary_encode()
        shingle_ids, offsets = encoded.indices.to_numpy(), offsets // 8
        shingle_sets = binary_array(shingle_ids, offsets)
        sizes = np.diff(offsets)
        in_row = np.zeros(len(encoded.dictionary), bool)
        max_match_sizes = self.reach(
            sizes, sums((np.bincount(shingle_ids) == 1)[shingle_ids], offsets)
        )

        def verify_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = (sizes[candidates] <= max_match_sizes[row]) & (
                sizes[row] <= max_match_sizes[candidates]
            )
            is_match[is_match] = match_sketches(row, candidates[is_match])
            if is_match.any():
                row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
                matches = candidates[is_match]
                in_row[row_shingles] = True
                overlap = sums(
                    in_row[flatten_bytes(shingle_sets.take(matches))[0].view(np.int32)],
                    sizes_to_offsets(sizes[matches]),
                )
                in_row[row_shingles] = False
                is_match[is_match] = 100 * overlap >= self.min_percent * (
                    sizes[row] + sizes[matches] - overlap
                )
            return is_match

        return verify_matches


def _compute_fingerprints(shingle_sets: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles) for shingles in shingle_sets], np.uint64
    ).view(np.int64)


def _build_nodes(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Deduplicate documents into one node per distinct shingle set.

    The result has ``node``, ``fingerprint``, the set's ``first`` row, ``signature`` and ``sketch``.
    """

    def compute_signatures(texts: pa.Array) -> list:
        shingle_sets = minhash.sets(texts)
        signatures = minhash.signatures(shingle_sets).ravel()
        offsets = np.arange(len(shingle_sets) + 1) * minhash.coordinates
        sketches = binary_array((signatures >> np.uint64(16)).astype(np.uint8), offsets)
        return [
            _compute_fingerprints(shingle_sets),
            [len(shingles) > 0 for shingles in shingle_sets],
            list_array(signatures.view(np.int64), offsets),
            sketches,
        ]

    added_schema = (
        "fingerprint long, has_words boolean, signature array<long>, sketch binary"
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    doc_signatures = map_slices(
        docs_with_id, ["doc_id", "key"], added_schema, compute_signatures
    ).filter("has_words")
    nodes = doc_signatures.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "key")).alias("first"),
        F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch"),
    )
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "minhash-nodes"
    )


def _apply_prefix_filter(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep nodes that share some of their rarest postings, adding those as ``lists`` and a ``centrality``."""
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    list_lengths = (
        postings.groupBy("value")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    # Rank rarest first and break ties by coordinate, so all nodes use the same ordering.
    rank = F.col("length") * minhash.coordinates + F.col("coordinate")
    shared_postings = (
        join_skewed_aggregate(postings, list_lengths, "value")
        .groupBy("node")
        .agg(F.collect_list(rank).alias("ranks"), F.sum("length").alias("centrality"))
    )
    shared_postings = shared_postings.filter(F.size("ranks") >= minhash.needed)
    prefix = F.slice(F.sort_array("ranks"), 1, F.size("ranks") - minhash.needed + 1)
    shared_postings = materialize(
        shared_postings.select("node", "centrality", prefix.alias("prefix")),
        "minhash-prefixes",
    )
    posting_keys = F.transform(
        "prefix", lambda x: F.col("signature")[(x % minhash.coordinates).cast("int")]
    )
    indexed_nodes = prefilter_by_keys(
        nodes, F.col("node"), shared_postings.select("node")
    ).join(shared_postings, "node")
    return materialize(
        indexed_nodes.select(
            "node",
            "fingerprint",
            "first",
            "sketch",
            "centrality",
            posting_keys.alias("lists"),
        ),
        "minhash-posted",
    )


def _filter_mutually_reachable(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep members whose cluster contains a size-compatible set.

    Two sets are compatible if neither exceeds the other's maximum match size (``MinHash.reach``).
    """

    def unpack_shingles(packed: pa.Array) -> list:
        data, offsets = flatten_bytes(packed)
        return [list_array(data.view(np.int64), offsets // 8)]

    member_shingles = map_slices(
        members, ["group", "node"], "shingle array<long>", unpack_shingles, "shingles"
    )
    by_shingle = member_shingles.withColumn("shingle", F.explode("shingle")).groupBy(
        "group", "shingle"
    )
    exclusive_shingles = by_shingle.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    exclusive_counts = exclusive_shingles.groupBy("node").agg(
        F.count("*").alias("private")
    )
    size = (F.col("size") / 8).cast("long")
    max_match_size = F.floor(minhash.reach(size, F.coalesce("private", F.lit(0))))
    set_stats = members.select("group", "node", "size").join(
        exclusive_counts, "node", "left"
    )
    set_stats = materialize(
        set_stats.withColumns({"size": size, "reach": max_match_size}), "minhash-reach"
    )

    # For each distinct reach in a cluster, compute the maximum reach among sets up to that size.
    lookup_rows = set_stats.select("group", "reach", F.lit(None).alias("offered"))
    reach_by_size = set_stats.select("group", "size", "reach")
    running_max = F.max(F.max("offered")).over(
        Window.partitionBy("group").orderBy("reach")
    )
    max_reach = (
        lookup_rows.union(reach_by_size)
        .groupBy("group", "reach")
        .agg(running_max.alias("farthest"))
    )
    candidates = set_stats.join(
        materialize(max_reach, "minhash-offers"), ["group", "reach"]
    ).filter("farthest >= size")
    return members.join(candidates, "node", "left_semi")


def _add_root_self_edges(components: DataFrame) -> DataFrame:
    return components.union(components.select("root", "root").distinct())


def _find_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Map each ``fingerprint`` to the ``first`` row of its duplicate group."""
    nodes = _build_nodes(docs, minhash)
    indexed_nodes = _apply_prefix_filter(nodes, minhash)
    members = indexed_nodes.select(
        F.explode("lists").alias("group"),
        "node",
        "centrality",
        "sketch",
        F.lit(minhash.coordinates).alias("size"),
    )
    clusters = _add_root_self_edges(
        connected_components(
            build_spanning_edges(members, minhash.linker, minhash.block_members)
        )
    )

    candidates = indexed_nodes.join(clusters, "node").select(
        F.col("root").alias("group"), "node", "centrality", "sketch", "first.key"
    )
    candidates = materialize(candidates, "minhash-candidates")
    candidate_texts = (
        prefilter_by_keys(docs, F.col("key"), candidates.select("key"))
        .select("key", "text")
        .distinct()
        .join(candidates, "key")
    )
    members = map_slices(
        candidate_texts,
        ["group", "node", "centrality", "sketch"],
        "shingles binary",
        lambda texts: [[shingles.tobytes() for shingles in minhash.sets(texts)]],
    )
    members = materialize(
        members.withColumn("size", F.length("shingles")), "minhash-sets"
    )
    verified_edges = build_spanning_edges(
        members,
        minhash.linker,
        minhash.block_members,
        lambda df: _filter_mutually_reachable(df, minhash),
    )
    groups = _add_root_self_edges(connected_components(verified_edges))

    linked_nodes = indexed_nodes.join(groups, "node").select(
        "fingerprint", "root", "first"
    )
    canonical_by_group = linked_nodes.groupBy("root").agg(
        F.min("first").alias("group_first")
    )
    canonical_by_fingerprint = join_skewed_aggregate(
        linked_nodes.select("fingerprint", "root"), canonical_by_group, "root"
    )
    return nodes.join(canonical_by_fingerprint, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("first")
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``n_shingles``, with the ``first`` row of its group."""

    def summarise_shingles(texts: pa.Array) -> list:
        shingle_sets = minhash.sets(texts)
        return [
            _compute_fingerprints(shingle_sets),
            [len(shingles) for shingles in shingle_sets],
        ]

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("key"), "text"
    )
    fingerprints = map_slices(
        keyed_docs,
        ["doc_id", "key"],
        "fingerprint long, n_shingles long",
        summarise_shingles,
    )
    # Read the groups from storage so both join sides are shuffled and Spark can split a skewed duplicate group.
    groups = materialize(_find_duplicate_groups(keyed_docs, minhash), "minhash-groups")
    canonical_row = F.coalesce(
        F.when(F.col("doc_id").isNotNull(), F.col("first")), F.struct("doc_id", "key")
    )
    return fingerprints.join(groups, "fingerprint", "left").select(
        "doc_id", "key", "n_shingles", canonical_row.alias("first")
    )


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text that is null or has no words
    never matches. Neither does a row with a null id, which is kept with a null ``component_id``.
    Rows that share an id are each evaluated on their own text.
    """
    component_id = F.col("first.doc_id")
    return _assign_duplicate_groups(docs, minhash).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per duplicate group, with the smallest ``doc_id``. Identical rows share a group."""
    key_status = (
        _assign_duplicate_groups(docs, minhash)
        .groupBy("key")
        .agg(
            F.count("*").alias("rows"),
            F.first(F.col("first.key") == F.col("key")).alias("stays"),
        )
    )
    affected_keys = materialize(
        key_status.filter((F.col("rows") > 1) | ~F.col("stays")), "minhash-affected"
    )
    keys_to_drop = affected_keys.filter(~F.col("stays")).select("key")

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return (
            candidates.dropDuplicates(["key"])
            .join(keys_to_drop, "key", "left_anti")
            .select("row", "key")
        )

    keyed_docs = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    return transform_candidate_rows(
        keyed_docs, F.col("key"), affected_keys.select("key"), deduplicate
    ).select("row.*")
