"""PageRank and connected components on the graph of mentions between accounts."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import fold_name, mentions
from postflow.plans.materialize import materialize, collect_aggregates

DAMPING = 0.85

# Accounts with a higher out-degree have their edges sharded across several tasks.
LINKS_PER_SHARD = 10_000

# Number of PageRank iterations that run as one query and share one shuffle of the edges.
ITERATIONS_PER_QUERY = 5


def build_mention_edges(statuses: DataFrame) -> DataFrame:
    """Return distinct edges from authors (``source``) to mentioned accounts (``target``), without self-loops."""
    return (
        statuses.filter(F.col("text").contains("@"))
        .select(
            fold_name(F.col("author.screen_name")).alias("source"),
            F.explode(mentions(F.col("text"))).alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def compute_pagerank(
    edges: DataFrame, tolerance: float = 0.009, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Return each account's in-degree and PageRank, with a relative error of at most ``tolerance``.

    Every account starts with a residual of 1. Each iteration propagates 85% of an account's residual
    to the accounts it mentions. Its score is the total rank it has accumulated, normalized so that
    scores sum to 1, which also accounts for teleportation. The maximum residual bounds the remaining
    relative increase of any score, so it serves as the convergence criterion.
    """
    edges = materialize(edges, "links")
    accounts = materialize(_assign_node_ids(edges, links_per_shard), "accounts")
    shards = materialize(_build_adjacency_shards(edges, accounts), "link-shards")
    state = accounts.select(
        "node", "shards", F.lit(1.0).alias("total"), F.lit(1.0).alias("moving")
    )
    residual_threshold = tolerance / (1 + tolerance)
    propagate = _make_pagerank_step(shards, least=residual_threshold / 10)
    while True:
        for _ in range(ITERATIONS_PER_QUERY):
            state = propagate(state)
        state = materialize(state, "scores")
        stats = collect_aggregates(state, moving=F.max("moving"), total=F.sum("total"))
        if (stats.moving or 0.0) <= residual_threshold:
            break
    return accounts.join(state, "node").select(
        "screen_name",
        "mentioned_by",
        (F.col("total") / F.lit(stats.total)).alias("score"),
    )


def _assign_node_ids(edges: DataFrame, links_per_shard: int) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "screen_name")
    )
    out_degree = F.count_if(F.col("end") == 0)
    degrees = endpoints.groupBy("screen_name").agg(
        out_degree.alias("outgoing"),
        F.count_if(F.col("end") == 1).alias("mentioned_by"),
        F.greatest(F.ceil(out_degree / links_per_shard), F.lit(1)).alias("shards"),
    )
    return degrees.withColumn("node", F.monotonically_increasing_id())


def _build_adjacency_shards(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Split each account's adjacency list (``targets``) into bounded shards. Every account has a shard 0."""
    targets = accounts.select(
        F.col("screen_name").alias("target"), F.col("node").alias("target_node")
    )
    sharded_edges = (
        edges.join(targets, "target")
        .join(accounts, F.col("source") == F.col("screen_name"))
        .select(
            "node",
            "outgoing",
            F.pmod(F.xxhash64("target"), "shards").alias("shard"),
            "target_node",
        )
    )
    first_shards = accounts.select("node", "outgoing", F.lit(0).alias("shard"))
    return (
        sharded_edges.unionByName(first_shards, allowMissingColumns=True)
        .groupBy("node", "shard", "outgoing")
        .agg(F.collect_list("target_node").alias("targets"))
    )


def _make_pagerank_step(
    shards: DataFrame, least: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one iteration. Residuals below ``least`` accumulate instead of propagating."""
    residual = F.col("moving")
    is_self = F.col("place") == 0
    is_inactive = residual < least
    contribution = residual * DAMPING / F.col("outgoing")
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    # Prepend each node to its own receiver list to carry its state into the next iteration.
    receivers = F.when(is_inactive, F.array("node")).otherwise(
        F.array_prepend("targets", F.col("node"))
    )
    receiver = F.posexplode(receivers).alias("place", "receiver")
    self_dedup_filter = ~is_self | (F.col("shard") == 0)
    node = F.col("receiver").alias("node")
    aggregations = (
        F.max(F.when(is_self, F.col("shards"))).alias("shards"),
        F.sum(F.when(is_self, F.col("total")).otherwise(contribution)).alias("total"),
        F.sum(
            F.when(~is_self, contribution).when(is_inactive, residual).otherwise(0.0)
        ).alias("moving"),
    )

    def propagate(state: DataFrame) -> DataFrame:
        state_with_targets = state.select("*", shard).join(shards, ["node", "shard"])
        return (
            state_with_targets.select("*", receiver)
            .filter(self_dedup_filter)
            .groupBy(node)
            .agg(*aggregations)
        )

    return propagate


def find_connected_components(mention_edges: DataFrame) -> DataFrame:
    """Return each account with the minimum screen name and the size of its connected component.

    The graph is contracted until no edges remain: each node takes the node with the lowest random
    priority within two hops as its leader, and edges are remapped to the leaders. Each round shrinks
    the graph by a constant factor, so even a long chain needs only O(log n) rounds.
    Join inputs are materialized to files, which lets Spark split partitions skewed by high-degree nodes.
    """
    edges = materialize(
        mention_edges.select(F.col("source").alias("a"), F.col("target").alias("b")),
        "edges",
    )
    leaders_by_round = []
    for seed in itertools.count():
        leaders_by_round.append(_assign_leaders(edges, seed))
        edges = materialize(_contract_edges(edges, leaders_by_round[-1]), "edges")
        if edges.isEmpty():
            break

    members = leaders_by_round.pop()
    for round_leaders in reversed(leaders_by_round):
        final_leaders = members.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        members = round_leaders.join(final_leaders, "leader", "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    members = materialize(members, "members")
    components = members.groupBy("leader").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(materialize(components, "groups"), "leader").select(
        F.col("node").alias("screen_name"), "group_name", "group_size"
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` the lowest-priority node within two hops as its ``leader``."""

    def build_sort_key(column_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column_name).alias("priority"),
            F.col(column_name).alias("name"),
        )

    def select_leaders(candidates: DataFrame, sort_key: Column) -> DataFrame:
        return materialize(
            candidates.groupBy("node").agg(F.min(sort_key)["name"].alias("leader")),
            "leaders",
        )

    neighbours = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
            )
        )
    )
    one_hop_leaders = select_leaders(
        neighbours, F.least(build_sort_key("node"), build_sort_key("other"))
    )
    neighbour_leaders = neighbours.join(
        one_hop_leaders.withColumnRenamed("node", "other"), "other"
    )
    return select_leaders(
        neighbour_leaders.select("node", "leader").union(one_hop_leaders),
        build_sort_key("leader"),
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
        edges = (
            edges.join(endpoint_leaders, endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    cross_group_edges = edges.filter(F.col("a") != F.col("b"))
    return cross_group_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
