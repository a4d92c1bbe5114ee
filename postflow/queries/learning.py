"""Graph analytics and machine learning queries on the feed's mentions and posts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postflow.operators import countries, mentions, reposts, retweets, themes
from postflow.queries.workspace import KEYWORD, Workspace

# Models are trained on posts created before this time and score the remaining posts.
SPLIT_AT = datetime(2024, 3, 9, tzinfo=UTC)


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the mention graph, to identify accounts worth following."""
    return mentions.compute_pagerank(
        mentions.build_mention_edges(Workspace(spark, data_dir).table("statuses"))
    )


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mention graph's connected components, to separate isolated groups from the main one."""
    return mentions.find_connected_components(
        mentions.build_mention_edges(Workspace(spark, data_dir).table("statuses"))
    )


def trace_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repost's parent and root post, to identify originals whose reposts flood topics."""
    return reposts.repost_cascades(Workspace(spark, data_dir).table("statuses"))


def predict_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new post's retweet probability, so that a publisher can prioritize posts."""
    return retweets.retweet_chances(
        Workspace(spark, data_dir).table("statuses"), SPLIT_AT
    )


def infer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new post's country, which is missing from most posts."""
    return countries.likely_countries(
        Workspace(spark, data_dir).table("statuses"), SPLIT_AT
    )


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes and their top terms in the keyword's posts, to suggest how to split its topic."""
    return themes.find_themes(
        Workspace(spark, data_dir).table("statuses"), KEYWORD
    ).summary()
