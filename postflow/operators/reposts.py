"""Trace reposts back to their original posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import fingerprint, fold_name
from postflow.operators.posts import get_latest_posts
from postflow.plans.lookup import skew_aware_left_join
from postflow.plans.materialize import materialize

REPOST_PREFIX = r"\ART @([A-Za-z0-9_]+): "


def repost_cascades(statuses: DataFrame) -> DataFrame:
    """Return each repost with its ``parent_id``, original post ``root_id``, ``depth`` and cascade size.

    The parent is the lowest-id post by the credited author that exactly matches the copied text. A repost
    with no parent is its own root. Texts are compared by fingerprint and never shuffled. A parent's
    text is shorter than its repost's, so chains have no cycles. Roots are resolved by pointer jumping,
    which doubles the distance covered in each iteration.
    """
    text = F.col("text")
    parent_author = F.regexp_extract(text, REPOST_PREFIX, 1)
    parent_key = F.struct(
        fold_name(parent_author).alias("author"),
        fingerprint(F.regexp_replace(text, REPOST_PREFIX, "")).alias("text"),
    )
    posts = get_latest_posts(
        statuses,
        where=text.isNotNull(),
        author=fold_name(F.col("author.screen_name")),
        text=fingerprint(text),
        copied=F.when(parent_author != "", parent_key),
    )
    posts = materialize(posts, "posts")
    parent_lookup = materialize(
        posts.groupBy("author", "text").agg(F.min("id").alias("parent_id")), "sources"
    )
    reposts = skew_aware_left_join(
        posts.filter(F.col("copied").isNotNull()).select("id", "copied.*"),
        parent_lookup,
        ["author", "text"],
    )
    parent_id = F.col("parent_id")
    lineage = reposts.select(
        "id",
        parent_id,
        F.coalesce(parent_id, "id").alias("root_id"),
        parent_id.isNotNull().cast("int").alias("depth"),
    )
    while True:
        lineage = materialize(lineage, "reposts")
        next_hops = lineage.filter(F.col("depth") > 0).select(
            F.col("id").alias("root_id"),
            F.col("root_id").alias("next"),
            F.col("depth").alias("further"),
        )
        if (
            lineage.select("root_id")
            .distinct()
            .join(next_hops, "root_id", "left_semi")
            .isEmpty()
        ):
            break
        depth = F.col("depth") + F.coalesce("further", F.lit(0))
        lineage = lineage.join(next_hops, "root_id", "left").select(
            "id",
            parent_id,
            F.coalesce("next", "root_id").alias("root_id"),
            depth.alias("depth"),
        )
    cascade_sizes = materialize(
        lineage.groupBy("root_id").agg(F.count("*").alias("cascade_reposts")),
        "cascades",
    )
    return lineage.join(cascade_sizes, "root_id").select(
        *lineage.columns, "cascade_reposts"
    )
