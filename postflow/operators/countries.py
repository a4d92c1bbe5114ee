"""Predict the country of posts that have no place metadata."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import fold_name, hashtags, mentions
from postflow.operators.posts import get_latest_posts
from postflow.plans.lookup import skew_aware_left_join
from postflow.plans.materialize import materialize

# Smoothing pseudo-count. A feature's own statistics outweigh the prior for its feature type once it
# has more than this many posts, not counting the first.
PRIOR_POSTS = 4.0

_FEATURE_KEYS = ["kind", "clue"]


def likely_countries(statuses: DataFrame, split_at: datetime) -> DataFrame:
    """Return the reported and predicted country for each post created at or after ``split_at``.

    The model is a decision list trained on earlier posts that have a country. A post's features
    are its author, language, hashtags and mentioned accounts. Each feature votes for the country
    it most often co-occurs with, and the most reliable feature determines the prediction. Posts
    with no known features fall back to the most frequent country.
    """
    country = F.nullif(F.col("place.country"), F.lit(""))
    is_scored = F.col("created_at") >= split_at
    posts = materialize(
        get_latest_posts(
            statuses,
            where=is_scored | (F.col("created_at").isNotNull() & country.isNotNull()),
            is_scored=is_scored,
            country=country,
            clues=_extract_features(),
        ),
        "posts",
    )
    training_posts = posts.filter(~F.col("is_scored"))
    rules = materialize(_fit_rules(training_posts), "country-rules")
    most_frequent = (
        training_posts.groupBy("country")
        .count()
        .orderBy(F.desc("count"), "country")
        .first()
    )
    features = posts.filter("is_scored").select(
        "id", F.col("country").alias("given_country"), F.inline_outer("clues")
    )
    best_vote = F.min(
        F.when(F.col("vote").isNotNull(), F.struct(-F.col("reliability"), "vote"))
    )["vote"]
    return (
        skew_aware_left_join(features, rules, _FEATURE_KEYS)
        .groupBy("id", "given_country")
        .agg(
            F.coalesce(best_vote, F.lit(most_frequent and most_frequent.country)).alias(
                "predicted_country"
            )
        )
    )


def _extract_features() -> Column:
    def make_feature(feature_type: str, value: Column) -> Column:
        return F.struct(F.lit(feature_type).alias("kind"), value.alias("clue"))

    text = F.coalesce("text", F.lit(""))
    features = F.concat(
        F.array(
            make_feature("author", fold_name(F.col("author.screen_name"))),
            make_feature("lang", F.lower("lang")),
        ),
        F.transform(hashtags(text), lambda tag: make_feature("hashtag", tag)),
        F.transform(mentions(text), lambda name: make_feature("mention", name)),
    )
    return F.filter(features, lambda feature: feature.clue.isNotNull())


def _fit_rules(training_posts: DataFrame) -> DataFrame:
    """Compute each feature's most frequent country (``vote``) and the probability that a new post matches it.

    The first supporting post only establishes the vote, so it is excluded from the estimate. Rare
    features are smoothed towards a prior: how often two posts that share a feature of that type
    also share a country.
    """
    n = F.col("count")
    post_count = F.col("posts")
    support = F.col("backers")
    votes = materialize(
        training_posts.select("country", F.inline("clues"))
        .groupBy(*_FEATURE_KEYS, "country")
        .count()
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.min(F.struct(-n, "country"))["country"].alias("vote"),
            F.max(n).alias("backers"),
            F.sum(n).alias("posts"),
            F.sum(n * (n - 1.0)).alias("agreeing_pairs"),
        ),
        "country-votes",
    )
    agreement_rate = F.try_divide("agreeing_pairs", post_count * (post_count - 1.0))
    priors = votes.groupBy("kind").agg(
        F.coalesce(F.avg(agreement_rate), F.lit(0.5)).alias("usual")
    )
    reliability = (support - 1 + PRIOR_POSTS * F.col("usual")) / (
        post_count - 1 + PRIOR_POSTS
    )
    # The priors are safe to broadcast: one row for each of the four feature types.
    return votes.join(F.broadcast(priors), "kind").select(
        *_FEATURE_KEYS, "vote", reliability.alias("reliability")
    )
