"""Predict which posts will be retweeted."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import fold_name
from postflow.operators.posts import get_latest_posts
from postflow.plans.lookup import skew_aware_left_join
from postflow.plans.materialize import materialize, collect_aggregates

# Smoothing strength: an author's own retweet rate outweighs the global rate beyond this many posts.
PRIOR_POSTS = 3.0

_POST_FEATURES = (
    "lang",
    "has_place",
    "has_hashtag",
    "has_link",
    "has_mention",
    "is_repost",
    "length",
)
_FEATURES = ("author_odds", *_POST_FEATURES)


def retweet_chances(statuses: DataFrame, split_at: datetime) -> DataFrame:
    """Predict the retweet probability, as ``score``, of each post created at or after ``split_at``.

    A logistic regression is trained on earlier posts with a valid retweet count, using the
    author's historical retweet rate and a few post features. Labels of the posts to score
    are set to null up front to prevent target leakage.

    All features have low cardinality, so the training set aggregates to a weighted table of
    feature combinations, and the cost of each optimizer iteration is independent of feed size.
    """
    posts = materialize(_extract_post_features(statuses, split_at), "posts")
    label_counts = collect_aggregates(
        posts, labelled=F.count("label"), retweeted=F.count_if(F.col("label") == 1)
    )
    global_rate = (label_counts.retweeted + 0.5) / (label_counts.labelled + 1)
    to_score = posts.filter("is_scored")
    if label_counts.retweeted in (0, label_counts.labelled):
        return to_score.select("id", F.lit(global_rate).alias("score"))

    # Aggregate each author's posts, however many, to one row per label and feature combination.
    training = (
        posts.filter(F.col("label").isNotNull())
        .groupBy("author", "label", *_POST_FEATURES)
        .count()
    )
    training = materialize(training, "author-traits")
    author_stats = training.groupBy("author").agg(
        F.sum("count").alias("known"),
        F.sum(F.col("label") * F.col("count")).alias("hits"),
    )
    author_stats = materialize(author_stats, "author-records")
    labelled_count = F.col("known")
    positive_count = F.col("hits")
    # Leave-one-out encoding: a training post is excluded from its author's stats, just as a scored post is.
    examples = (
        training.join(author_stats, "author", "left")
        .withColumn(
            "author_odds",
            _log_odds(positive_count - F.col("label"), labelled_count - 1, global_rate),
        )
        .groupBy("label", *_FEATURES)
        .agg(F.sum("count").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=4096
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = regression.fit(hasher.transform(materialize(examples, "examples")))

    scoring_features = skew_aware_left_join(
        to_score, author_stats, ["author"]
    ).withColumn("author_odds", _log_odds(positive_count, labelled_count, global_rate))
    scored = model.transform(hasher.transform(scoring_features))
    return scored.select("id", vector_to_array("probability")[1].alias("score"))


def _extract_post_features(statuses: DataFrame, split_at: datetime) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    retweets = F.col("retweet_count")
    is_scored = F.col("created_at") >= split_at
    return get_latest_posts(
        statuses,
        where=F.col("created_at").isNotNull(),
        is_scored=is_scored,
        label=F.when(~is_scored & (retweets >= 0), (retweets > 0).cast("double")),
        author=fold_name(F.col("author.screen_name")),
        lang=F.lower("lang"),
        has_place=F.col("place").isNotNull(),
        has_hashtag=text.contains("#"),
        has_link=text.contains("://"),
        has_mention=text.contains("@"),
        is_repost=text.startswith("RT @"),
        length=F.round(F.log2(F.char_length(text) + 1)),
    )


def _log_odds(
    positive_count: Column, labelled_count: Column, global_rate: float
) -> Column:
    rate = F.coalesce(
        (positive_count + PRIOR_POSTS * global_rate) / (labelled_count + PRIOR_POSTS),
        F.lit(global_rate),
    )
    return F.round(F.log(rate / (1 - rate)), 1)
