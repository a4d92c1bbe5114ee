"""Post and author reports over the feed. Each post is represented by its latest delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import fingerprint, fold_name, matches_keyword, one_line
from postflow.functions.times import utc_day
from postflow.operators.posts import get_latest_posts
from postflow.plans.materialize import materialize
from postflow.plans.reduce import get_top_n_per_group


def _count_or_zero(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(0))


def field_profile(statuses: DataFrame) -> DataFrame:
    """Profile the duplicates and missing fields that would reach published records, per delivery day.

    Distinct counts are aggregated separately so that they shuffle only two narrow columns.
    """
    day = utc_day(F.col("received_at")).alias("utc_day")
    text = F.col("text")

    def is_null_or_negative(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) < 0)

    quality_metrics = statuses.groupBy(day).agg(
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(F.col("author.screen_name").isNull()).alias("no_screen_name"),
        F.count_if(F.col("place").isNull()).alias("null_place"),
        F.count_if(F.coalesce("place.country", F.lit("")) == "").alias("no_country"),
        F.count_if(
            is_null_or_negative("favorite_count") | is_null_or_negative("retweet_count")
        ).alias("bad_counts"),
        F.count_if(text.contains("\n")).alias("multi_line"),
        F.max(F.char_length(text)).alias("max_text_chars"),
    )
    row_counts = statuses.groupBy(day).agg(
        F.count("*").alias("status_rows"),
        F.count_distinct("id").alias("posts"),
        F.count_distinct("id", "received_at").alias("deliveries"),
    )
    return row_counts.join(quality_metrics, "utc_day")


def engagement_totals(statuses: DataFrame, keyword: str) -> DataFrame:
    """Roll up post, author, favourite and retweet counts for a keyword at three grains.

    The grains are ``country`` within a language, ``lang``, and ``total``. The total row is
    returned even if no posts match.
    """
    posts = get_latest_posts(
        statuses,
        where=matches_keyword(F.col("text"), keyword),
        lang=F.col("lang"),
        country=F.col("place.country"),
        screen_name=F.col("author.screen_name"),
        favorites=_count_or_zero("favorite_count"),
        retweets=_count_or_zero("retweet_count"),
    )
    grain = F.when(F.grouping("lang") == 1, "total").when(
        F.grouping("country") == 1, "lang"
    )
    totals = posts.rollup("lang", "country").agg(
        grain.otherwise("country").alias("grain"),
        F.count("*").alias("posts"),
        F.count_distinct("screen_name").alias("authors"),
        F.sum("favorites").alias("favorites"),
        F.sum("retweets").alias("retweets"),
    )
    empty_total = statuses.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total").alias("grain")
    )
    metric_columns = ("posts", "authors", "favorites", "retweets")
    return (
        totals.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "lang", "country")
        .agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_columns]
        )
    )


def most_engaging(statuses: DataFrame, keyword: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` matching posts by favourites plus retweets, per creation day and language."""
    has_group_keys = F.col("created_at").isNotNull() & F.col("lang").isNotNull()
    posts = get_latest_posts(
        statuses,
        where=has_group_keys & matches_keyword(F.col("text"), keyword),
        utc_day=utc_day(F.col("created_at")),
        lang=F.col("lang"),
        screen_name=F.col("author.screen_name"),
        text=one_line(F.col("text")),
        engagement=_count_or_zero("favorite_count") + _count_or_zero("retweet_count"),
    )
    top_posts = get_top_n_per_group(
        posts, ["utc_day", "lang"], [F.desc("engagement"), F.col("id")], count
    )
    return top_posts.select(
        "utc_day", "lang", "rank_no", "id", "screen_name", "text", "engagement"
    )


def author_output(statuses: DataFrame, keyword: str) -> DataFrame:
    """Summarize each author's posts, keyword matches, distinct texts, time span and main language.

    A low ratio of distinct texts to posts indicates an account spamming a topic. Every step is a
    two-phase aggregation, so such an account's posts are never shuffled to a single task.
    """
    screen_name = F.col("author.screen_name")
    posts = get_latest_posts(
        statuses,
        where=screen_name.isNotNull(),
        screen_name=fold_name(screen_name),
        matches=matches_keyword(F.col("text"), keyword),
        text_print=fingerprint(F.col("text")),
        created_at=F.col("created_at"),
        lang=F.col("lang"),
    )
    posts = materialize(posts.drop("id"), "author-posts")
    lang_sort_key = F.when(F.col("lang").isNotNull(), F.struct(-F.col("posts"), "lang"))
    activity = (
        posts.groupBy("screen_name", "lang")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("matches").alias("matching_posts"),
            F.min("created_at").alias("first_post"),
            F.max("created_at").alias("last_post"),
        )
        .groupBy("screen_name")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("matching_posts").alias("matching_posts"),
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.min(lang_sort_key)["lang"].alias("main_lang"),
        )
    )
    text_counts = posts.groupBy("screen_name").agg(
        F.count_distinct("text_print").alias("distinct_texts")
    )
    return activity.join(text_counts, "screen_name").select(
        "screen_name",
        "posts",
        "matching_posts",
        "distinct_texts",
        "first_post",
        "last_post",
        "main_lang",
    )
