"""Reports on keyword matches, message volume, overlap and reach, and suggestions for new keywords."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import fold_name, matches_keyword, one_line, tokens
from postflow.functions.times import utc_day
from postflow.operators.keywords import KeywordMatcher
from postflow.operators.posts import filter_by_keyword, get_latest_posts
from postflow.plans.materialize import materialize, collect_aggregates

# HyperLogLog precision: 2^14 registers give a standard error of 0.8%.
REACH_PRECISION = 14

# A frequent-items sketch has a maximum error of 3.5 * items / counters.
TOKEN_COUNTERS = 2**18
_SKETCH_ERROR = 3.5
_SKETCH_GROUPS = 128

# Tokens never contain a space, so this sentinel can count all rows in the same aggregation.
_ALL_ROWS_SENTINEL = " "


def caught_tokens(statuses: DataFrame, keyword: str) -> DataFrame:
    """Return the tokens that match ``keyword``, with the row count and distinct post count for each."""
    distinct_tokens = F.array_distinct(F.split("text", " "))
    return (
        filter_by_keyword(statuses, keyword)
        .select("id", F.explode(distinct_tokens).alias("token"))
        .filter(F.col("token").contains(keyword))
        .groupBy("token")
        .agg(F.count("*").alias("status_rows"), F.count_distinct("id").alias("posts"))
    )


def daily_yield(statuses: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the message count and payload bytes that each route would publish per delivery day.

    Days without a match are zero-filled so that inactive keywords show up in the report.
    """
    tagged = KeywordMatcher(routes).tag(statuses.select("text", "received_at"))
    keywords_and_total = F.array_append("labels", F.lit(None))
    daily_stats = materialize(
        tagged.select(
            utc_day(F.col("received_at")).alias("utc_day"),
            F.octet_length("text").alias("bytes"),
            F.explode(keywords_and_total).alias("keyword"),
        )
        .groupBy("utc_day", "keyword")
        .agg(F.count("*").alias("matches"), F.sum("bytes").alias("payload_bytes")),
        "keyword-days",
    )
    # The collected list stays small: one entry per day, regardless of the number of statuses.
    daily_totals = daily_stats.filter(F.col("keyword").isNull()).agg(
        F.collect_list(F.struct("utc_day", F.col("matches").alias("day_rows")))
    )
    match_count = F.coalesce("matches", F.lit(0))
    return (
        routes.select("route_id", "keyword", daily_totals.scalar().alias("days"))
        .select("route_id", "keyword", F.inline("days"))
        .join(daily_stats, ["keyword", "utc_day"], "left")
        .select(
            "route_id",
            "utc_day",
            match_count.alias("matches"),
            F.coalesce("payload_bytes", F.lit(0)).alias("payload_bytes"),
            (match_count / F.col("day_rows")).alias("match_share"),
        )
    )


def overlaps(statuses: DataFrame, routes: DataFrame) -> DataFrame:
    """Return keyword pairs that match the same posts, with their Jaccard index as ``overlap``.

    Posts are pre-aggregated by keyword set, so pairs are generated once per set rather than
    once per post. Self-pairs provide each keyword's total in the same pass.
    """
    tagged = KeywordMatcher(routes).tag(statuses.select("id", "received_at", "text"))
    a = F.col("keyword_a")
    b = F.col("keyword_b")
    posts_both = F.col("posts_both")
    pairs = (
        get_latest_posts(tagged, labels=F.col("labels"))
        .groupBy("labels")
        .count()
        .withColumn("keyword_a", F.explode("labels"))
        .withColumn(
            "keyword_b", F.explode(F.filter("labels", lambda label: label >= a))
        )
        .groupBy(a, b)
        .agg(F.sum("count").alias("posts_both"))
    )
    keyword_total = F.max(F.when(a == b, posts_both))
    return (
        pairs.select(
            a,
            b,
            keyword_total.over(Window.partitionBy(a)).alias("posts_a"),
            keyword_total.over(Window.partitionBy(b)).alias("posts_b"),
            posts_both,
        )
        .filter(a != b)
        .withColumn(
            "overlap", posts_both / (F.col("posts_a") + F.col("posts_b") - posts_both)
        )
    )


def suggestions(
    statuses: DataFrame, keyword: str, count: int = 50, one_post_in: int = 200
) -> DataFrame:
    """Return the top ``count`` tokens, ranked by the fraction of their posts that also match ``keyword``.

    A candidate must not contain the keyword itself, and must occur in at least
    ``1 / one_post_in`` of the matching posts.
    """
    token = F.col("token")
    matching_posts = F.col("matching_posts")
    posts = get_latest_posts(
        statuses, where=F.col("text").isNotNull(), text=F.col("text")
    )
    token_counts = (
        posts.select(
            matches_keyword(F.col("text"), keyword).alias("matches"),
            F.array_append(tokens(one_line(F.col("text"))), _ALL_ROWS_SENTINEL).alias(
                "tokens"
            ),
        )
        .select("matches", F.explode("tokens").alias("token"))
        .groupBy(token)
        .agg(
            F.count_if("matches").alias("matching_posts"),
            F.count("*").alias("all_posts"),
        )
        .filter(matching_posts > 0)
    )
    token_counts = materialize(token_counts, "token-tallies")
    total_matching_posts = (
        collect_aggregates(token_counts, most=F.max(matching_posts)).most or 0
    )
    sort_order = [F.desc("match_rate"), matching_posts.desc(), token]
    top_tokens = (
        token_counts.filter((token != _ALL_ROWS_SENTINEL) & ~token.contains(keyword))
        .filter(matching_posts * one_post_in >= total_matching_posts)
        .withColumn("match_rate", matching_posts / F.col("all_posts"))
        .orderBy(*sort_order)
        .limit(count)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_tokens.select(
        token, rank.alias("rank_no"), matching_posts, "all_posts", "match_rate"
    )


def reach(statuses: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each keyword's match count and approximate distinct authors, per day and overall (``all``).

    Only HyperLogLog sketches are shuffled. The overall estimate is the union of the daily sketches.
    """
    screen_name = F.col("author.screen_name")
    deliveries = statuses.select(
        "text",
        utc_day(F.col("received_at")).alias("utc_day"),
        F.when(screen_name.isNotNull(), F.xxhash64(fold_name(screen_name))).alias(
            "account"
        ),
    )
    daily_sketches = (
        KeywordMatcher(routes)
        .tag(deliveries)
        .select("utc_day", "account", F.explode("labels").alias("keyword"))
        .groupBy("keyword", "utc_day")
        .agg(
            F.count("*").alias("matches"),
            F.hll_sketch_agg("account", REACH_PRECISION).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(F.col("utc_day").cast("string"), F.lit("all")))
        )
        .groupBy("keyword", "period")
        .agg(
            F.sum("matches").alias("matches"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
        )
    )


def frequent_tokens(
    statuses: DataFrame,
    share: float = 0.005,
    error: float = 0.001,
    counters: int = TOKEN_COUNTERS,
) -> DataFrame:
    """Return the tokens that occur in at least ``share`` of the texts, with approximate text counts.

    Each count's error is less than ``error`` times the number of texts. A token whose
    frequency is below ``share - error`` is never reported.

    Frequent-items sketches of size ``counters`` are merged in two stages to avoid shuffling the long
    tail of rare tokens. Sketch error grows with input size, so the tokens per text are measured
    first, and the vocabulary is hash-partitioned across enough sketches to meet the error bound.
    """
    text = F.col("text")
    token = F.col("token")
    margin = error / 2
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    totals = collect_aggregates(
        statuses,
        texts=F.count(text),
        tokens=F.coalesce(F.sum(space_count + 1), F.lit(0)),
    )
    # The error bound tolerates skew of up to twice the average bucket size.
    num_buckets = (
        math.floor(
            _SKETCH_ERROR * totals.tokens / (counters * margin * max(totals.texts, 1))
        )
        + 1
    )
    min_count = (share - margin) * totals.texts
    max_items_tracked = counters * 3 // 4
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = min(math.floor(totals.tokens / max(min_count, 1)) + 1, max_items_tracked)
    return (
        statuses.select(F.explode(tokens(text)).alias("token"))
        .groupBy(
            F.pmod(F.hash(token), F.lit(num_buckets)).alias("part"),
            F.spark_partition_id() % _SKETCH_GROUPS,
        )
        .agg(
            F.call_function(
                "approx_top_k_accumulate", token, F.lit(max_items_tracked)
            ).alias("sketch")
        )
        .groupBy("part")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "top"
            )
        )
        .select(F.inline("top"))
        .toDF("token", "status_rows")
        .filter(F.col("status_rows") >= min_count)
    )
