"""Grouping the posts that a keyword catches into themes.

Two words are associated if they stand near each other far more often than their languages alone
explain. Communities of associated words, found by label propagation, are *subjects*, and a post
belongs to the subject that most of its words do. The other posts are the *everyday* talk of their
language. Every word and language counts, since all counts stay in DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import matches_keyword
from postflow.operators.posts import get_latest_posts
from postflow.plans.materialize import materialize, collect_aggregates
from postflow.plans.positions import with_row_numbers
from postflow.plans.reduce import get_top_n_per_group

NO_THEME = 0
SUBJECT = "subject"
EVERYDAY = "everyday"
WORDLESS = "wordless"

_NON_WORD_PATTERN = r"\brt @\w+|https?://\S+|@\w+|&\w+;"
_WORD_PATTERN = r"(\p{L}[\p{L}\p{M}\p{Nd}_]+)"
_THEME_KEYS = ["kind", "name"]
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class ThemeOptions:
    """What makes words associated, and how a subject is found and described.

    Two words stand near each other if they are at most ``reach`` distinct words apart in a post.
    """

    reach: int = 12
    least_texts: int = 4
    least_lift: float = 2.0
    least_words: int = 3
    typical_words: int = 8


@dataclass(frozen=True)
class Themes:
    """Each post's ``theme_no`` with its ``confidence``, and one row for each theme."""

    posts: DataFrame
    themes: DataFrame

    def summary(self) -> DataFrame:
        """Subjects come first, then languages, each by size. Theme 0 holds the posts without words."""
        return self.themes.select(
            "theme_no",
            *_THEME_KEYS,
            "posts",
            "typical_words",
            "mean_confidence",
            "example_id",
        )


def find_themes(
    statuses: DataFrame, keyword: str, options: ThemeOptions = ThemeOptions()
) -> Themes:
    """Group the posts that mention ``keyword``. The data decides how many themes there are.

    Words that contain the keyword, links and names are not counted. ``confidence`` is the share of
    a post's subject words that belong to its own subject, and 1 if it has none.
    """
    posts = materialize(_tokenize_posts(statuses, keyword), "posts")
    subjects = _detect_communities(_compute_word_associations(posts, options), options)
    placed = materialize(_assign_themes(posts, subjects), "placed-posts")

    uses = (
        placed.select(*_THEME_KEYS, F.explode("words").alias("word"))
        .groupBy(*_THEME_KEYS, "word")
        .count()
    )
    own = uses.join(subjects, "word", "left").filter(
        (F.col("kind") == EVERYDAY) | (F.col("subject") == F.col("name"))
    )
    ranked = get_top_n_per_group(
        own, _THEME_KEYS, [F.desc("count"), F.col("word")], options.typical_words
    )
    in_order = F.sort_array(F.collect_list(F.struct("rank_no", "word")))["word"]
    typical = ranked.groupBy(*_THEME_KEYS).agg(
        F.array_join(in_order, " ").alias("typical_words")
    )
    figures = placed.groupBy(*_THEME_KEYS).agg(
        F.count("*").alias("posts"),
        F.avg("confidence").alias("mean_confidence"),
        F.max(F.struct("confidence", "id"))["id"].alias("example_id"),
    )
    kind_no = F.array_position(F.lit([SUBJECT, EVERYDAY, WORDLESS]), F.col("kind"))
    described = materialize(
        figures.join(typical, _THEME_KEYS, "left").withColumns(
            {"kind_no": kind_no, "size": -F.col("posts")}
        ),
        "themes",
    )
    theme_no = (
        F.when(F.col("kind") == WORDLESS, NO_THEME)
        .otherwise(F.col("place"))
        .cast("int")
    )
    numbered = with_row_numbers(described, [], ["kind_no", "size", "name"], "place")
    themes = numbered.withColumn("theme_no", theme_no)
    return Themes(
        placed.join(themes, _THEME_KEYS).select("id", "theme_no", "confidence"), themes
    )


def _tokenize_posts(statuses: DataFrame, keyword: str) -> DataFrame:
    lang = F.coalesce(F.lower("lang"), F.lit(""))
    posts = get_latest_posts(
        statuses,
        where=matches_keyword(F.col("text"), keyword),
        text=F.col("text"),
        lang=lang,
    )
    plain = F.regexp_replace(F.lower("text"), _NON_WORD_PATTERN, " ")
    words = F.array_distinct(F.regexp_extract_all(plain, F.lit(_WORD_PATTERN)))
    if keyword:
        words = F.filter(words, lambda word: ~word.contains(keyword.lower()))
    return posts.select("id", "lang", words.alias("words"))


def _compute_word_associations(posts: DataFrame, options: ThemeOptions) -> DataFrame:
    """``word``, ``other`` and the ``weight`` of the evidence, once in each direction.

    Copies of a text count once, so that they cannot vouch for each other. A word meets only the
    ``reach`` words after it, which keeps the pairs linear in the length of a post.
    """
    texts = materialize(
        posts.groupBy("words").agg(F.min("lang").alias("lang")), "texts"
    )
    at, size = F.col("at"), F.size("words")
    placed = texts.select("lang", "words", F.posexplode("words").alias("at", "word"))
    partners = F.least(at, F.lit(options.reach)) + F.least(
        size - at - 1, F.lit(options.reach)
    )
    ends = materialize(
        placed.groupBy("lang", "word")
        .agg(F.sum(partners).alias("ends"))
        .filter("ends > 0"),
        "word-ends",
    )
    totals = materialize(
        ends.groupBy("lang").agg(F.sum("ends").alias("total")), "language-ends"
    )
    # The product of two words' entries, summed over languages, is how often chance pairs them.
    entry = F.struct("lang", F.col("ends") / F.sqrt("total"))
    profiles = (
        ends.join(totals, "lang")
        .groupBy("word")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("profile"))
    )

    near = placed.select(
        "word", F.explode(F.slice("words", at + 2, options.reach)).alias("other")
    )
    pairs = near.groupBy(
        F.least("word", "other").alias("word"),
        F.greatest("word", "other").alias("other"),
    ).count()
    # Read from storage, the profiles can be broadcast, or else the pairs of a common word can be split.
    profiles = materialize(profiles, "word-profiles")
    pairs = (
        pairs.filter(F.col("count") >= options.least_texts)
        .join(profiles, "word")
        .join(profiles.toDF("other", "other_profile"), "other")
    )
    products = F.map_values(
        F.map_zip_with(
            "profile",
            "other_profile",
            lambda _, one, other: F.coalesce(one * other, F.lit(0.0)),
        )
    )
    seen, expected = F.col("count"), F.col("expected")
    weighed = pairs.withColumn(
        "expected", F.aggregate(products, F.lit(0.0), lambda total, own: total + own)
    )
    weighed = weighed.withColumn(
        "weight", seen * F.log(seen / expected) - (seen - expected)
    )
    # The log-likelihood ratio must outweigh the number of pairs that could have stood out by chance.
    least_weight = math.log(
        1 + (collect_aggregates(totals, ends=F.sum("total")).ends or 0) / 2
    )
    strong = weighed.filter(
        (seen >= options.least_lift * expected) & (F.col("weight") >= least_weight)
    )
    both_ways = F.array(
        F.struct("word", "other"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other")),
    )
    return materialize(strong.select(F.inline(both_ways), "weight"), "associations")


def _detect_communities(links: DataFrame, options: ThemeOptions) -> DataFrame:
    """Each ``word`` with its ``subject``, which is named after one of its words.

    Words take the label with most weight among their neighbours. A word's own label weighs as much
    as its strongest link, so that two words do not swap labels for ever. Rounds go on until the labels
    are those of two rounds before. With symmetric weights that always comes about (Poljak and Sůra,
    1983), and from then on nothing new can happen.
    """
    loops = (
        links.groupBy("word")
        .agg(F.max("weight").alias("weight"))
        .select("word", F.col("word").alias("other"), "weight")
    )
    # Whole numbers add up alike in any order, so a tie is a tie in every round.
    whole = F.ceil(F.col("weight") * _WEIGHT_SCALE)
    looped = materialize(links.union(loops).withColumn("weight", whole), "word-links")
    votes = looped.withColumns({"label": F.col("other"), "before": F.col("other")})
    while True:
        own = F.max(
            F.when(F.col("word") == F.col("other"), F.struct("label", "before"))
        ).alias("own")
        tallies = votes.groupBy("word", "label").agg(
            F.sum("weight").alias("weight"), own
        )
        best = F.min(F.struct(-F.col("weight"), "label"))["label"].alias("label")
        history = [
            F.max("own")["label"].alias("before"),
            F.max("own")["before"].alias("two_before"),
        ]
        labels = materialize(tallies.groupBy("word").agg(best, *history), "labels")
        same = {
            name: F.bool_and(F.col("label") == F.col(name))
            for name in ("before", "two_before")
        }
        if any(is_same is not False for is_same in collect_aggregates(labels, **same)):
            break
        votes = looped.join(
            labels.select(F.col("word").alias("other"), "label", "before"), "other"
        )
    labels = _merge_communities(labels.select("word", "label"), links)
    large = (
        labels.groupBy("label").count().filter(F.col("count") >= options.least_words)
    )
    return materialize(
        labels.join(large, "label").select("word", F.col("label").alias("subject")),
        "subjects",
    )


def _merge_communities(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join each community to a weightier one with which it has more weight than within itself.

    Propagation alone can leave the words of one subject in two camps of about equal size.
    """
    while True:
        labelled = links.join(labels, "word").join(
            labels.toDF("other", "target"), "other"
        )
        between = materialize(
            labelled.groupBy("label", "target").agg(F.sum("weight").alias("weight")),
            "camps",
        )
        inner = F.sum(
            F.when(F.col("label") == F.col("target"), F.col("weight")).otherwise(0.0)
        )
        within = between.groupBy("label").agg(inner.alias("within"))
        weighed = between.join(within, "label").join(
            within.toDF("target", "target_within"), "target"
        )
        is_weightier = F.expr("(target_within, target) > (within, label)")
        moves = weighed.filter(
            is_weightier & (F.col("weight") > F.col("within"))
        ).groupBy("label")
        moves = materialize(
            moves.agg(F.max(F.struct("weight", "target"))["target"].alias("target")),
            "moves",
        )
        if moves.isEmpty():
            return labels
        moved = labels.join(moves, "label", "left").select(
            "word", F.coalesce("target", "label").alias("label")
        )
        labels = materialize(moved, "labels")


def _assign_themes(posts: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each post with its ``words``, the ``kind`` and ``name`` of its theme, and the ``confidence``."""
    votes = (
        posts.select("id", F.explode("words").alias("word"))
        .join(subjects, "word")
        .groupBy("id", "subject")
        .count()
    )
    best = votes.groupBy("id").agg(
        F.min(F.struct(-F.col("count"), "subject"))["subject"].alias("subject"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    has_words = F.size("words") > 0
    kind = (
        F.when(F.col("subject").isNotNull(), SUBJECT)
        .when(has_words, EVERYDAY)
        .otherwise(WORDLESS)
    )
    name = F.coalesce("subject", F.when(has_words, F.col("lang")), F.lit(""))
    confidence = F.coalesce("share", F.lit(1.0))
    return posts.join(best, "id", "left").select(
        "id",
        "words",
        kind.alias("kind"),
        name.alias("name"),
        confidence.alias("confidence"),
    )
