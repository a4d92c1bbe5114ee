"""Tests for mention graph algorithms against exact results, and models against held-out or synthetic labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.operators import countries, mentions, retweets, themes
from postflow.queries import learning, learning_sql
from postflow.queries.learning import SPLIT_AT
from postflow.queries.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    time_at,
    connect_duckdb,
    status,
    make_statuses_df,
)

SCORED_POSTS_SQL = """
SELECT id, retweet_count, nullif(place.country, '') FROM statuses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
    AND created_at >= TIMESTAMPTZ '2024-03-09 00:00:00+00'"""

MATCHING_POSTS_SQL = """
SELECT id FROM statuses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1 AND contains(text, 'stream')"""


def make_links_df(spark, edges):
    return spark.createDataFrame(edges, "source string, target string")


def assert_is_page_rank(ranks_df, edges):
    """Assert that the PageRank scores match the random walk's stationary distribution, solved directly."""
    accounts = sorted({account for edge in edges for account in edge})
    account_index = {account: i for i, account in enumerate(accounts)}
    adjacency = np.zeros((len(accounts), len(accounts)))
    for source, target in edges:
        adjacency[account_index[source], account_index[target]] = 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0,
        0.85 * adjacency / np.maximum(out_degree, 1) + 0.15 / len(accounts),
        1 / len(accounts),
    )
    expected_scores = np.linalg.solve(
        np.eye(len(accounts)) - transition_matrix.T + 1, np.ones(len(accounts))
    )
    rows = sorted(ranks_df.collect())
    assert [row.screen_name for row in rows] == accounts
    assert [row.mentioned_by for row in rows] == adjacency.sum(axis=0).tolist()
    assert [row.score for row in rows] == pytest.approx(expected_scores, rel=0.01)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_mention_rank_matches_exact_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_is_page_rank(
        learning.mention_rank(spark, data_dir),
        connect_duckdb(data_dir).sql(learning_sql.MENTION_LINKS).fetchall(),
    )


def test_pagerank_with_sharded_hub_cycle_and_chain(spark):
    spokes = [f"fan{i}" for i in range(300)]
    edges = (
        [(spoke, "hub") for spoke in spokes]
        + [("hub", spoke) for spoke in spokes[:100]]
        + [("hub", "link0")]
    )
    edges += [(f"link{i}", f"link{i + 1}") for i in range(40)] + [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("fan0", "a"),
    ]
    assert_is_page_rank(
        mentions.compute_pagerank(make_links_df(spark, edges), links_per_shard=7), edges
    )


def test_connected_components_span_long_chains(spark):
    names = [f"n{i}" for i in range(3000)]
    random.Random(0).shuffle(names)
    leaves = [f"s{i}" for i in range(500)]
    edges = [
        *zip(names, names[1:]),
        *[("hub", leaf) for leaf in leaves],
        ("y", "x"),
        ("x", "y"),
    ]
    expected = [(name, "n0", 3000) for name in names] + [
        (name, "hub", 501) for name in ["hub", *leaves]
    ]
    assert_rows_equal(
        mentions.find_connected_components(make_links_df(spark, edges)),
        expected + [("x", "x", 2), ("y", "x", 2)],
    )


def test_retweet_model_meets_auc_threshold_on_held_out_posts(spark, medium_data):
    held_out = connect_duckdb(medium_data).sql(SCORED_POSTS_SQL).fetchall()
    scores = dict(learning.predict_retweets(spark, medium_data).collect())
    assert scores.keys() == {post[0] for post in held_out} and all(
        0 <= s <= 1 for s in scores.values()
    )
    positive_scores = np.array(
        [
            scores[post_id]
            for post_id, count, _ in held_out
            if count is not None and count > 0
        ]
    )
    negative_scores = np.array(
        [scores[post_id] for post_id, count, _ in held_out if count == 0]
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.7


def test_country_model_meets_accuracy_threshold_on_held_out_posts(spark, medium_data):
    rows = learning.infer_country(spark, medium_data).collect()
    held_out = connect_duckdb(medium_data).sql(SCORED_POSTS_SQL).fetchall()
    labels = sorted((post[0], post[2]) for post in held_out)
    assert sorted((row.id, row.given_country) for row in rows) == labels
    assert (
        np.mean(
            [
                row.predicted_country == row.given_country
                for row in rows
                if row.given_country
            ]
        )
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_data):
    statuses_df = Workspace(spark, awkward_data).table("statuses")
    is_training = F.col("created_at") < SPLIT_AT

    def mask_held_out(*columns):
        return statuses_df.withColumns(
            {column: F.when(is_training, F.col(column)) for column in columns}
        )

    scores = dict(retweets.retweet_chances(statuses_df, SPLIT_AT).collect())
    masked_scores = dict(
        retweets.retweet_chances(
            mask_held_out("retweet_count", "favorite_count"), SPLIT_AT
        ).collect()
    )
    assert scores and masked_scores == pytest.approx(scores)
    predictions_df = countries.likely_countries(statuses_df, SPLIT_AT).drop(
        "given_country"
    )
    assert predictions_df.filter("predicted_country IS NULL").isEmpty()
    assert_rows_equal(
        countries.likely_countries(mask_held_out("place"), SPLIT_AT).drop(
            "given_country"
        ),
        predictions_df,
    )


def test_models_handle_insufficient_training_data(spark):
    statuses_df = make_statuses_df(
        spark,
        status(1, retweet_count=3),
        status(2, None, None, created_at=time_at(days=6), lang=None),
    )
    assert_rows_equal(retweets.retweet_chances(statuses_df, SPLIT_AT), [(2, 0.75)])
    assert_rows_equal(
        countries.likely_countries(statuses_df, SPLIT_AT), [(2, None, None)]
    )
    assert_rows_equal(
        themes.find_themes(statuses_df, "stream").summary().select("theme_no", "posts"),
        [(0, 1)],
    )


def test_recovers_synthetic_themes_across_languages(spark):
    # Each synthetic post mixes a few words from one subject with filler words from one language.
    rng = random.Random(0)
    subjects = ["goal", "rain", "song"]
    languages = ["en", "fr"]
    posts = [status(-1, "stream"), status(-2, None)]
    subject_by_id = {}
    for post_id in range(1500):
        subject, lang = rng.choice(subjects), rng.choice(languages)
        words = [f"{subject}{rng.randrange(12)}" for _ in range(4)]
        words += [f"{lang}{int(rng.expovariate(0.1))}" for _ in range(8)]
        posts.append(status(post_id, f"#{' '.join(words)} stream", lang=lang))
        subject_by_id[post_id] = subject

    result = themes.find_themes(make_statuses_df(spark, *posts), "stream")
    theme_rows = (
        result.summary()
        .filter(F.col("theme_no") != themes.NO_THEME)
        .orderBy("theme_no")
        .collect()
    )
    theme_subjects = [
        {word[:4] for word in row.typical_words.split()} for row in theme_rows
    ]
    assert sorted(map(sorted, theme_subjects)) == [[subject] for subject in subjects]
    theme_by_id = dict(result.posts.select("id", "theme_no").collect())
    assert (
        theme_by_id.pop(-1) == themes.NO_THEME
        and theme_by_id.keys() == subject_by_id.keys()
    )
    assert (
        np.mean(
            [
                theme_subjects[theme_by_id[post] - 1] == {subject}
                for post, subject in subject_by_id.items()
            ]
        )
        > 0.98
    )


def test_sample_posts_cluster_by_subject_and_language(spark, medium_data):
    theme_rows = learning.discover_themes(spark, medium_data).collect()
    ((post_count,),) = (
        connect_duckdb(medium_data)
        .sql(f"SELECT count(*) FROM ({MATCHING_POSTS_SQL})")
        .fetchall()
    )
    assert sum(row.posts for row in theme_rows) == post_count
    # Most posts are in English with no specific subject, so that theme must be the largest by a wide margin.
    largest, second_largest = sorted(theme_rows, key=lambda row: -row.posts)[:2]
    assert (largest.kind, largest.name) == (
        themes.EVERYDAY,
        "en",
    ) and second_largest.posts < post_count / 5
    assert sorted(row.theme_no for row in theme_rows if row.typical_words) == list(
        range(1, 1 + sum(row.kind != themes.WORDLESS for row in theme_rows))
    )
    subject_words = [
        set(row.typical_words.split())
        for row in theme_rows
        if row.kind == themes.SUBJECT
    ]
    assert any(
        {"music", "album"} <= words and "cloud" not in words for words in subject_words
    )


def test_post_with_only_rare_words_is_assigned_a_theme(spark):
    statuses_df = make_statuses_df(
        spark, status(1, "stream unheard"), status(2, "stream")
    )
    assert_rows_equal(
        themes.find_themes(statuses_df, "stream").posts.drop("confidence"),
        [(1, 1), (2, themes.NO_THEME)],
    )
