"""Check near-duplicate groups against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from postflow.llm import linking, minhash, queries
from postflow.llm.components import connected_components
from postflow.session import settings
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_prose,
    load_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def deduplicate_by_brute_force(rows, shingle_size):
    shingle_sets = []
    for row in rows:
        words = split_words(row[1], lower=True)
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(
        [i for i, row in enumerate(rows) if row[0] is not None and shingle_sets[i]], 2
    ):
        if groups[a] is not groups[b] and 100 * min(
            len(shingle_sets[a]), len(shingle_sets[b])
        ) >= 80 * max(len(shingle_sets[a]), len(shingle_sets[b])):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= 80 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    group_ids = [min(rows[member][0] for member in group) for group in groups]
    return [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def test_query_matches_brute_force(spark, medium_data):
    expected = deduplicate_by_brute_force(load_sample_rows(spark, medium_data), 2)
    assert_rows_equal(queries.near_duplicate_groups(spark, medium_data), expected)
    assert not all(row[3] for row in expected)


@pytest.mark.parametrize("size, block_members", [(2, 16), (5, 1024)])
def test_large_groups_chains_and_shared_passages_match_brute_force(
    spark, size, block_members
):
    rng = random.Random(size)
    original, passage, mutated = (random_prose(rng, 150) for _ in range(3))
    texts = [
        replace_random_words(rng, original, rng.random() * 0.2 / size)
        for _ in range(150)
    ] + [original] * 20
    texts += [f"{passage} {random_prose(rng, rng.randrange(5, 60))}" for _ in range(80)]
    texts += [
        mutated := replace_random_words(rng, mutated, 0.06 / size) for _ in range(60)
    ]
    # One pair exactly at the Jaccard similarity threshold and one just below it.
    texts += [
        " ".join(f"{prefix}{i}" for i in range(num_shingles + size - 1))
        for prefix, num_shingles in (("p", 8), ("p", 10), ("q", 79), ("q", 100))
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    with settings(spark, NO_COALESCE_SETTINGS):
        actual_df = minhash.near_duplicates(
            make_documents_df(spark, rows),
            minhash.MinHash(size, block_members=block_members),
        )
        assert_rows_equal(actual_df, deduplicate_by_brute_force(rows, size))


def test_skips_comparing_documents_that_share_only_a_template(spark, monkeypatch):
    rng = random.Random(0)
    original_connect = linking._connect
    tile_row_counts = []
    template = random_prose(rng, 85)
    texts = [f"{template} {random_prose(rng, 16)}" for _ in range(600)]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[:8]]))

    def connect_spy(tiles, linker):
        if "shingles" in tiles.columns:
            tile_row_counts.append(tiles.count())
        return original_connect(tiles, linker)

    monkeypatch.setattr(linking, "_connect", connect_spy)
    actual_df = minhash.near_duplicates(
        make_documents_df(spark, rows), minhash.MinHash(2, block_members=50)
    )
    assert_rows_equal(actual_df, deduplicate_by_brute_force(rows, 2))
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 1.2 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_prose(random.Random(0), 200)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (7, text.upper()),
        (8, "own"),
        (9, None),
        (None, text),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = minhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(1000, 4000), 3000)
    edges = [*zip(chain, chain[1:]), *[(499, leaf) for leaf in range(500)]]
    with settings(spark, NO_COALESCE_SETTINGS):
        actual_df = connected_components(
            spark.createDataFrame(edges, "one long, other long")
        )
    assert_rows_equal(
        actual_df,
        [(node, 1000) for node in range(1001, 4000)]
        + [(node, 0) for node in range(1, 500)],
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.near_duplicates(make_documents_df(spark, [])).collect() == []
