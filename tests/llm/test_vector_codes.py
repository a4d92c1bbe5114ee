"""Check product quantisation with dual-tree Lloyd's k-means against brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.llm import dual_tree, queries, vector_codes
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest_by_brute_force(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)


def codes_by_brute_force(rows, num_subspaces=16, num_centroids=64, num_iterations=2):
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    dimension = (
        math.ceil(max(len(row[1]) for row in rows) / num_subspaces) * num_subspaces
    )
    padded = [
        [math.floor(256 * x) for x in row[1]] + [0] * (dimension - len(row[1]))
        for row in rows
    ]
    subspaces = np.array(padded).reshape(len(rows), num_subspaces, -1).swapaxes(0, 1)
    codebooks = subspaces[:, :num_centroids].copy()
    for _ in range(num_iterations):
        for subvectors, codebook in zip(subspaces, codebooks):
            nearest = nearest_by_brute_force(subvectors, codebook)
            for index in set(nearest):
                codebook[index] = (
                    subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
    codes = np.array(
        [
            nearest_by_brute_force(subvectors, codebook)
            for subvectors, codebook in zip(subspaces, codebooks)
        ]
    )
    errors = sum(
        ((subvectors - codebook[code]) ** 2).sum(axis=1)
        for subvectors, codebook, code in zip(subspaces, codebooks, codes)
    ).tolist()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return [
        (row[0], bytes(code.tolist()).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes.T, errors)
    ]


def compress_vectors(spark, data_dir, vectors_df):
    vectors_df.write.parquet(str(data_dir / "embeddings.parquet"))
    return queries.compressed_vectors(spark, str(data_dir))


@settings(max_examples=300, deadline=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.integers(1, 400),
    size=st.integers(1, 70),
    width=st.integers(1, 5),
    spread=st.sampled_from([1, 3, 100, 10**8]),
    leaf_points=st.sampled_from([1, 2, 16]),
)
def test_dual_tree_assignment_matches_brute_force_including_ties(
    seed, count, size, width, spread, leaf_points
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (num_rows, width)) for num_rows in (count, size)
    )
    actual = dual_tree.assign(points, centroids, leaf_points)
    nearest = nearest_by_brute_force(points, centroids)
    assert actual.nearest.tolist() == nearest.tolist()
    assert actual.counts.tolist() == np.bincount(nearest, minlength=size).tolist()
    assert actual.sums.tolist() == [
        points[nearest == index].sum(axis=0).tolist() for index in range(size)
    ]


def test_dual_tree_prunes_most_distance_computations_and_bulk_assigns_duplicates():
    points = np.random.default_rng(0).normal(0, 32, (50_000, 4)).astype(np.int64)
    centroids = points[:64]
    assert (
        dual_tree.assign(points, centroids).measured < len(points) * len(centroids) / 10
    )
    assert (
        dual_tree.assign(
            points[:1].repeat(5000, axis=0), centroids.repeat(2, axis=0)
        ).measured
        == 0
    )


def test_query_matches_brute_force_on_sample_data(spark, medium_data):
    rows = [
        tuple(row) for row in queries.table(spark, medium_data, "embeddings").collect()
    ]
    assert_rows_equal(
        queries.compressed_vectors(spark, medium_data), codes_by_brute_force(rows)
    )


@pytest.mark.parametrize("count", [1, 20, 300])
def test_query_matches_brute_force_on_edge_cases_across_partitions(
    spark, tmp_path, count
):
    rng = np.random.default_rng(count)
    valid_vectors = rng.normal(0, 0.2, (count, 32)).astype(np.float32).tolist()
    rows = [
        (10 + i, vector, [None, 1, 2][i % 3]) for i, vector in enumerate(valid_vectors)
    ]
    rows += [rows[0]] * (count // 2) + [
        (None, valid_vectors[0], 1),
        (10, [0.5] * 32, None),
    ]
    rows += [
        (1, None, 1),
        (2, [None] * 32, 1),
        (3, [math.nan] * 32, 1),
        (4, [0.0, -math.inf], 9),
    ]
    rows += [(5, [], 3), (6, [-1e-9, 1000.0], 3), (7, [0.25] * 33, 3)]
    extra_columns = {
        name: F.lit("extra")
        for name in ("code", "error", "label_error", "cell", "_group")
    }
    vectors_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA)
        .withColumns(extra_columns)
        .repartition(7)
    )
    assert_rows_equal(
        compress_vectors(spark, tmp_path, vectors_df), codes_by_brute_force(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [math.nan], 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert (
        compress_vectors(
            spark, tmp_path, spark.createDataFrame(rows, VECTOR_SCHEMA)
        ).collect()
        == []
    )


def test_reconstruction_error_matches_reported_error(spark, medium_data):
    vectors_df = queries.table(spark, medium_data, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors_df, parts=8, entries=256, rounds=1)
    codes_df = vector_codes.encode(vectors_df, codebooks)
    original_vectors = {
        row.vec_id: np.array(row.embedding) for row in vectors_df.collect()
    }
    for vec_id, error, reconstructed in vector_codes.decode(
        codes_df, codebooks, ("vec_id", "error")
    ).collect():
        residual = np.floor(original_vectors.pop(vec_id) * 256) - np.floor(
            np.array(reconstructed) * 256
        )
        assert (residual**2).sum() == error
    assert not original_vectors


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="too large"):
        vector_codes.fit_codebooks(
            spark.createDataFrame([(1, [1e30] * 16, 1)], VECTOR_SCHEMA)
        )
