"""Helpers for highly selective or skewed joins against a large table.

Selective joins hash their keys into at most ``NUM_BUCKETS`` buckets, which bounds the broadcast size
regardless of the number of keys. Rows outside those buckets skip the shuffle. With enough keys
every bucket is occupied, and the join degrades to a regular shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.plans.materialize import materialize

NUM_BUCKETS = 1 << 22


def row_key() -> Column:
    """Return a hash key that distinguishes documents even if ``doc_id`` is null or reused for different text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``key``, where the key may be heavily skewed.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    An aggregate on the join key does not, so it is materialized first.
    """
    return df.join(materialize(agg_df, f"by-{key}"), key, how)


def _bucket_join(df: DataFrame, key: Column, keys_df: DataFrame, how: str) -> DataFrame:
    buckets = keys_df.select(
        F.pmod(F.xxhash64(keys_df.columns[0]), F.lit(NUM_BUCKETS)).alias("bucket")
    ).distinct()
    bucketed_df = df.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).alias("bucket"),
    )
    return bucketed_df.join(F.broadcast(buckets), "bucket", how).select("row.*")


def prefilter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in the single-column ``keys_df``, plus false positives from bucket collisions."""
    return _bucket_join(df, key, keys_df, "left_semi")


def transform_candidate_rows(
    df: DataFrame,
    key: Column,
    keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the rows selected by ``prefilter_by_keys`` and pass the rest through unchanged."""
    return _bucket_join(df, key, keys_df, "left_anti").union(
        transform(prefilter_by_keys(df, key, keys_df))
    )


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in the single-column ``keys_df``."""
    keyed_df = df.select(F.struct("*").alias("row"), key.alias("key"))
    unmatched_df = transform_candidate_rows(
        keyed_df,
        F.col("key"),
        keys_df,
        lambda candidates: candidates.join(
            keys_df.toDF("key"), "key", "left_anti"
        ).select("row", "key"),
    )
    return unmatched_df.select("row.*")
