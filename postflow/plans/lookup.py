"""Skew-aware joins between a large DataFrame and a lookup table with one row per join key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.plans.materialize import materialize, collect_aggregates

# A key is hot if it accounts for at least 1 in N rows, which also caps the number of hot keys at N.
HOT_KEY_ONE_IN = 10_000


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    heavy_one_in: int = HOT_KEY_ONE_IN,
) -> DataFrame:
    """Left join ``df`` with ``lookup_df`` without sending all rows of a hot key to one task.

    Lookup entries for hot keys, which may include null, are broadcast, and only the remaining rows
    are shuffled. ``df`` is scanned three times, so it should be materialized.
    """
    keys, value_cols = list(keys), [
        name for name in lookup_df.columns if name not in keys
    ]
    counts = materialize(
        df.groupBy(*keys).agg(F.count("*").alias("_rows")), "key-counts"
    )
    total = collect_aggregates(counts, total=F.sum("_rows")).total or 0
    hot_lookup = counts.filter(F.col("_rows") * heavy_one_in >= total).join(
        lookup_df, keys, "left"
    )
    hot_lookup = materialize(
        hot_lookup.select(*[F.col(key).alias(f"_{key}") for key in keys], *value_cols),
        "heavy-keys",
    )
    keys_match = reduce(
        operator.and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    )
    unskewed = df.join(F.broadcast(hot_lookup), keys_match, "left_anti").join(
        lookup_df, keys, "left"
    )
    return (
        df.join(F.broadcast(hot_lookup), keys_match)
        .select(*df.columns, *value_cols)
        .unionByName(unskewed)
    )
