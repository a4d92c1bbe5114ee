"""Expose per-key state from earlier micro-batches to the current one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_TIME = "batch_time"


def with_key_history(
    stream: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Union ``stream`` with one summary row for each key in the micro-batch.

    Only summary rows populate ``is_new``, which is true if no earlier batch contained the key,
    and the running ``aggregates`` for that key, which may reference ``BATCH_TIME``. The
    stream must be written in update mode.

    Unlike ``dropDuplicates``, this lets the batch choose which row to keep per key, stores
    only the aggregates in state, and pre-aggregates hot keys before the shuffle.
    """
    history = (
        stream.withColumn(BATCH_TIME, F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min(BATCH_TIME) == F.max(BATCH_TIME)).alias("is_new"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    return stream.unionByName(history, allowMissingColumns=True)
