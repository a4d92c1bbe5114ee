"""Distributed row numbering for very large groups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.times import time_bucket_index
from postflow.plans.materialize import materialize

# Maximum rows per group and time bucket, since a single task has to sort them.
MOST_IN_A_SLOT = 100_000

_UNDATED_SLOT = -(2**63)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    slot: timedelta | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. The keys must not be null.

    Each group is split into partitions, so it spans as many tasks as it needs. Only the partition
    sizes, one row each, are brought together to compute the offsets.

    If ``df`` is materialized and ``order`` starts with a timestamp, pass a time bucket width as ``slot``.
    Bucket sizes are computed from the keys and timestamps alone, and the full rows are shuffled only once.
    Without ``slot``, or if a bucket is too large for one task, a sorted, range-partitioned copy is used.
    """
    if slot is None:
        return _number_rows_by_range(df, keys, order, name)
    bucketed = df.withColumn(
        "_slot",
        F.coalesce(time_bucket_index(F.col(order[0]), slot), F.lit(_UNDATED_SLOT)),
    )
    sizes = bucketed.groupBy(*keys, "_slot").agg(F.count("*").alias("_size"))
    running_total = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slot"))
    offsets = materialize(
        sizes.withColumn("_before", running_total - F.col("_size")), "slots"
    )
    if not offsets.filter(F.col("_size") > MOST_IN_A_SLOT).isEmpty():
        return _number_rows_by_range(df, keys, order, name)
    # The join reuses the window's shuffle and sort. The bucket comes first, since many rows may share keys.
    window = Window.partitionBy("_slot", *keys).orderBy(*order)
    numbered = bucketed.withColumn("_row", F.row_number().over(window)).join(
        offsets, ["_slot", *keys]
    )
    return numbered.select(*df.columns, (F.col("_before") + F.col("_row")).alias(name))


def _number_rows_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group using range partitions and per-partition offsets.

    Spark resamples range boundaries for each query, so the rows are materialized with their
    partition IDs before being counted.
    """
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    numbered = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    sizes = numbered.groupBy(*keys, "_range").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last")
    )
    running_total = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = materialize(
        sizes.select(*keys, "_range", (running_total - F.col("_last")).alias("_shift")),
        "shifts",
    )
    return numbered.join(offsets, [*keys, "_range"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(name)
    )
