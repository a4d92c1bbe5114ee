"""Test that a skewed join distributes a hot key (one third of all rows) across multiple tasks."""

import pytest
from pyspark.sql import functions as F

from postflow.llm.joins import join_skewed_aggregate
from postflow.session import settings

NUM_ROWS = 90_000

# Disable broadcast joins and lower the AQE thresholds so this small dataset triggers skew handling.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_skewed_aggregate_splits_hot_key_across_tasks(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, NUM_ROWS, 1, 8).select(
        join_key.alias("key"), F.xxhash64("id").alias("value")
    )
    counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))

    def count_hot_rows_per_task(joined_df):
        joined_pdf = joined_df.select(
            "size", "value", F.spark_partition_id().alias("task")
        ).toPandas()
        assert len(joined_pdf) == NUM_ROWS
        return joined_pdf[joined_pdf["size"] == NUM_ROWS // 3].groupby("task").size()

    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        baseline_counts = count_hot_rows_per_task(skewed_df.join(counts_df, "key", how))
        skew_join_counts = count_hot_rows_per_task(
            join_skewed_aggregate(skewed_df, counts_df, "key", how)
        )
    assert baseline_counts.tolist() == [NUM_ROWS // 3]
    assert (
        skew_join_counts.sum() == NUM_ROWS // 3
        and skew_join_counts.max() <= NUM_ROWS // 12
    )
