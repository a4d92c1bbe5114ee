"""Top hashtags by distinct author count over a sliding window of the feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import fold_name, hashtags
from postflow.functions.times import floor_div, time_bucket_index, time_bucket_start
from postflow.plans.barrier import with_pushdown_barrier
from postflow.plans.reduce import get_top_n_per_group
from postflow.schemas import INT, LONG, STRING, TIMESTAMP, build_schema, require_columns
from postflow.session import settings
from postflow.sources.tables import AggregateTable
from postflow.streaming.run import Run
from postflow.streaming.sinks import to_table

TOP_N = 5
SLIDE = timedelta(minutes=15)
SLIDES_PER_WINDOW = 4

# Number of consecutive windows tracked by each bitmap, one bit per window.
BLOCK_WINDOWS = 64

# Spark flags chained aggregations because re-emitted rows can be double counted. Here only new rows are counted.
_CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def ranking_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the table where ``track_hashtags`` stores the top hashtags per window."""
    schema = build_schema(
        window_start=TIMESTAMP, rank_no=INT, hashtag=STRING, authors=LONG
    )
    return AggregateTable(spark, path, schema, _merge_rankings)


def track_hashtags(
    statuses: DataFrame, table: AggregateTable, run_options: Run
) -> StreamingQuery:
    """Rank hashtags by distinct author count in one-hour windows that slide every 15 minutes.

    Late data is never dropped. Counts only increase, so a window's new top hashtags come from its
    previous top hashtags and those updated by the batch. Each batch therefore writes only its top N
    updated hashtags and never reads the table. State consists of the counts, plus one row per hashtag,
    author and 16-hour block with bitmaps of the windows in which the author was already counted.
    """
    require_columns(statuses, "text", "created_at", "author.screen_name")
    occurrences = (
        statuses.filter(F.col("text").contains("#"))
        .filter(
            F.col("created_at").isNotNull() & F.col("author.screen_name").isNotNull()
        )
        .select(
            time_bucket_index(F.col("created_at"), SLIDE).alias("slot"),
            fold_name(F.col("author.screen_name")).alias("author"),
            F.explode(hashtags(F.col("text"))).alias("hashtag"),
        )
    )
    counts = (
        _first_appearances(occurrences)
        .groupBy(
            time_bucket_start(F.col("first_slot"), SLIDE).alias("window_start"),
            "hashtag",
        )
        .agg(F.count("*").alias("authors"))
    )
    with settings(statuses.sparkSession, _CHAINED_AGGREGATION_SETTINGS):
        return to_table(counts, table, run_options, _top_hashtags_per_window, "update")


def _first_appearances(occurrences: DataFrame) -> DataFrame:
    """Emit ``hashtag`` and ``first_slot`` the first time an author uses a hashtag in a window.

    A streaming aggregate does not expose its previous state, so each bitmap is tagged with its batch
    timestamp, and new windows are the bits that no other batch has set. Map-side partial aggregation
    prevents skew when one author produces many rows.
    """
    first_slot = F.col("slot") - (SLIDES_PER_WINDOW - 1)
    blocks = F.sequence(
        floor_div(first_slot, BLOCK_WINDOWS), floor_div(F.col("slot"), BLOCK_WINDOWS)
    )
    offset = (first_slot - F.col("block") * BLOCK_WINDOWS).cast("int")
    base_mask = F.lit(2**SLIDES_PER_WINDOW - 1).cast("long")
    window_mask = F.when(
        offset >= 0, F.call_function("shiftleft", base_mask, offset)
    ).otherwise(F.call_function("shiftright", base_mask, -offset))
    bitmap = F.struct(
        F.current_timestamp().alias("batch"), window_mask.alias("windows")
    )
    state_df = (
        occurrences.withColumn("block", F.explode(blocks))
        .withColumn("bitmap", bitmap)
        .groupBy("hashtag", "author", "block")
        .agg(F.collect_set("bitmap").alias("bitmaps"))
        .withColumn("batch", F.current_timestamp())
    )

    def merge_bitmaps(bitmaps: Column) -> Column:
        return F.aggregate(
            bitmaps,
            F.lit(0).cast("long"),
            lambda acc, entry: acc.bitwiseOR(entry["windows"]),
        )

    previous_mask = merge_bitmaps(
        F.filter("bitmaps", lambda entry: entry["batch"] != F.col("batch"))
    )
    new_windows_df = with_pushdown_barrier(
        state_df, "new", merge_bitmaps(F.col("bitmaps")).bitwiseXOR(previous_mask)
    )
    bits_df = new_windows_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_WINDOWS - 1)))
    )
    return bits_df.filter(F.getbit("new", "bit") == 1).select(
        "hashtag", (F.col("block") * BLOCK_WINDOWS + F.col("bit")).alias("first_slot")
    )


def _top_hashtags_per_window(counts: DataFrame) -> DataFrame:
    return get_top_n_per_group(
        counts, ["window_start"], [F.desc("authors"), F.col("hashtag")], TOP_N
    )


def _merge_rankings(rankings: DataFrame) -> DataFrame:
    return _top_hashtags_per_window(
        rankings.groupBy("window_start", "hashtag").agg(
            F.max("authors").alias("authors")
        )
    )
