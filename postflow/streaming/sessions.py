"""Incremental sessionization of each author's posts, independent of arrival order.

Each batch writes partial sessions (``pieces``): intervals of an author's activity, each with a count
of newly seen posts. Nearby partial sessions are merged on read, so a late row can bridge two sessions
without a rewrite. An author has at most one partial session per batch and 30-minute slot, so
even a constantly active account is bounded by elapsed time, not post volume. Compaction stores merged
sessions, and only those that newer partial sessions can affect are merged again.

A post is counted once, in the slot where it was first seen (``home``). A redelivery with a timestamp
in another slot is stored as a cross-slot duplicate (``stray_id``, ``stray_home``) and counts toward
its own session, unless that session also contains the original slot. An author's posts in one slot
always share a session, so this check needs no exact timestamps. The streaming state tracks each
post's slots, so a batch never has to regroup rows by post.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import fold_name
from postflow.functions.times import (
    DAY,
    to_micros,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from postflow.plans.materialize import materialize
from postflow.schemas import LONG, STRING, TIMESTAMP, build_schema, require_columns
from postflow.session import settings
from postflow.sources.tables import AggregateTable
from postflow.streaming.history import BATCH_TIME, with_key_history
from postflow.streaming.run import Run
from postflow.streaming.sinks import to_table

SESSION_GAP = timedelta(minutes=30)

_PARTIAL_SESSION = build_schema(
    screen_name=STRING,
    first_post=TIMESTAMP,
    last_post=TIMESTAMP,
    posts=LONG,
    stray_id=LONG,
    stray_home=TIMESTAMP,
)

# The three stateful aggregation steps share one sort. With object hashing, each would fall back to its own sort.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def session_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the output table of ``track_sessions``. Read it with ``current_sessions``."""
    return AggregateTable(
        spark, path, _PARTIAL_SESSION, _merge_partial_sessions, _split_affected_sessions
    )


def track_sessions(
    statuses: DataFrame, table: AggregateTable, run: Run
) -> StreamingQuery:
    """Add each batch's timestamped statuses to their authors' sessions. Late data is never dropped."""
    require_columns(statuses, "id", "created_at", "author.screen_name")
    events = statuses.select(
        fold_name(F.col("author.screen_name")).alias("screen_name"), "id", "created_at"
    ).dropna()
    slot = _time_slot("created_at")
    original_slot = F.min(F.struct(BATCH_TIME, slot.alias("slot")))["slot"]
    with_history = with_key_history(
        events, ["screen_name", "id"], home=original_slot, slots=F.collect_set(slot)
    )
    with settings(statuses.sparkSession, _SORT_AGGREGATE_SETTINGS):
        return to_table(with_history, table, run, _pieces, "update")


def current_sessions(table: AggregateTable) -> DataFrame:
    """Return all sessions, including open ones, with first and last post times and distinct post counts.

    Only cross-slot duplicates are materialized, and only their authors' sessions are re-merged to assign them.
    """
    version = table.version()
    start = F.col("first_post")
    end = F.col("last_post")
    sessions = table.read(version).filter(F.col("stray_id").isNull())
    pieces = table.unfolded(version)
    duplicates = pieces.filter(F.col("stray_id").isNotNull()).select(
        "screen_name",
        "stray_id",
        "stray_home",
        start.alias("seen_at"),
        time_bucket_index(start, DAY).alias("day"),
    )
    duplicates = materialize(duplicates, "stray-posts")
    candidates = _merge_partial_sessions(
        pieces.join(duplicates, "screen_name", "left_semi")
    ).filter(F.col("stray_id").isNull())
    slot_range = _time_slot("first_post"), _time_slot("last_post")
    duplicate_counts = (
        candidates.select("screen_name", start, end)
        .withColumn(
            "day",
            F.explode(
                F.sequence(time_bucket_index(start, DAY), time_bucket_index(end, DAY))
            ),
        )
        .join(duplicates, ["screen_name", "day"])
        .filter(
            _time_slot("seen_at").between(*slot_range)
            & ~_time_slot("stray_home").between(*slot_range)
        )
        .groupBy("screen_name", start)
        .agg(F.count_distinct("stray_id").alias("visitors"))
    )
    return sessions.join(
        duplicate_counts, ["screen_name", "first_post"], "left"
    ).select(
        "screen_name",
        start,
        end,
        (F.col("posts") + F.coalesce("visitors", F.lit(0))).alias("posts"),
    )


def _time_slot(time_col: str) -> Column:
    return time_bucket_index(F.col(time_col), SESSION_GAP)


def _pieces(batch: DataFrame) -> DataFrame:
    """Build partial sessions, taking times from event rows, and counts and duplicates from history rows.

    A cross-slot duplicate has the start of its slot as ``first_post`` and a null ``last_post``.
    """
    slot, original_slot = F.col("slot"), F.col("home")
    with_slots = batch.withColumn(
        "slot", F.explode(F.coalesce("slots", F.array(_time_slot("created_at"))))
    )
    return with_slots.groupBy(
        "screen_name",
        "slot",
        F.when(slot != original_slot, F.col("id")).alias("stray_id"),
        F.when(
            slot != original_slot, time_bucket_start(original_slot, SESSION_GAP)
        ).alias("stray_home"),
    ).agg(
        F.coalesce(F.min("created_at"), time_bucket_start(slot, SESSION_GAP)).alias(
            "first_post"
        ),
        F.max("created_at").alias("last_post"),
        F.count_if((slot == original_slot) & F.col("is_new")).alias("posts"),
    )


def _split_affected_sessions(
    sessions: DataFrame, pieces: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``sessions`` into those that the new partial sessions may affect and the rest.

    Affected sessions end no earlier than ``SESSION_GAP`` before their author's first new partial session.
    """
    earliest_starts = pieces.groupBy(F.col("screen_name").alias("author")).agg(
        F.min("first_post").alias("since")
    )
    earliest_starts = materialize(earliest_starts, "active-authors")
    gap = micros_between(F.coalesce("last_post", "first_post"), F.col("since"))
    is_affected = (F.col("screen_name") == F.col("author")) & (
        gap <= to_micros(SESSION_GAP)
    )
    return sessions.join(earliest_starts, is_affected, "left_semi"), sessions.join(
        earliest_starts, is_affected, "left_anti"
    )


def _merge_partial_sessions(pieces: DataFrame) -> DataFrame:
    def merge_by(df: DataFrame, group_key: Column) -> DataFrame:
        return df.groupBy("screen_name", group_key).agg(
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.sum("posts").alias("posts"),
        )

    author_window = Window.partitionBy("screen_name").orderBy("first_post")
    previous_end = F.max("last_post").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(previous_end, F.col("first_post")) > to_micros(
        SESSION_GAP
    )
    numbered = (
        merge_by(
            pieces.filter(F.col("last_post").isNotNull()), _time_slot("first_post")
        )
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session_no", F.count_if("after_pause").over(author_window))
    )
    sessions = merge_by(numbered, F.col("session_no")).drop("session_no")
    duplicates = pieces.filter(F.col("stray_id").isNotNull()).distinct()
    return sessions.unionByName(duplicates, allowMissingColumns=True)
