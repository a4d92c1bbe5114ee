"""Running keyword counts per time window, with spike alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import matches_keyword
from postflow.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    floor_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from postflow.operators.keywords import KeywordMatcher
from postflow.schemas import LONG, STRING, TIMESTAMP, build_schema, require_columns
from postflow.sources.tables import CHANGE, AggregateTable, KeyedTable, Table
from postflow.streaming.run import Run
from postflow.streaming.sinks import (
    claim_table,
    compact_if_due,
    for_each_batch,
    to_table,
)

BASELINE_HOURS = 24

_ALERT_KEY = ["keyword", "hour_start"]


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for ``count_windows``."""
    schema = build_schema(
        window_start=TIMESTAMP, lang=STRING, status_rows=LONG, matches=LONG
    )
    return KeyedTable(spark, path, schema, ["window_start", "lang"])


def count_windows(
    statuses: DataFrame,
    table: KeyedTable,
    keyword: str,
    run_options: Run,
    window_duration: timedelta = timedelta(minutes=10),
    max_delay: timedelta = HOUR,
) -> StreamingQuery:
    """Count total and matching statuses per creation-time window and language.

    A status is dropped only if it lacks a timestamp or was received more than ``max_delay``
    after its creation. There is no watermark, so out-of-order files cannot cause data
    loss. State consists of two counters per window and language.
    """
    require_columns(statuses, "text", "lang", "created_at", "received_at")
    created_at = F.col("created_at")
    counts = (
        statuses.filter(
            micros_between(created_at, F.col("received_at")) <= to_micros(max_delay)
        )
        .groupBy(
            floor_timestamp(created_at, window_duration).alias("window_start"), "lang"
        )
        .agg(
            F.count("*").alias("status_rows"),
            F.count_if(matches_keyword(F.col("text"), keyword)).alias("matches"),
        )
    )
    return to_table(
        counts.withColumn(CHANGE, F.lit("counted")), table, run_options, mode="update"
    )


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the table of ``watch_spikes`` alerts and their thresholds. Read it with ``current_alerts``."""
    return Table(
        spark,
        path,
        build_schema(
            keyword=STRING, hour_start=TIMESTAMP, least_matches=LONG, factor=LONG
        ),
    )


def watch_spikes(
    statuses: DataFrame,
    matcher: KeywordMatcher,
    alerts: Table,
    run_options: Run,
    min_matches: int = 10,
    spike_factor: int = 3,
) -> StreamingQuery:
    """Alert when a keyword's hourly count exceeds ``spike_factor`` times its mean over the previous 24 hours.

    Each batch adds to a table of hourly counts, which grows with the number of keywords and
    hours rather than with feed volume. An alert is written once, by the first batch after which its
    hour meets the thresholds, and stores no counts that later batches could change.
    """
    require_columns(statuses, "text", "received_at")
    received_statuses = statuses.select("text", "received_at").filter(
        F.col("received_at").isNotNull()
    )
    claim_table(alerts, run_options)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        alert_sink = alerts.using(batch_df.sparkSession)
        hourly_counts = _hourly_table(alert_sink)
        hourly_counts.write_step(_count_hourly_matches(batch_df, matcher), batch_id)
        thresholds = {
            "least_matches": F.lit(min_matches).cast(LONG),
            "factor": F.lit(spike_factor).cast(LONG),
        }
        spikes = (
            _with_hourly_baseline(hourly_counts.read())
            .withColumns(thresholds)
            .filter(_is_spike())
        )
        alert_sink.write_step(
            spikes.join(alert_sink.read(), _ALERT_KEY, "left_anti"), batch_id
        )
        compact_if_due(hourly_counts)
        compact_if_due(alert_sink)
        return True

    return for_each_batch(received_statuses, run_options, write_batch)


def current_alerts(alerts: Table) -> DataFrame:
    """Return alerts with their current counts, excluding those invalidated by late-arriving baseline data."""
    alerts_with_counts = alerts.read().join(
        _with_hourly_baseline(_hourly_table(alerts).read()), _ALERT_KEY
    )
    return alerts_with_counts.filter(_is_spike()).select(
        *_ALERT_KEY, "matches", "previous_matches"
    )


def _hourly_table(alerts: Table) -> AggregateTable:
    def sum_matches(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("keyword", "hour").agg(
            F.sum("matches").alias("matches")
        )

    return AggregateTable(
        alerts.spark,
        f"{alerts.root}/_hourly",
        build_schema(keyword=STRING, hour=LONG, matches=LONG),
        sum_matches,
    )


def _count_hourly_matches(statuses: DataFrame, matcher: KeywordMatcher) -> DataFrame:
    """Count matches per keyword and hour. The null keyword counts all rows, which records when the feed began."""
    return (
        matcher.tag(statuses)
        .select(
            time_bucket_index(F.col("received_at"), HOUR).alias("hour"),
            F.explode(F.array_append("labels", F.lit(None))).alias("keyword"),
        )
        .groupBy("keyword", "hour")
        .agg(F.count("*").alias("matches"))
    )


def _with_hourly_baseline(counts: DataFrame) -> DataFrame:
    matches = F.col("matches")
    previous_matches = F.col("previous_matches")
    baseline_window = (
        Window.partitionBy("keyword").orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    )
    first_hour = counts.agg(F.min("hour")).first()[0] or 0
    return (
        counts.filter(F.col("keyword").isNotNull())
        .withColumn(
            "previous_matches",
            F.coalesce(F.sum(matches).over(baseline_window), F.lit(0)),
        )
        .filter(F.col("hour") >= first_hour + BASELINE_HOURS)
        .select(
            "keyword",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            matches,
            previous_matches,
        )
    )


def _is_spike() -> Column:
    matches = F.col("matches")
    exceeds_threshold = matches * BASELINE_HOURS > F.col("previous_matches") * F.col(
        "factor"
    )
    return (matches >= F.col("least_matches")) & exceeds_threshold
