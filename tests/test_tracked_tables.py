"""Streaming tables match their reference SQL regardless of batching, crashes and compaction."""

import pytest

from postflow.operators.keywords import KeywordMatcher
from postflow.queries import live_sql
from postflow.schemas import CONTENT_TOPIC, INFO_TOPIC, MESSAGE, ROUTE, STATUS
from postflow.sources.parquet import BatchLimit, stream_parquet
from postflow.sources.topics import filter_topics
from postflow.streaming import (
    hashtags,
    keyword_traffic,
    latest_counts,
    record_join,
    sessions,
    sinks,
)
from postflow.streaming.subscribers import Subscription
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    time_at,
    drain,
    delete_last_commit,
    make_df,
    append_parquet_file,
    status,
    make_message,
)


def windows(spark, stream, path, run, tables):
    table = keyword_traffic.window_table(spark, path)
    keyword_traffic.count_windows(stream, table, "stream", run).awaitTermination()
    return table.read()


def spikes(spark, stream, path, run, tables):
    alerts = keyword_traffic.alert_table(spark, path)
    routes_df = spark.createDataFrame(tables["keyword_routes"])
    keyword_traffic.watch_spikes(
        stream, KeywordMatcher(routes_df), alerts, run
    ).awaitTermination()
    return keyword_traffic.current_alerts(alerts)


def rankings(spark, stream, path, run, tables):
    table = hashtags.ranking_table(spark, path)
    hashtags.track_hashtags(stream, table, run).awaitTermination()
    return table.read()


def author_sessions(spark, stream, path, run, tables):
    table = sessions.session_table(spark, path)
    sessions.track_sessions(stream, table, run).awaitTermination()
    return sessions.current_sessions(table)


def pairs(spark, stream, path, run, tables):
    table = record_join.pair_table(spark, path)
    content_df = filter_topics(stream, CONTENT_TOPIC)
    info_df = filter_topics(stream, INFO_TOPIC)
    record_join.join_records(content_df, info_df, table, run).awaitTermination()
    return table.read()


def counts(spark, stream, path, run, tables):
    table = latest_counts.count_table(spark, path)
    latest_counts.track_counts(
        stream, Subscription(INFO_TOPIC), table, run
    ).awaitTermination()
    return latest_counts.current_counts(table)


@pytest.mark.parametrize(
    "job, source, schema, sql",
    [
        (windows, "statuses", STATUS, live_sql.STREAM_KEYWORD_WINDOWS),
        (spikes, "statuses", STATUS, live_sql.STREAM_KEYWORD_SPIKES),
        (rankings, "statuses", STATUS, live_sql.STREAM_TRENDING_HASHTAGS),
        (author_sessions, "statuses", STATUS, live_sql.STREAM_AUTHOR_SESSIONS),
        (pairs, "topic_messages", MESSAGE, live_sql.STREAM_JOIN_RECORDS),
        (counts, "topic_messages", MESSAGE, live_sql.STREAM_LATEST_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_table_matches_sql_after_every_run(
    spark, tmp_path, monkeypatch, awkward_tables, job, source, schema, sql
):
    """Rows arrive in random order, and each run replays the last batch of the previous run."""
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    data_dir, run = tmp_path / "data", drain(tmp_path)
    append_parquet_file(
        data_dir / "keyword_routes.parquet", awkward_tables["keyword_routes"]
    )
    first, second, third, fourth, fifth = awkward.parts(awkward_tables[source], 5)
    for batches in ([first, second], [third, first.slice(0, 0)], [fourth, fifth]):
        for batch in batches:
            source_dir = append_parquet_file(data_dir / f"{source}.parquet", batch)
        stream = stream_parquet(spark, source_dir, schema, BatchLimit(files=1))
        row_count = assert_matches_sql(
            job(spark, stream, str(tmp_path / "table"), run, awkward_tables),
            sql,
            data_dir,
        )
        delete_last_commit(run)
    assert row_count > 0 and any((tmp_path / "table").glob("base-*"))


def test_late_post_merges_sessions_and_duplicate_post_id_counts_once(spark, tmp_path):
    run = drain(tmp_path)

    def process_batch(*rows):
        posts = [
            status(post_id, created_at=time_at(minutes=minute))
            for post_id, minute in rows
        ]
        stream = stream_parquet(
            spark, append_parquet_file(tmp_path / "statuses", posts, STATUS), STATUS
        )
        return author_sessions(spark, stream, str(tmp_path / "table"), run, None).drop(
            "screen_name"
        )

    assert_rows_equal(
        process_batch((1, 0), (1, 60)),
        [(time_at(), time_at(), 1), (time_at(minutes=60), time_at(minutes=60), 1)],
    )
    assert_rows_equal(process_batch((2, 30)), [(time_at(), time_at(minutes=60), 2)])


def test_session_boundaries_are_exact_with_changed_timestamps_and_missing_fields(
    spark, tmp_path
):
    def make_post(post_id, minute, name="ann"):
        return status(
            post_id,
            name=name,
            created_at=None if minute is None else time_at(minutes=minute),
        )

    # Synthetic batches. Minute 55 is outside the session gap of minute 10, but its half-hour bucket starts within it.
    batches = [
        [
            make_post(1, 10),
            make_post(1, 10),
            make_post(1, 55, "Ann"),
            make_post(2, None),
            make_post(3, 30, None),
            make_post(1, 0, ""),
        ],
        [
            make_post(1, 59),
            make_post(1, 5),
            make_post(4, 200),
            make_post(4, 215),
            make_post(4, -31),
        ],
        [make_post(1, 5), make_post(5, 30), make_post(4, 60)],
    ]
    data_dir = tmp_path / "data"
    path = str(tmp_path / "table")
    run = drain(tmp_path)
    for batch in batches:
        stream = stream_parquet(
            spark,
            append_parquet_file(data_dir / "statuses.parquet", batch, STATUS),
            STATUS,
        )
        sessions_df = author_sessions(spark, stream, path, run, None)
        assert_matches_sql(sessions_df, live_sql.STREAM_AUTHOR_SESSIONS, data_dir)
        sessions.session_table(spark, path).compact()


def test_session_batch_shuffles_once_after_stateful_operator(spark, tmp_path):
    table = sessions.session_table(spark, tmp_path / "table")
    plans = []
    write_step = table.write_step

    def capture_plan_and_write(df, step):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_step(df, step)

    table.write_step = capture_plan_and_write
    stream = stream_parquet(
        spark,
        append_parquet_file(tmp_path / "statuses", [status(1), status(None)], STATUS),
        STATUS,
    )
    sessions.track_sessions(stream, table, drain(tmp_path)).awaitTermination()
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert_rows_equal(
        sessions.current_sessions(table), [("ann", time_at(), time_at(), 1)]
    )


def test_stored_sessions_outside_session_gap_are_not_merged_again(spark, tmp_path):
    table = sessions.session_table(spark, str(tmp_path / "table"))
    run = drain(tmp_path)

    def process_batch(*rows):
        posts = [
            status(minute, name=name, created_at=time_at(minutes=minute))
            for name, minute in rows
        ]
        stream = stream_parquet(
            spark, append_parquet_file(tmp_path / "statuses", posts, STATUS), STATUS
        )
        sessions.track_sessions(stream, table, run).awaitTermination()

    process_batch(("ann", 0), ("ann", 100), ("ann", 160), ("bob", 130))
    table.compact()
    process_batch(("ann", 130))
    merge_inputs, merge_sessions = [], table.fold
    table.fold = lambda df: merge_inputs.append(df) or merge_sessions(df)
    spans = [("ann", 0, 0, 1), ("ann", 100, 160, 3), ("bob", 130, 130, 1)]
    expected = [
        (name, time_at(minutes=start), time_at(minutes=end), post_count)
        for name, start, end, post_count in spans
    ]
    assert_rows_equal(sessions.current_sessions(table), expected)
    (partial_sessions_df,) = merge_inputs
    assert_rows_equal(
        partial_sessions_df.select("screen_name", "first_post"),
        [("ann", time_at(minutes=m)) for m in (100, 130, 160)],
    )


def test_hourly_alert_spanning_three_batches_is_written_once(spark, tmp_path):
    alerts = keyword_traffic.alert_table(spark, tmp_path / "alerts")
    matcher = KeywordMatcher(make_df(spark, [(1, "t", "stream")], ROUTE))
    for hour, row_count in ((0, 1), (24, 10), (24, 1), (24, 1), (25, 1)):
        source_dir = append_parquet_file(
            tmp_path / "statuses",
            [status(1, received_at=time_at(hours=hour))] * row_count,
            STATUS,
        )
    stream = stream_parquet(spark, source_dir, STATUS, BatchLimit(files=1))
    keyword_traffic.watch_spikes(
        stream, matcher, alerts, drain(tmp_path)
    ).awaitTermination()
    deltas_df = alerts.deltas(*alerts.version().steps)
    assert_rows_equal(
        deltas_df.select("keyword", "hour_start"), [("stream", time_at(hours=24))]
    )
    assert_rows_equal(
        keyword_traffic.current_alerts(alerts), [("stream", time_at(hours=24), 12, 1)]
    )


def test_late_message_join_prunes_unrelated_hour_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 1)

    def process_batch(*messages):
        stream = stream_parquet(
            spark,
            append_parquet_file(tmp_path / "messages", list(messages), MESSAGE),
            MESSAGE,
        )
        return pairs(spark, stream, str(tmp_path / "table"), drain(tmp_path), None)

    process_batch(
        *[
            make_message(
                hour, CONTENT_TOPIC, {"Id": hour}, time=time_at(hours=hour, minutes=30)
            )
            for hour in range(6)
        ]
    )
    # Corrupt the hour partitions between the next two messages so that reading them fails the test.
    for partition_dir in sorted((tmp_path / "table" / "_seen").glob("base-*/hour=*"))[
        2:5
    ]:
        for path in partition_dir.glob("part-*"):
            path.write_bytes(b"x" * path.stat().st_size)
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 100)
    joined_df = process_batch(
        *[
            make_message(
                10 + hour,
                INFO_TOPIC,
                {"Id": hour},
                time=time_at(hours=hour, minutes=35),
            )
            for hour in (1, 5)
        ]
    )
    assert_rows_equal(
        joined_df.select("content_message_id", "info_message_id").dropna(),
        [(1, 11), (5, 15)],
    )
