"""Dead-letter redrive, store migration and text export under failures and reruns."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postflow.operators import dead_letters, records, upkeep
from postflow.schemas import INFO_TOPIC, MESSAGE, SUBSCRIPTION, TOPIC_ORDER
from postflow.session import settings
from postflow.sources.lines import TextExportDestination
from postflow.sources.parquet import BatchLimit
from postflow.sources.storage import Location
from postflow.sources.topics import TopicStore, stream_messages
from postflow.streaming import migration, subscribers
from postflow.streaming.subscribers import Subscription
from tests.support import (
    assert_rows_equal,
    time_at,
    drain,
    make_df,
    append_parquet_file,
    messages_of,
    make_message,
)

# Synthetic dead letters as (payload, repaired payload) pairs. None means the message stays parked.
DEAD_LETTER_CASES = [
    (
        {"id": 1, "favcount": 2, "extra": [1]},
        {"Id": 1, "favCount": 2, "id": 1, "favcount": 2, "extra": [1]},
    ),
    ({"Id": "007", "country": "é\n"}, {"Id": 7, "country": "é\n"}),
    ({"id": "9223372036854775807"}, {"Id": 2**63 - 1, "id": "9223372036854775807"}),
    (
        {"Id": -3, "favCount": None, "favcount": "x"},
        {"Id": -3, "favCount": None, "favcount": "x"},
    ),
    ({"Id": None, "id": 4}, None),
    ({"ID": 4}, None),
    ({"Id": 4, "favcount": "2"}, None),
    ({"Id": 4, "favCount": 2**31}, None),
    *[
        ({"Id": invalid_id}, None)
        for invalid_id in (
            "",
            "-4",
            "4\n",
            " 4",
            "٤",
            "9223372036854775808",
            4.0,
            ["4"],
        )
    ],
    *[
        (malformed, None)
        for malformed in (b"", b'{"id":4', b'{"id":4}x', b'[{"id":4}]', b"\xff")
    ],
]


def inject_failure(df, condition):
    return df.withColumn(
        "payload",
        F.when(condition, F.raise_error("made-up failure")).otherwise(F.col("payload")),
    )


def test_redrive_retries_repairable_messages_once_and_preserves_dead_letters(
    spark, tmp_path
):
    messages = [
        make_message(n, INFO_TOPIC, payload, "wrong", props={"k": "v"})
        for n, (payload, _) in enumerate(DEAD_LETTER_CASES)
    ]
    store = TopicStore(spark, tmp_path)
    for batch in (messages[:2], messages[2:], []):
        store.publish(records.route_dead_letters(messages_of(spark, *batch)))
        outcomes_df = dead_letters.redrive(store)
    expected_outcomes = [
        dead_letters.REDRIVEN if repaired else dead_letters.PARKED
        for _, repaired in DEAD_LETTER_CASES
    ]
    assert_rows_equal(
        outcomes_df,
        [(n, INFO_TOPIC, outcome) for n, outcome in enumerate(expected_outcomes)],
    )
    retry_rows = store.read(f"{INFO_TOPIC}_retry").orderBy(*TOPIC_ORDER).collect()
    assert [
        (row.msg_key, json.loads(row.payload), row.props) for row in retry_rows
    ] == [
        (str(repaired["Id"]), repaired, {"k": "v", "redrive_of": str(n)})
        for n, (_, repaired) in enumerate(DEAD_LETTER_CASES)
        if repaired
    ]
    dead_letters_df = store.read(records.DEAD_LETTER_TOPIC).select("msg_key", "payload")
    assert_rows_equal(
        dead_letters_df, [("wrong", message["payload"]) for message in messages]
    )


def test_redrive_does_not_resend_retry_removed_by_compaction(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    messages = [
        make_message(count, INFO_TOPIC, {"Id": 1, "favCount": count})
        for count in (1, 2)
    ]
    store.publish(records.route_dead_letters(messages_of(spark, *messages)))
    dead_letters.redrive(store)
    upkeep.compact_messages(store)
    dead_letters.redrive(store)
    assert_rows_equal(
        records.decode_info(store.read(f"{INFO_TOPIC}_retry")).select("fav_count"),
        [(2,)],
    )


def test_failed_migration_completes_on_retry_and_subscribers_resume(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "new")
    messages_df = messages_of(
        spark,
        *[
            make_message(n, "a/b", str(n), time=time_at(microseconds=n))
            for n in range(4)
        ],
    )
    subscriptions_df = make_df(
        spark, [("a/b", "round_robin", time_at(microseconds=1))], SUBSCRIPTION
    )
    with pytest.raises(Exception, match="made-up failure"):
        migration.migrate(
            inject_failure(messages_df, F.col("message_id") == 3),
            subscriptions_df,
            store,
        )
    assert store.read().isEmpty()

    destination = TextExportDestination(spark, tmp_path / "lines")
    for _ in range(2):
        (subscription,) = migration.migrate(messages_df, subscriptions_df, store)
        assert subscription == Subscription("a/b", "exclusive")
        run = subscription.run(store.subscriptions, until_drained=True)
        subscribers.export_lines(
            store.stream(progress=run.progress), subscription, destination, run
        ).awaitTermination()
    assert_rows_equal(store.read(), messages_df)
    assert_rows_equal(destination.read(), [("2",), ("3",)])


def test_failed_export_hides_partial_batch_without_renaming_directories(
    spark, tmp_path, monkeypatch
):
    destination = TextExportDestination(spark, tmp_path / "lines")
    run = drain(tmp_path)
    source = tmp_path / "messages"
    run.identity(spark)
    monkeypatch.setattr(
        Location, "rename", lambda *_: pytest.fail("a folder was renamed")
    )

    def export(fail_at=None):
        messages_df = inject_failure(
            stream_messages(spark, str(source)), F.col("message_id") == fail_at
        ).coalesce(1)
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            subscribers.export_lines(
                messages_df, Subscription("t"), destination, run
            ).awaitTermination()

    destination.replace(spark.createDataFrame([("old",)], "value string"))
    append_parquet_file(source, [make_message(1, "t", "\ufeffone")], MESSAGE)
    export()
    append_parquet_file(
        source, [make_message(n, "t", str(n)) for n in (2, 3, 4)], MESSAGE
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        export(fail_at=4)
    # A failed task cleans up its files, but a lost executor does not, so simulate an orphan file.
    (committed_file,) = destination.files()
    shutil.copy(
        committed_file.path, Path(committed_file.path).with_name("part-orphan.txt")
    )
    assert_rows_equal(destination.read(), [("\ufeffone",)])
    export()
    assert_rows_equal(destination.read(), [("\ufeffone",), ("2",), ("3",), ("4",)])
    assert len(destination.files()) == 4


def test_export_can_switch_destinations_and_switch_back(spark, tmp_path):
    source = tmp_path / "messages"
    run = drain(tmp_path)
    expected = {"a": [], "b": [], "c": []}
    next_id = 0
    for name, num_batches in [("a", 3), ("b", 5), ("a", 2), ("c", 0), ("b", 1)]:
        for message_id in range(next_id, next_id + num_batches):
            append_parquet_file(
                source, [make_message(message_id, "t", str(message_id))], MESSAGE
            )
            expected[name].append((str(message_id),))
        next_id += num_batches
        destination = TextExportDestination(spark, tmp_path / name)
        messages_df = stream_messages(spark, str(source), BatchLimit(files=1))
        with settings(spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}):
            subscribers.export_lines(
                messages_df, Subscription("t"), destination, run
            ).awaitTermination()
            assert_rows_equal(destination.read(), expected[name])
