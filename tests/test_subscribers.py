"""Subscriber checkpoints, read modes and outputs."""

import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest

from postflow.errors import AlreadyRunningError, UnknownReadMode
from postflow.operators.records import DEAD_LETTER_TOPIC, REASON_PROPERTY
from postflow.schemas import INFO_RECORD, INFO_TOPIC, MESSAGE, SUBSCRIPTION
from postflow.sources.lines import TextExportDestination
from postflow.sources.topics import TopicStore, stream_messages
from postflow.streaming import lease, subscribers
from postflow.streaming.run import READ_MODES
from postflow.streaming.subscribers import Subscription
from tests.support import (
    assert_rows_equal,
    time_at,
    drain,
    delete_last_commit,
    make_df,
    append_parquet_file,
    messages_of,
    make_message,
)


@pytest.fixture
def source(tmp_path):
    append_parquet_file(
        tmp_path / "messages",
        [make_message(1, "t", "first"), make_message(2, "T", "other topic")],
        MESSAGE,
    )
    return tmp_path / "messages"


@pytest.fixture
def start(spark, tmp_path, source):
    """Yield a function that starts readers sharing one subscription and sink."""

    def start_reader(mode, until_drained=False):
        subscription = Subscription("t", mode)
        run = subscription.run(
            str(tmp_path / "progress"), until_drained, timedelta(seconds=0.1)
        )
        return subscribers.deliver_messages(
            stream_messages(spark, str(source)),
            subscription,
            TopicStore(spark, tmp_path / "inbox"),
            run,
        )

    yield start_reader
    for query in spark.streams.active:
        query.stop()


def read_delivered_ids(spark, tmp_path):
    return TopicStore(spark, tmp_path / "inbox").read().select("message_id")


def create_competing_lease(tmp_path, age: int, mode: str = "exclusive") -> Path:
    """Create a lease marker, `age` seconds old, that simulates a second application."""
    name = f"elsewhere@{int(time.time()) - age}@{mode}.0"
    marker = tmp_path / "progress" / "t-subscription" / "_leases" / name
    marker.mkdir(parents=True)
    return marker


def test_modes_are_case_insensitive_but_not_trimmed():
    modes = [Subscription("t", mode).mode for mode in (None, "SHARED", "Failover")]
    assert modes == ["exclusive", "shared", "failover"]
    for mode in ("", " shared", "round_robin"):
        with pytest.raises(UnknownReadMode):
            Subscription("t", mode)


def test_rejected_subscriptions_are_reported(spark, caplog):
    subscriptions_df = make_df(
        spark,
        [("a/b", "Shared", time_at(microseconds=1)), ("c", "shared ", None)],
        SUBSCRIPTION,
    )
    accepted, rejected = subscribers.configured_subscriptions(subscriptions_df)
    assert accepted == [Subscription("a/b", "shared", time_at(microseconds=1))]
    assert accepted[0].folder("root") == "root/a%2Fb-subscription"
    assert list(rejected) == ["c"] and "c-subscription is rejected" in caplog.text


def test_second_exclusive_reader_is_rejected(start):
    query = start("exclusive")
    with pytest.raises(AlreadyRunningError):
        start("exclusive")
    assert query.isActive and query.name.startswith("t-subscription")


@pytest.mark.parametrize("active_mode", READ_MODES)
def test_second_reader_requires_same_non_exclusive_mode(start, active_mode):
    query = start(active_mode)
    for mode in READ_MODES:
        if mode != active_mode or mode == "exclusive":
            with pytest.raises(AlreadyRunningError, match=active_mode):
                start(mode)
    assert query.isActive
    assert active_mode == "exclusive" or start(active_mode).isActive


@pytest.mark.parametrize("mode", ["shared", "failover"])
def test_reader_fails_fast_when_another_application_holds_exclusive_lease(
    tmp_path, start, mode
):
    create_competing_lease(tmp_path, age=0)
    with pytest.raises(AlreadyRunningError, match="elsewhere"):
        start(mode)


def test_shared_export_to_another_destination_is_rejected(
    spark, tmp_path, source, start
):
    subscription = Subscription("t", "shared")

    def export(name):
        destination = TextExportDestination(spark, tmp_path / name)
        run = subscription.run(str(tmp_path / "progress"))
        return subscribers.export_lines(
            stream_messages(spark, str(source)), subscription, destination, run
        )

    assert export("one").runId == export("one").runId
    with pytest.raises(AlreadyRunningError, match="another destination"):
        export("two")


def test_failed_renewal_is_retried_and_lost_lease_stops_reader(
    tmp_path, start, monkeypatch
):
    monkeypatch.setattr(lease, "RENEW_SECONDS", 0.2)
    monkeypatch.setattr(lease, "LAPSE_SECONDS", 6)
    query = start("exclusive")
    make_marker = lease.Marker
    remaining_failures = [2]

    def make_flaky_marker(*args):
        if remaining_failures[0]:
            remaining_failures[0] -= 1
            raise OSError("made-up outage")
        return make_marker(*args)

    monkeypatch.setattr(lease, "Marker", make_flaky_marker)
    assert not query.awaitTermination(2)
    assert remaining_failures == [0] and any(
        (tmp_path / "progress" / "t-subscription" / "_leases").iterdir()
    )
    remaining_failures[0] = 1000
    assert query.awaitTermination(30)


def test_rejected_export_leaves_destination_unchanged(spark, tmp_path, source, start):
    subscription = Subscription("t")
    destination = TextExportDestination(spark, tmp_path / "export")
    destination.replace(spark.createDataFrame([("kept",)], "value string"))
    start("exclusive")
    with pytest.raises(AlreadyRunningError):
        run = subscription.run(str(tmp_path / "progress"))
        subscribers.export_lines(
            stream_messages(spark, str(source)), subscription, destination, run
        )
    assert_rows_equal(destination.read(), [("kept",)])


def test_failover_reader_resumes_from_previous_checkpoint(
    spark, tmp_path, source, start
):
    first_query = start("failover")
    first_query.processAllAvailable()
    second_query = start("failover")
    append_parquet_file(source, [make_message(3, "t", "second")], MESSAGE)
    second_query.processAllAvailable()
    assert not first_query.isActive
    assert_rows_equal(read_delivered_ids(spark, tmp_path), [(1,), (3,)])


def test_shared_readers_reuse_same_query(spark, tmp_path, start):
    first_query = start("shared")
    second_query = start("shared")
    second_query.processAllAvailable()
    assert first_query.runId == second_query.runId
    assert_rows_equal(read_delivered_ids(spark, tmp_path), [(1,)])


def test_competing_exclusive_lease_rejects_reader_until_expired(spark, tmp_path, start):
    marker = create_competing_lease(tmp_path, age=0)
    with pytest.raises(AlreadyRunningError, match="elsewhere"):
        start("exclusive")
    marker.rmdir()
    create_competing_lease(tmp_path, age=lease.LAPSE_SECONDS + 1)
    start("exclusive", until_drained=True).awaitTermination()
    assert_rows_equal(read_delivered_ids(spark, tmp_path), [(1,)])


def test_failover_reader_waits_for_another_application_to_release_lease(
    spark, tmp_path, start, monkeypatch
):
    monkeypatch.setattr(lease, "STANDBY_POLL_SECONDS", 0.05)
    marker = create_competing_lease(tmp_path, age=0, mode="failover")
    threading.Timer(2, marker.rmdir).start()
    start("failover", until_drained=True).awaitTermination()
    assert not marker.exists()
    assert_rows_equal(read_delivered_ids(spark, tmp_path), [(1,)])


def test_export_resumes_with_same_checkpoint_and_is_replaced_with_new_checkpoint(
    spark, tmp_path, source
):
    subscription = Subscription("t")
    destination = TextExportDestination(spark, tmp_path / "export")

    def export(checkpoint_name):
        run = subscription.run(str(tmp_path / checkpoint_name), until_drained=True)
        subscribers.export_lines(
            stream_messages(spark, str(source)), subscription, destination, run
        ).awaitTermination()
        return run

    delete_last_commit(export("one"))
    append_parquet_file(
        source,
        [make_message(3, "t", b"a\xff\nb\r"), make_message(4, "t", None)],
        MESSAGE,
    )
    export("one")
    expected = [("first",), ("a�",), ("b\r",), ("",)]
    assert_rows_equal(destination.read(), expected)
    files_by_mtime = sorted(
        Path(destination.current().path).glob("part-*"),
        key=lambda path: path.stat().st_mtime,
    )
    written_bytes = b"".join(path.read_bytes() for path in files_by_mtime)
    assert written_bytes == "first\na�\nb\r\n\n".encode()
    first_export_path = destination.current().path
    export("two")
    assert destination.current().path != first_export_path
    assert_rows_equal(destination.read(), expected)


def test_typed_records_are_received_exactly_once(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "topics")
    subscription = Subscription("info")
    table = subscribers.received_records_table(spark, tmp_path / "table", INFO_RECORD)
    run = drain(tmp_path)
    for message in (
        make_message(1, "info", {"Id": 7, "favCount": "x"}),
        make_message(2, "info", {"Id": 8}),
    ):
        store.publish(messages_of(spark, message))
        subscribers.receive_records(
            store.stream(), subscription, table, run
        ).awaitTermination()
        delete_last_commit(run)
    assert_rows_equal(
        table.read().select("message_id", "decode_state", "record.Id"),
        [(1, "corrupt", 7), (2, "ok", 8)],
    )


def test_validation_passes_valid_records_and_dead_letters_invalid_ones(spark, tmp_path):
    # One synthetic invalid payload for each rejection reason.
    payloads_by_reason = {
        "empty": b"",
        "not_object": b"[1]",
        "bad_field": {"Id": 1, "country": 2},
        "no_id": {"id": 1},
        "bad_key": {"Id": 2},
    }
    valid = [
        make_message(1, INFO_TOPIC, {"Id": 1}, 1, time_at(hours=1), {"k": None}),
        make_message(2, INFO_TOPIC, None),
    ]
    invalid = [
        make_message(10 + n, INFO_TOPIC, payload, 1)
        for n, payload in enumerate(payloads_by_reason.values())
    ]
    messages_df = stream_messages(
        spark,
        append_parquet_file(
            tmp_path / "messages",
            [*valid, *invalid, make_message(3, "text", b"")],
            MESSAGE,
        ),
    )
    store = TopicStore(spark, tmp_path / "clean")
    run = drain(tmp_path)
    for _ in range(2):
        subscribers.validate_records(messages_df, store, run).awaitTermination()
        delete_last_commit(run)
    assert_rows_equal(store.read(INFO_TOPIC, "text"), messages_of(spark, *valid))
    dead_letters_df = store.read(DEAD_LETTER_TOPIC)
    assert_rows_equal(
        dead_letters_df.select("payload", dead_letters_df.props[REASON_PROPERTY]),
        [
            (message["payload"], reason)
            for message, reason in zip(invalid, payloads_by_reason)
        ],
    )
