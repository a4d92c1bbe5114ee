"""Topics preserve source order across files, splits, tasks and micro-batches."""

import itertools
import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postflow.errors import SchemaMismatchError
from postflow.functions.ordering import order_key
from postflow.operators import post_archive, publishing, records, upkeep
from postflow.operators.feed import classify_lines
from postflow.operators.messages import (
    MessageOrder,
    to_record_messages,
    to_text_messages,
)
from postflow.plans.positions import with_row_numbers
from postflow.queries.workspace import Workspace
from postflow.schemas import (
    CONTENT_TOPIC,
    FEED_LINE,
    INFO_TOPIC,
    INT,
    STATUS,
    TOPIC_ORDER,
    build_schema,
)
from postflow.session import settings
from postflow.sources.feed import (
    FEED_POSITION,
    append_feed_files,
    read_feed,
    stream_feed,
)
from postflow.sources.parquet import BatchLimit, stream_parquet
from postflow.sources.topics import TopicStore
from postflow.streaming import post_updates, publishers
from tests.support import (
    assert_rows_equal,
    time_at,
    drain,
    delete_last_commit,
    make_df,
    append_parquet_file,
    messages_of,
    get_query_plan,
    status,
    make_statuses_df,
    make_message,
)

# Force many splits per file, several Arrow batches per split, and several output files per task.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.files.maxRecordsPerFile": "40",
}


def collect_in_topic_order(messages, column):
    return [row[0] for row in messages.orderBy(*TOPIC_ORDER).select(column).collect()]


def test_order_key_preserves_column_sort_order(spark):
    strings = [None, "", "\x00", "\x00\x01", "a", "a\x00", "ab", "é", "\uffff", "😀"]
    binaries = [None, b"", b"\x00", b"\x00\x00", b"\x01", b"\xf0\x00", b"\xff"]
    longs = [None, -(2**63), -1, 0, 255, 256, 2**63 - 1]
    timestamps = [None, time_at(days=-30_000), time_at(), time_at(microseconds=1)]
    dates = [None, date(1969, 1, 1), date(2024, 3, 4)]
    ntz_timestamps = [None, datetime(1969, 1, 1), datetime(2024, 3, 4)]
    for schema, column_values in [
        ("a string, b binary, c long", (strings, binaries, longs)),
        (
            "a boolean, b timestamp, c date, d timestamp_ntz",
            ([None, False, True], timestamps, dates, ntz_timestamps),
        ),
    ]:
        df = spark.createDataFrame(list(itertools.product(*column_values)), schema)
        keys = [bytes(row[0]) for row in df.select(order_key(df, df.columns)).collect()]
        assert keys == sorted(set(keys))
    with pytest.raises(SchemaMismatchError, match="double"):
        order_key(df, [F.lit(0.5)])


def test_line_order_is_independent_of_file_splits(spark, tmp_path):
    names = ["a b", "a!", "a%20", "a+", "a,", "é"]
    for name in names:
        (tmp_path / name).write_text(
            "".join(f"{name} {number}\n" for number in range(1500))
        )
    expected = [f"{name} {number}" for name in names for number in range(1500)]
    for split_settings in ({}, SMALL_PARTITION_SETTINGS):
        with settings(spark, split_settings):
            lines = read_feed(spark, str(tmp_path)).orderBy(*FEED_POSITION).collect()
        assert [line.raw_line for line in lines] == expected
        for _, split in itertools.groupby(
            lines, lambda line: (line.file_name, line.split_start)
        ):
            line_numbers = [line.split_line for line in split]
            assert line_numbers == list(range(len(line_numbers)))


def test_same_named_files_in_different_directories_are_ordered_by_path(spark, tmp_path):
    feed_dir = tmp_path / "a feed"
    store = TopicStore(spark, tmp_path / "topics")
    names = [
        f"hour={hour}/{name}.jsonl" for hour in ("07", "08") for name in ("a", "b")
    ]
    for file_index, name in enumerate(names):
        lines = [
            json.dumps({"id": 1, "text": f"stream {2 * file_index + line_index}"})
            for line_index in range(2)
        ]
        (feed_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (feed_dir / name).write_text("\n".join(lines))
        os.utime(feed_dir / name, (time_at().timestamp(),) * 2)
    for path, expected in [
        (feed_dir, names),
        (f"file://{feed_dir}/h*/a*", names[::2]),
        (feed_dir / names[0], ["a.jsonl"]),
    ]:
        assert_rows_equal(
            read_feed(spark, str(path)).select("file_name"),
            [(name,) for name in expected] * 2,
        )

    lines = classify_lines(stream_feed(spark, f"{feed_dir}/*/*"))
    publishers.publish_text(
        lines, store, "t", "stream", drain(tmp_path)
    ).awaitTermination()
    assert collect_in_topic_order(store.read(), F.col("payload").cast("string")) == [
        f"stream {n}" for n in range(8)
    ]


@pytest.mark.parametrize(
    "limit", [BatchLimit(), BatchLimit(files=3)], ids=["one batch", "several"]
)
def test_last_delivery_in_raw_feed_becomes_current_post(spark, tmp_path, limit):
    """Deliveries 0 to 799 of one post span one large and seven small files with the same modification time."""
    feed_dir = tmp_path / "feed"
    store = TopicStore(spark, tmp_path / "topics")
    run = drain(tmp_path)
    feed_dir.mkdir()
    file_boundaries = [0, *range(730, 801, 10)]
    for file_index, (start, end) in reversed(
        list(enumerate(itertools.pairwise(file_boundaries)))
    ):
        lines = [
            json.dumps({"id": 1, "text": f"stream {n}", "favorite_count": n})
            for n in range(start, end)
        ]
        (feed_dir / f"{file_index}.jsonl").write_text("\n".join(lines))
        os.utime(feed_dir / f"{file_index}.jsonl", (time_at().timestamp(),) * 2)
    for _ in range(2):
        with settings(spark, SMALL_PARTITION_SETTINGS):
            lines = classify_lines(stream_feed(spark, str(feed_dir), limit))
            publishers.publish_changes(
                lines, store, CONTENT_TOPIC, INFO_TOPIC, "stream", run
            ).awaitTermination()
        delete_last_commit(run)

    assert collect_in_topic_order(
        records.decode_info(store.read(INFO_TOPIC)), "fav_count"
    ) == list(range(800))
    archive = post_archive.get_post_table(spark, tmp_path / "posts")
    post_updates.update_posts(
        store.stream(), archive, drain(tmp_path, "archiver")
    ).awaitTermination()
    for posts in (
        records.get_current_posts(upkeep.compact_by_key(store.read())),
        archive.read(),
    ):
        assert_rows_equal(posts.select("text", "fav_count"), [("stream 799", 799)])


def test_only_publishers_use_python_and_send_it_one_number_per_line(
    spark, tmp_path, capsys
):
    (tmp_path / "feed").write_text("{}")
    lines = classify_lines(read_feed(spark, str(tmp_path)))
    plan = get_query_plan(
        publishing.build_matching_record_messages(lines, "c", "i", "stream", "bad"),
        capsys,
    )
    assert "Exchange" not in plan and "[count(xxhash64(" in plan
    assert "Python" not in get_query_plan(lines.select("id", "text"), capsys)


def test_append_feed_files_writes_one_uncompressed_file_per_name(spark, tmp_path):
    names = ["", "../up", "_hidden", "a.gz", "a/b", "a:b", "x" * 300, "é"]
    rows = [
        (-(3 * n + k), name, time_at(), f"{n} {2 - k}\r")
        for n, name in enumerate(names)
        for k in range(3)
    ]
    for batch_rows in (rows[:9], rows[9:]):
        append_feed_files(make_df(spark, batch_rows, FEED_LINE), str(tmp_path))
    file_contents = [
        path.read_bytes()
        for path in sorted(tmp_path.iterdir())
        if not path.name.endswith(".crc")
    ]
    assert file_contents == [
        f"{n} 0\r\n{n} 1\r\n{n} 2\r\n".encode() for n in range(len(names))
    ]


@pytest.mark.parametrize(
    "messages_of_statuses",
    [
        lambda df: publishing.build_tagged_messages(df, "t", "stream"),
        lambda df: publishing.build_backfill_messages(df, "t", "stream"),
        lambda df: to_text_messages(
            df,
            "t",
            F.col("text"),
            F.col("id"),
            order=MessageOrder(key=["lang", "text"]),
        ),
        lambda df: to_record_messages(
            df,
            "t",
            build_schema(favorite_count=INT),
            F.col("id"),
            order=MessageOrder("created_at", ["favorite_count"]),
        ),
    ],
    ids=["tagged", "backfill", "text", "record"],
)
def test_message_builders_support_ordering(spark, tmp_path, messages_of_statuses):
    counts = range(100, 160)
    rows = [
        status(1, f"stream {n}", favorite_count=n, received_at=time_at(seconds=n))
        for n in counts
    ]
    store = TopicStore(spark, tmp_path)
    store.publish(messages_of_statuses(make_statuses_df(spark, *rows).repartition(5)))
    count_col = F.regexp_extract(F.col("payload").cast("string"), r"\d+", 0).cast("int")
    assert collect_in_topic_order(store.read(), count_col) == list(counts)


def test_first_deliveries_are_in_feed_order(spark, tmp_path):
    for post_id in (5, 7, 0, 3, 6, 1, 4, 2):
        source_dir = append_parquet_file(
            tmp_path / "statuses",
            [status(post_id, received_at=time_at(seconds=post_id // 2))],
            STATUS,
        )
    store = TopicStore(spark, tmp_path / "topics")
    statuses = stream_parquet(spark, source_dir, STATUS)
    publishers.publish_first_deliveries(
        statuses, store, "t", "stream", drain(tmp_path)
    ).awaitTermination()
    assert collect_in_topic_order(store.read(), "msg_key") == list("01234567")


@pytest.mark.parametrize("source", ["table", "store"])
def test_replay_preserves_order_and_compacted_state_of_time_range(
    spark, tmp_path, awkward_data, source
):
    workspace, (start, end) = Workspace(spark, awkward_data), (
        time_at(days=1),
        time_at(days=5),
    )
    messages = workspace.table("topic_messages")
    if source == "store":
        lines = classify_lines(
            workspace.table("feed_lines").withColumn("landed_at", F.lit(start))
        )
        source_store = TopicStore(spark, tmp_path / "own")
        source_store.publish(
            publishing.build_change_messages(
                lines, "c", "i", "stream", "bad"
            ).repartition(5)
        )
        messages = source_store.read()
    replay_store = TopicStore(spark, tmp_path / "again")
    replay_store.publish(
        publishing.build_replay_messages(messages, start, end).repartition(5)
    )

    def get_numbered_and_compacted(df):
        numbered_df = with_row_numbers(df, ["topic"], TOPIC_ORDER, "position")
        return [
            result_df.select("position", "msg_key", "payload")
            for result_df in (numbered_df, upkeep.compact_by_key(numbered_df))
        ]

    original_df = messages.filter(
        (F.col("publish_time") >= start) & (F.col("publish_time") < end)
    )
    for actual_df, expected_df in zip(
        get_numbered_and_compacted(replay_store.read()),
        get_numbered_and_compacted(original_df),
    ):
        assert_rows_equal(actual_df, expected_df)


def test_with_replays_restores_original_message_positions(spark, tmp_path, capsys):
    keys = [
        None,
        b"",
        b"\x00",
        b"\x00\x00",
        b"\x00\x01",
        b"\x00\x01\x01",
        b"\xf0\x00",
        b"\xff" * 40,
    ]
    positions = itertools.product(
        [time_at(days=-30_000), time_at(microseconds=1)],
        keys,
        [-(2**63), -1, 0, 2**63 - 1],
    )
    rows = [
        make_message(message_id, "t", "text", 1, time) | {"order_key": key}
        for time, key, message_id in positions
    ]
    original_df = messages_of(spark, *rows)
    store = TopicStore(spark, tmp_path)
    store.publish(
        publishing.build_replay_messages(
            original_df, time_at(days=-30_000), time_at(days=1)
        )
    )
    invalid_replays = [
        make_message(5, "t_replay", "x", props={"replay_of": "7"}) | {"order_key": key}
        for key in keys
    ]
    regular_message = make_message(6, "t", "own")
    store.publish(
        messages_of(
            spark, regular_message, make_message(7, "other", "x"), *invalid_replays
        )
    )

    restored_df = publishing.with_replays(store.read(), "t")
    assert_rows_equal(
        restored_df.drop("props"),
        messages_of(spark, regular_message, *rows).drop("props"),
    )
    plan = get_query_plan(restored_df, capsys)
    assert (
        "Exchange" not in plan
        and "IN (t,t_replay)" in plan.partition("PartitionFilters")[2].split("\n")[0]
    )


def test_tombstone_sorts_after_future_dated_message(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    store.publish(
        messages_of(
            spark, make_message(1, INFO_TOPIC, {"Id": 7}, 7, time_at(days=100_000))
        )
    )
    delete_notices = spark.createDataFrame(
        [('{"delete":{"status":{"id":7}}}',)], "raw_line string"
    )
    store.publish(publishing.build_tombstones(store.read(), delete_notices))
    assert upkeep.compact_by_key(store.read()).isEmpty()
