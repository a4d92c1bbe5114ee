"""Atomic, non-destructive writes to topic stores, tables and text exports."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postflow.errors import ConcurrentUpdateError, PostflowError
from postflow.schemas import LONG, STRING, build_schema
from postflow.session import CHECKPOINT_DIR, new_scratch_path, settings
from postflow.sources.lines import TextExportDestination
from postflow.sources.storage import Location
from postflow.sources.tables import CHANGE, DELETED, AggregateTable, KeyedTable, Table
from postflow.sources.topics import TopicStore, read_messages
from tests.support import assert_rows_equal, time_at, make_df, messages_of, make_message

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


def texts(spark, count, topic="t", fail_at=None):
    payload = F.when(
        F.col("id") == fail_at, F.raise_error("made-up failure")
    ).otherwise(F.col("id").cast("string"))
    return spark.range(0, count, 1, 4).select(
        F.lit(topic).alias("topic"), payload.alias("payload")
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first.startswith(root) and first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(PostflowError, match=CHECKPOINT_DIR):
        new_scratch_path(spark, "x")


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxConcurrentOutputFileWriters": "5",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_sibling_resolves_relative_paths_and_uris(spark):
    assert Location(spark, "records/").sibling("_staging").path == "_staging"
    assert (
        Location(spark, "hdfs://host/a/records").sibling("_staging").path
        == "hdfs://host/a/_staging"
    )


def test_write_once_preserves_concurrently_created_directory(spark, tmp_path):
    def write(path):
        Path(path).mkdir()
        (tmp_path / "target").mkdir()
        (tmp_path / "target" / "theirs").write_text("first")

    assert not Location(spark, tmp_path / "target").write_once(write)
    assert [path.name for path in tmp_path.rglob("*")] == ["target", "theirs"]


def test_named_publish_is_idempotent_after_failure(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    assert store.read().isEmpty()
    store.publish(texts(spark, 3))
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(texts(spark, 100, fail_at=99), "back/fill")
    assert store.read().count() == 3
    assert store.publish(texts(spark, 100), "back/fill")
    assert not store.publish(texts(spark, 100), "back/fill")
    assert (
        store.read().count()
        == store.read().select("message_id").distinct().count()
        == 103
    )


def test_topic_names_and_envelopes_round_trip(spark, tmp_path):
    topics = ["t", "T", "a/b", "007", "1.0", "", " ", "x=y%2F", "_hidden", "..", "配信"]
    messages_df = messages_of(
        spark,
        *[
            make_message(n, topic, b"\xff", n, time_at(seconds=n), {"k": None})
            for n, topic in enumerate(topics)
        ],
    )
    TopicStore(spark, tmp_path).publish(messages_df)
    assert_rows_equal(read_messages(spark, str(tmp_path)), messages_df)
    assert TopicStore(spark, tmp_path).read("T", "").count() == 2


def test_rewrite_is_atomic_and_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.commit(make_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="made-up failure"):
        table.rewrite(
            lambda df: df.withColumn(
                "value", F.raise_error("made-up failure").cast("long")
            )
        )
    assert_rows_equal(table.read(), snapshot_df)
    table.rewrite(lambda df: df.filter("value > 1"))
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(), [("b", 2)])
    assert [Path(path).name for path in table.superseded()] == ["delta-000000000000"]


def test_rewrite_preserves_concurrent_appends(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.commit(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    version = table.version()
    table.commit(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    table.replace(
        table.read(version).withColumn("value", F.lit(9).cast("long")), version
    )
    assert_rows_equal(table.read(), [("a", 9), ("b", 2)])


def test_conflicting_write_raises_concurrent_update_error(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    version = table.version()
    for write in (table.commit, table.replace):
        write(df, version)
        with pytest.raises(ConcurrentUpdateError):
            write(df, version)


def test_write_step_is_idempotent_after_compaction(spark, tmp_path):
    table = AggregateTable(
        spark,
        tmp_path,
        KEY_VALUE_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
    )
    batch_df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    assert table.write_step(batch_df, 0) and table.write_step(batch_df, 1)
    table.compact()
    assert not table.write_step(batch_df, 1)
    assert table.write_step(batch_df, 2)
    assert_rows_equal(table.read(), [("a", 3)])


def test_compaction_merges_layers_and_preserves_rows(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    layers = []
    for step in range(8):
        table.write_step(make_df(spark, [("a", step)], KEY_VALUE_SCHEMA), step)
        table.compact()
        layers.append(table.version().layers)
        assert table.read().count() == step + 1
    assert layers == [(1,), (2,), (2, 3), (4,), (4, 5), (4, 6), (4, 6, 7), (8,)]
    assert len(table.superseded()) == 7 + 8


def test_upserts_and_deletes_apply_in_order_including_null_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        make_df(spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], KEY_VALUE_SCHEMA)
    )
    for changes in (
        [("a", None, DELETED), ("b", 2, "set"), (None, 2, "set")],
        [("a", 3, "set"), ("b", None, DELETED)],
    ):
        table.commit(
            spark.createDataFrame(changes, f"key string, value long, {CHANGE} string")
        )
    expected = [("a", 3), ("c", 1), (None, 2)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(table.read(), expected)


def test_export_replace_is_atomic_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export\n")
    destination = TextExportDestination(spark, tmp_path)
    destination.replace(spark.createDataFrame([("old",)], "value string"))
    with pytest.raises(Exception, match="made-up failure"):
        destination.replace(texts(spark, 10, fail_at=9).select("payload"))
    assert_rows_equal(destination.read(), [("old",)])
    destination.replace(
        spark.createDataFrame([("a\rb",), ("",), ("c\n",)], "value string")
    )
    assert_rows_equal(destination.read(), [("a\rb",), ("",), ("c",), ("",)])
    assert (tmp_path / "notes.txt").exists()


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    destination = TextExportDestination(spark, tmp_path)
    destination.replace(spark.range(0, 5000, 1, 3).select(F.col("id").cast("string")))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_rows_equal(
            destination.read_numbered(),
            [(number + 1, str(number)) for number in range(5000)],
        )


def test_current_and_superseded_exports_are_discoverable(spark, tmp_path):
    destination = TextExportDestination(spark, tmp_path)
    old, new = (
        destination.replace(spark.createDataFrame([(line,)], "value string"))
        for line in ("old", "new")
    )
    assert (
        tmp_path / "_CURRENT"
    ).read_text() == f"{new.name}\n" and destination.superseded() == [old.path]


def test_byte_order_mark_is_preserved_at_start_of_file(spark, tmp_path):
    lines = ["\ufeffa", "\ufeffb", "c", "\ufeffd", "\ufeff", "e"]
    destination = TextExportDestination(spark, tmp_path)
    destination.replace(
        spark.range(0, 6, 1, 3).select(F.lit(lines)[F.col("id").cast("int")])
    )
    assert_rows_equal(destination.read(), [(line,) for line in lines])
    assert_rows_equal(destination.read_numbered(), list(enumerate(lines, start=1)))
