"""Tests that streaming sources process new files with an old modification time, such as moved files."""

import os
import time
from pathlib import Path

import pytest

from postflow.schemas import STATUS
from postflow.sources.feed import stream_feed
from postflow.sources.parquet import stream_parquet
from postflow.sources.topics import TopicStore
from postflow.streaming.sinks import for_each_batch
from tests.support import drain, append_parquet_file, messages_of, status, make_message

MONTH_SECONDS = 30 * 24 * 3600


def land_status(spark, folder: Path, text: str):
    return stream_parquet(
        spark, append_parquet_file(folder, [status(1, text)], STATUS), STATUS
    ).select("text")


def land_line(spark, folder: Path, text: str):
    folder.mkdir(exist_ok=True)
    (folder / text).write_text(text + "\n")
    return stream_feed(spark, str(folder)).select("raw_line")


def land_message(spark, folder: Path, text: str):
    store = TopicStore(spark, folder)
    store.publish(messages_of(spark, make_message(1, "t", text)))
    return store.stream().selectExpr("string(payload)")


@pytest.mark.parametrize("land_one", [land_status, land_line, land_message])
def test_file_with_old_mtime_is_processed_exactly_once(spark, tmp_path, land_one):
    source_dir, received = tmp_path / "source", []

    def run_until_drained(stream_df):
        def collect_batch(batch_df, _):
            received.extend(row[0] for row in batch_df.collect())
            return True

        for_each_batch(stream_df, drain(tmp_path), collect_batch).awaitTermination()

    run_until_drained(land_one(spark, source_dir, "new"))
    existing_paths = set(source_dir.rglob("*"))
    stream_df = land_one(spark, source_dir, "old")
    for path in set(source_dir.rglob("*")) - existing_paths:
        os.utime(path, (time.time() - MONTH_SECONDS,) * 2)
    run_until_drained(stream_df)
    run_until_drained(stream_df)
    assert received == ["new", "old"]
