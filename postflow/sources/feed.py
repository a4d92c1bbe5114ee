"""Read and write the raw feed: landed files with one JSON document per line.

The files have no line numbers, so lines are ordered by ``FEED_POSITION``: the file name, the byte offset
of the input split, and the row index within that split. Files that landed at different times are ordered
by landing time first. This ordering is independent of how Spark splits and packs files into partitions.

A feed may span several directories, through a glob such as ``feed/*/*`` or partition directories such as
``feed/hour=07``. The file name is then the path relative to ``feed``, because a receiver that rolls over
to a new directory every hour reuses the same names in each.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schemas import LONG
from postflow.session import settings
from postflow.sources.lines import write_lines
from postflow.sources.parquet import (
    UNLIMITED,
    BatchLimit,
    file_stream_reader,
    resolve_stream_path,
)
from postflow.sources.storage import Location

FEED_POSITION = ("file_name", "split_start", "split_line")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read each line byte for byte into ``raw_line``, with its ``FEED_POSITION`` and its file's ``landed_at``."""
    return _with_positions(spark.read.text(path, lineSep="\n"), Location(spark, path))


def stream_feed(
    spark: SparkSession, path: str, limit: BatchLimit = UNLIMITED
) -> DataFrame:
    """Stream the feed with the same columns as ``read_feed``. Files must be complete when they appear."""
    reader = file_stream_reader(spark, limit).option("lineSep", "\n")
    return _with_positions(
        reader.text(resolve_stream_path(spark, path)), Location(spark, path)
    )


def write_feed(lines_df: DataFrame, path: str) -> None:
    """Write stored ``raw_line`` values to a new directory as feed files, in no particular order."""
    write_lines(lines_df.select("raw_line"), path)


def append_feed_files(lines_df: DataFrame, path: str) -> None:
    """Replay stored lines into a feed directory, one file per ``file_name``, ordered by ``line_id``.

    Each file appears atomically, in name order, and all share one modification time. Names are prefixed
    with a sequence number so that sanitizing them does not change their sort order.
    """
    feed_dir = Location(lines_df.sparkSession, path)
    hashed_df = lines_df.withColumn("file", F.md5("file_name"))
    sorted_df = (
        hashed_df.repartition("file")
        .sortWithinPartitions("file", "line_id")
        .select("file", "raw_line")
    )
    names_df = hashed_df.select("file_name", "file").distinct().orderBy("file_name")
    first_seq = len(feed_dir.names())
    landed_at = time.time()
    with feed_dir.staging() as staging:
        with settings(feed_dir.spark, {"spark.sql.files.maxRecordsPerFile": "0"}):
            sorted_df.write.partitionBy("file").text(staging.path, lineSep="\n")
        paths_by_hash = {
            file.split("/")[-2].removeprefix("file="): file
            for file in staging.matching("*/part-*")
        }
        for seq, (name, digest) in enumerate(names_df.toLocalIterator(), first_seq):
            staged, safe_name = Location(feed_dir.spark, paths_by_hash[digest]), re.sub(
                "[^A-Za-z0-9-]", "_", name
            )
            staged.touch(landed_at)
            staged.rename(feed_dir / f"{seq:012d}-{safe_name:.100}.txt")


def _with_positions(lines_df: DataFrame, feed: Location) -> DataFrame:
    scheme_and_host = "^[^/]*(?://[^/]*)?"
    base_dirs = f"(?:/[^/]+){{0,{feed.fixed_depth()}}}/"
    relative_path = F.regexp_extract(
        "_metadata.file_path", f"{scheme_and_host}{base_dirs}(.*)", 1
    )
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return lines_df.select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        _row_index_in_split(split_id).alias("split_line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("raw_line"),
    )


def _row_index_in_split(split_id: Column) -> Column:
    """Return each row's zero-based index within its input split, in task read order.

    Spark has no row index for text files and does not support row counters in streaming queries, so this
    uses a Python UDF that receives only eight bytes per line. The UDF is pruned if the column is unused.
    """

    def index_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split_id, next_index = None, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            positions = np.arange(len(batch))
            is_split_start = np.concatenate(
                [[split_ids[0] != last_split_id], split_ids[1:] != split_ids[:-1]]
            )
            indices = positions - np.maximum.accumulate(
                np.where(is_split_start, positions, -next_index)
            )
            last_split_id = split_ids[-1]
            next_index = indices[-1] + 1
            yield pa.array(indices)

    return F.arrow_udf(index_rows, LONG).asNondeterministic()(split_id)
