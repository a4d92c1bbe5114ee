"""Read and write exports as UTF-8 text files with LF-terminated lines.

::

    <destination>/export-<number>-<id>/part-...           data files
    <destination>/export-<number>-<id>/_spark_metadata/   manifest of committed batches (streaming exports only)
    <destination>/export-<number>-<id>/_ready             marks the export as ready to read
    <destination>/_CURRENT                                name of the latest ready export

Readers see the latest ready export. A new export takes the next sequence number and so replaces
its predecessor atomically; if it fails, the previous export stays intact. No directory is renamed,
so this also holds on object stores. Streaming exports use Spark's built-in file sink: a batch is
committed once the sink's manifest lists its files, and files from a failed batch are never read.

Existing data in the destination is never deleted: external tools follow ``_CURRENT``, and
``superseded`` lists the older exports for the storage retention job.
"""

from __future__ import annotations

import codecs
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.sources.storage import OWNER_FOLDER, Location, input_files

CURRENT_FILE = "_CURRENT"
MANIFEST_FOLDER = "_spark_metadata"

_READY_FILE = "_ready"
_EXPORT_NAME = re.compile(r"export-(\d{6})-[0-9a-f]{8}")
_SPLIT_COLUMNS = ["file_path", "file_block_start"]

# A Spark manifest file has this header plus one line per data file. Periodic compact files include all prior entries.
_MANIFEST_HEADER = b"v1"
_COMPACT_SUFFIX = ".compact"
_COMPACT_INTERVAL_KEY = "spark.sql.streaming.fileSink.log.compactInterval"


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write a single string column to a path that does not exist yet."""
    lines_df.write.text(path, lineSep="\n")


class TextExportDestination:
    """A directory of versioned text exports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def current(self) -> Location | None:
        """Return the directory of the latest ready export, or None if there is none."""
        return next(
            (
                export
                for export in reversed(self._exports())
                if (export / _READY_FILE).exists()
            ),
            None,
        )

    def replace(self, lines_df: DataFrame) -> Location:
        """Write ``lines_df`` as a new export and make it current."""
        export = self._next_export()
        write_lines(lines_df, export.path)
        return self._make_current(export)

    def open_for(self, owner: str, next_batch_id: int) -> Location:
        """Return a streaming sink directory: the current export if ``owner`` created it, otherwise a new one."""
        export = self.current()
        if export is None or not (export / OWNER_FOLDER / owner).exists():
            export = self._next_export()
            (export / OWNER_FOLDER / owner).make_folder()
        _backfill_manifest(export / MANIFEST_FOLDER, next_batch_id)
        return self._make_current(export)

    def superseded(self) -> list[str]:
        """Return the paths of all exports older than the current one, including incomplete ones."""
        current = self.current()
        return [
            export.path
            for export in self._exports()
            if current and export.name < current.name
        ]

    def files(self) -> list[Location]:
        """Return the current export's files sorted by name, excluding uncommitted files from failed batches."""
        export = self._readable()
        return self._files(export, self.spark.read.text(export.path))

    def read(self) -> DataFrame:
        """Read the current export into ``line_text``, splitting on LF only."""
        return self._lines().select(F.col("value").alias("line_text"))

    def read_numbered(self) -> DataFrame:
        """Read the current export with ``line_no``, the 1-based line number across all files in name order.

        Lines are numbered within each input split, whose size Spark bounds. Only the cumulative
        sum of line counts, with one row per split, runs in a single task.
        """
        lines_df = self._lines()
        running_window = Window.orderBy(*_SPLIT_COLUMNS).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offsets_df = (
            lines_df.groupBy(*_SPLIT_COLUMNS)
            .count()
            .select(
                *_SPLIT_COLUMNS,
                (F.sum("count").over(running_window) - F.col("count")).alias("offset"),
            )
        )
        position = F.row_number().over(
            Window.partitionBy(*_SPLIT_COLUMNS).orderBy("read_order")
        )
        return (
            lines_df.withColumn("position", position)
            .join(offsets_df, _SPLIT_COLUMNS)
            .select(
                (F.col("offset") + F.col("position")).alias("line_no"),
                F.col("value").alias("line_text"),
            )
        )

    def _lines(self) -> DataFrame:
        """Return each line's ``value``, its input split, and a ``read_order`` that increases within the split."""
        export = self._readable()
        text_df = self.spark.read.text(export.path, lineSep="\n")

        def with_split_metadata(df: DataFrame) -> DataFrame:
            read_order = F.monotonically_increasing_id().alias("read_order")
            return df.select(
                "value", *[f"_metadata.{name}" for name in _SPLIT_COLUMNS], read_order
            )

        # Spark's text reader strips a file's leading byte-order mark (BOM), so detect and restore it.
        with ThreadPoolExecutor() as pool:
            prefixes = pool.map(
                lambda file: (file.name, file.read_bytes(3)),
                self._files(export, text_df),
            )
        bom_files = [name for name, prefix in prefixes if prefix == codecs.BOM_UTF8]
        if not bom_files:
            return with_split_metadata(text_df)
        has_bom = F.col("_metadata.file_name").isin(bom_files)
        is_first = F.col("read_order") == F.min("read_order").over(
            Window.partitionBy(*_SPLIT_COLUMNS)
        )
        bom = F.when(
            is_first & (F.col("file_block_start") == 0), codecs.BOM_UTF8.decode()
        ).otherwise("")
        restored_df = with_split_metadata(text_df.filter(has_bom)).withColumn(
            "value", F.concat(bom, "value")
        )
        return with_split_metadata(text_df.filter(~has_bom)).union(restored_df)

    def _readable(self) -> Location:
        if (export := self.current()) is None:
            raise FileNotFoundError(f"{self.root} holds no export")
        return export

    def _files(self, export: Location, lines_df: DataFrame) -> list[Location]:
        return [
            export / name
            for name in sorted(uri.rpartition("/")[2] for uri in input_files(lines_df))
        ]

    def _exports(self) -> list[Location]:
        return [
            self.root / name
            for name in self.root.names()
            if _EXPORT_NAME.fullmatch(name)
        ]

    def _next_export(self) -> Location:
        """Return the next export's location. A random suffix prevents collisions between concurrent exports."""
        last_seq = max(
            (int(_EXPORT_NAME.fullmatch(export.name)[1]) for export in self._exports()),
            default=0,
        )
        return self.root / f"export-{last_seq + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _make_current(self, export: Location) -> Location:
        if not (export / _READY_FILE).exists():
            (export / _READY_FILE).write_bytes(b"")
        pointer = self.root / CURRENT_FILE
        content = f"{self.current().name}\n".encode()
        if not pointer.exists() or pointer.read_bytes() != content:
            pointer.write_bytes(content)
        return export


def _backfill_manifest(manifest: Location, next_batch_id: int) -> None:
    """Record batches that the stream wrote to other destinations as empty, because Spark allows no gaps.

    Spark reads back only to the latest compact file and infers the compaction interval from the last
    two, so earlier entries are not needed.
    """
    manifest.make_folder()
    compact_interval = int(manifest.spark.conf.get(_COMPACT_INTERVAL_KEY))
    log_files = {
        int(stem): name
        for name in manifest.names()
        if (stem := name.removesuffix(_COMPACT_SUFFIX)).isdecimal()
    }
    missing_ids = range(
        max(max(log_files, default=-1) + 1, next_batch_id - 2 * compact_interval),
        next_batch_id,
    )
    if not missing_ids:
        return
    compact_id = max(
        (
            batch_id
            for batch_id, name in log_files.items()
            if name.endswith(_COMPACT_SUFFIX)
        ),
        default=0,
    )
    logs = [
        (manifest / log_files[batch_id]).read_bytes()
        for batch_id in sorted(log_files)
        if batch_id >= compact_id
    ]
    entries = [entry for content in logs for entry in content.splitlines()[1:]]
    for batch_id in missing_ids:
        if (batch_id + 1) % compact_interval:
            (manifest / str(batch_id)).write_bytes(_MANIFEST_HEADER)
        else:
            (manifest / f"{batch_id}{_COMPACT_SUFFIX}").write_bytes(
                b"\n".join([_MANIFEST_HEADER, *entries])
            )
