"""A keyed table that is range-partitioned by id, so operations on a few ids touch only a few files.

Spark sorts the rows by range and caps the number of rows per file. Each file is a *part*, which covers
the ids from its own first id up to the next part's. The ranges therefore adapt to any id distribution,
and an oversized part is split the next time it is written. A layer's metadata lists all current parts,
including unchanged parts reused from older layers.

Each delta records a few id ranges that cover all of its rows, along with the ranges of earlier unmerged
deltas. A lookup therefore reads one small metadata file to decide which deltas it can skip.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.session import settings
from postflow.sources.parquet import write_parquet
from postflow.sources.storage import Location
from postflow.sources.tables import (
    PARTS_METADATA_KEY,
    KeyedTable,
    Transform,
    TableSnapshot,
)

MAX_ROWS_PER_PART = 500_000
MAX_RANGES_PER_DELTA = 64

_RANGES_FILE = "_spans.json"


class PartFile(NamedTuple):
    """A data file's minimum id and its path relative to the table root."""

    first_id: int
    file: str


class IdRange(NamedTuple):
    """An inclusive range of ids from ``low`` to ``high``."""

    low: int
    high: int


class IdRangeTable(KeyedTable):
    """A table keyed by a unique, non-null integer ``id``, stored in parts of at most ``part_rows`` rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part_rows: int = MAX_ROWS_PER_PART,
    ):
        super().__init__(spark, path, schema, ["id"])
        self.part_rows = part_rows

    def parts(self, snapshot: TableSnapshot | None = None) -> list[PartFile]:
        """Return the parts of ``snapshot`` (the current one by default) in id order."""
        return [
            part
            for revision in (snapshot or self.version()).layers
            for part in self._parts_of(revision)
        ]

    def lookup(
        self, ids_df: DataFrame, snapshot: TableSnapshot | None = None
    ) -> DataFrame:
        """Return the rows for the given ``id`` values, reading only parts and deltas that may contain them.

        ``ids_df`` is evaluated several times, so it should be materialized or cached. Spark then knows
        its size and shuffles the parts only if it is too large to broadcast.
        """
        snapshot, ids_df = snapshot or self.version(), ids_df.select("id")
        parts = self.parts(snapshot)
        if not snapshot.steps:
            return self._read_parts(_find_matching_parts(parts, ids_df)).join(
                ids_df, "id", "left_semi"
            )
        requested = _id_ranges_by_part(parts, ids_df)
        stats = self._noted_spans(snapshot)
        candidates = [part for index, part in enumerate(parts) if index in requested]
        base_df = self._read_parts(candidates).join(ids_df, "id", "left_semi")
        ranges = sorted(requested.values())
        steps = tuple(
            step
            for step in snapshot.steps
            if step not in stats or _ranges_overlap(stats[step], ranges)
        )
        if not steps:
            return base_df
        return self._changed(
            base_df, self.deltas(*steps).join(ids_df, "id", "left_semi"), steps
        )

    def replace(self, df: DataFrame, snapshot: TableSnapshot | None = None) -> None:
        """Replace the contents of ``snapshot`` with ``df``."""
        self._write_parts(df, [], snapshot or self.version())

    def rewrite(self, transform: Transform = lambda df: df) -> None:
        """Overwrite the table with the result of applying ``transform`` to its rows."""
        snapshot = self.version()
        self.replace(transform(self.read(snapshot)), snapshot)

    def compact(self, layout: Transform | None = None) -> None:
        """Merge the deltas into the affected parts, always sorting by id. Other parts are not read."""
        snapshot = self.version()
        if not snapshot.steps:
            return
        parts = self.parts(snapshot)
        changes_df = self.deltas(*snapshot.steps)
        affected_parts = _find_matching_parts(parts, changes_df)
        merged_df = self._changed(
            self._read_parts(affected_parts), changes_df, snapshot.steps
        )
        self._write_parts(merged_df, sorted({*parts} - {*affected_parts}), snapshot)

    def _write_parts(
        self, df: DataFrame, reused_parts: list[PartFile], snapshot: TableSnapshot
    ) -> None:
        """Write a layer partitioned by the gaps between ``reused_parts``, so no new file overlaps a reused one."""
        layer_name = self.layer(snapshot.next_revision).name
        sorted_df = df.select(
            *self.schema.names, _bisect_parts(reused_parts).alias("gap")
        ).orderBy("gap", "id")

        def write_layer(path: str) -> dict:
            with settings(
                df.sparkSession,
                {"spark.sql.files.maxRecordsPerFile": str(self.part_rows)},
            ):
                write_parquet(sorted_df, path, ["gap"])
            new_parts = []
            if gap_dirs := Location(self.spark, path).matching("gap=*"):
                layer_df = self.spark.read.schema(self.schema).parquet(*gap_dirs)
                min_ids_df = layer_df.groupBy(
                    F.substring_index("_metadata.file_path", "/", -2)
                ).agg(F.min("id"))
                new_parts = [
                    PartFile(first_id, f"{layer_name}/{file}")
                    for file, first_id in min_ids_df.collect()
                ]
            return {PARTS_METADATA_KEY: sorted(reused_parts + new_parts)}

        self._add_layer(write_layer, snapshot)

    def _annotate_delta(self, delta_dir: Location, step: int) -> None:
        snapshot = self.version()
        files = [
            delta_dir / name for name in delta_dir.names() if name.startswith("part-")
        ]
        ranges = _id_ranges_by_part(
            self.parts(snapshot), self._read(files, self.schema)
        )
        (delta_dir / _RANGES_FILE).write_json(
            self._noted_spans(snapshot)
            | {step: _coalesce_ranges(sorted(ranges.values()))}
        )

    def _noted_spans(self, snapshot: TableSnapshot) -> dict[int, list[IdRange]]:
        """Return the recorded id ranges of each delta, keyed by step. A delta with no entry may contain any id."""
        stats = (
            (self._delta(snapshot.steps[-1]) / _RANGES_FILE).read_json()
            if snapshot.steps
            else {}
        )
        recorded_steps = (step for step in snapshot.steps if str(step) in stats)
        return {
            step: [IdRange(*bounds) for bounds in stats[str(step)]]
            for step in recorded_steps
        }

    def _parts_of(self, revision: int) -> list[PartFile]:
        return [PartFile(*part) for part in self.notes(revision)[PARTS_METADATA_KEY]]

    def _read_layer(self, revision: int) -> DataFrame:
        return self._read_parts(self._parts_of(revision))

    def _read_parts(self, parts: Sequence[PartFile]) -> DataFrame:
        return self._read([self.root / part.file for part in parts], self.schema)


def _find_matching_parts(parts: list[PartFile], df: DataFrame) -> list[PartFile]:
    """Return the parts whose ranges may cover an ``id`` in ``df``."""
    return (
        parts
        if len(parts) < 2
        else [parts[index] for index in sorted(_id_ranges_by_part(parts, df))]
    )


def _id_ranges_by_part(parts: list[PartFile], df: DataFrame) -> dict[int, IdRange]:
    """Return the min/max id of ``df`` per part index. The first part also covers all lower ids."""
    part_index = F.greatest(_bisect_parts(parts) - 1, F.lit(0)).alias("number")
    ranges_df = (
        df.filter(F.col("id").isNotNull())
        .groupBy(part_index)
        .agg(F.min("id"), F.max("id"))
    )
    return {index: IdRange(low, high) for index, low, high in ranges_df.collect()}


def _coalesce_ranges(ranges: list[IdRange]) -> list[IdRange]:
    """Merge sorted ``ranges`` into at most ``MAX_RANGES_PER_DELTA`` ranges, preserving the widest gaps."""
    gaps = nlargest(
        MAX_RANGES_PER_DELTA - 1,
        range(1, len(ranges)),
        lambda i: ranges[i].low - ranges[i - 1].high,
    )
    groups = pairwise([0, *sorted(gaps), len(ranges)])
    return [
        IdRange(ranges[start].low, ranges[end - 1].high)
        for start, end in groups
        if end > start
    ]


def _ranges_overlap(probe_ranges: list[IdRange], sorted_ranges: list[IdRange]) -> bool:
    candidates = (
        (probe, bisect_left(sorted_ranges, probe.low, key=attrgetter("high")))
        for probe in probe_ranges
    )
    return any(
        i < len(sorted_ranges) and sorted_ranges[i].low <= probe.high
        for probe, i in candidates
    )


def _bisect_parts(parts: Sequence[PartFile]) -> Column:
    """Count the sorted ``parts`` that start at or before each row's ``id``, using binary search."""
    if not parts:
        return F.lit(0)
    first_ids = F.split(
        F.lit(",".join(str(part.first_id) for part in parts)), ","
    ).cast("array<long>")
    strides = F.lit([1 << power for power in reversed(range(len(parts).bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(first_ids, count + stride - 1) <= F.col("id"), count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
