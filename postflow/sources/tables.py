"""Parquet tables with atomic commits.

::

    <table>/delta-<step>/       the changes committed in one step
    <table>/base-<revision>/    earlier steps compacted into one layer, standalone or stacked on others

Each directory is committed by a single rename and is immutable afterwards. Readers therefore
see a consistent snapshot, a failed job leaves no partial data, and the cost of a write is
proportional to the rows it changes. Superseded directories are retained for active readers;
``superseded`` lists them for the storage retention job.
"""

from __future__ import annotations

import copy
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.errors import ConcurrentUpdateError, DestinationMismatchError
from postflow.plans.reduce import get_last_per_key
from postflow.schemas import LONG, STRING, extend_schema
from postflow.sources.parquet import write_parquet
from postflow.sources.storage import OWNER_FOLDER, Location

CHANGE = "change"
DELETED = "deleted"

# Contains a single entry named ``<first uncompacted step>-<parent layer revision, or 0>``.
_LAYER_FOLDER = "_layer"
_METADATA_FILE = "_notes.json"

# Optional metadata key listing a layer's data files, including those in older layers' directories.
PARTS_METADATA_KEY = "parts"

Transform = Callable[[DataFrame], DataFrame]
Split = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class TableSnapshot:
    """A point-in-time view of a table: its base layers, oldest first, and subsequent delta steps."""

    layers: tuple[int, ...]
    steps: tuple[int, ...]
    next_step: int

    @property
    def next_revision(self) -> int:
        return max(self.layers, default=0) + 1


class Table:
    """A table whose deltas append rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def using(self, spark: SparkSession) -> Self:
        """Return a copy of this table bound to another session, such as a micro-batch's."""
        table = copy.copy(self)
        table.spark = spark
        return table

    def version(self) -> TableSnapshot:
        names = self.root.names()
        revision = max(_parse_numeric_suffixes(names, "base-"), default=0)
        layers, first_uncompacted = [], 0
        while revision:
            layers.insert(0, revision)
            (marker_name,) = (self.layer(revision) / _LAYER_FOLDER).names()
            layer_next_step, revision = map(int, marker_name.split("-"))
            first_uncompacted = max(first_uncompacted, layer_next_step)
        steps = tuple(
            step
            for step in _parse_numeric_suffixes(names, "delta-")
            if step >= first_uncompacted
        )
        return TableSnapshot(
            tuple(layers), steps, steps[-1] + 1 if steps else first_uncompacted
        )

    def read(self, snapshot: TableSnapshot | None = None) -> DataFrame:
        """Read the table as of ``snapshot``, which defaults to the latest."""
        snapshot = snapshot or self.version()
        layers = [self._read_layer(revision) for revision in snapshot.layers]
        if not snapshot.steps and len(layers) < 2:
            return layers[0] if layers else self._read([], self.schema)
        return self._combine(layers, snapshot.steps)

    def deltas(self, *steps: int) -> DataFrame:
        """Read the rows written by the given steps."""
        return self._read([self._delta(step) for step in steps], self._delta_schema())

    def has_step(self, step: int) -> bool:
        return step < self.version().next_step

    def write_step(self, df: DataFrame, step: int) -> bool:
        """Write one micro-batch idempotently. Return False if the step is already committed."""
        return not self.has_step(step) and self._write_delta(df, step)

    def commit(self, df: DataFrame, snapshot: TableSnapshot | None = None) -> int:
        """Commit ``df`` as the next step after ``snapshot`` and return the step number."""
        snapshot = snapshot or self.version()
        if (self.root / OWNER_FOLDER).exists():
            raise DestinationMismatchError(
                f"the steps of {self.root} are written by a streaming job"
            )
        if not self._write_delta(df, snapshot.next_step):
            raise ConcurrentUpdateError(f"{self.root} was changed by another job")
        return snapshot.next_step

    def replace(
        self,
        df: DataFrame,
        snapshot: TableSnapshot | None = None,
        keep_layers: int = 0,
        metadata: dict | None = None,
    ) -> None:
        """Replace the contents of ``snapshot`` with ``df``, retaining its ``keep_layers`` oldest layers.

        Steps committed after ``snapshot`` are preserved. ``metadata`` is committed atomically with the rows.
        """

        def write(path: str) -> dict | None:
            write_parquet(df.select(*self.schema.names), path, self.partition_by)
            return metadata

        self._add_layer(write, snapshot or self.version(), keep_layers)

    def rewrite(
        self, transform: Transform = lambda df: df, keep_layers: int = 0
    ) -> None:
        """Rewrite all data except the ``keep_layers`` oldest layers, applying ``transform``."""
        snapshot = self.version()
        to_rewrite = TableSnapshot(
            snapshot.layers[keep_layers:], snapshot.steps, snapshot.next_step
        )
        self.replace(transform(self.read(to_rewrite)), snapshot, keep_layers)

    def compact(self, apply_layout: Transform = lambda df: df) -> None:
        """Merge the deltas and the newest layers into one layer to speed up reads.

        Layers merge like carries in a binary counter: after n compactions there are about
        log n layers, and no row has been rewritten more than about log n times. ``apply_layout``
        can sort the rows before they are written.
        """
        self.rewrite(
            apply_layout, keep_layers=self.version().next_revision.bit_count() - 1
        )

    def superseded(self) -> list[str]:
        """List directories the current snapshot does not use, or the unused files of partly used ones."""
        names = self.root.names()
        snapshot = self.version()
        active_files = {
            file
            for revision in snapshot.layers
            for _, file in self.notes(revision).get(PARTS_METADATA_KEY, [])
        }
        referenced_dirs = {file.partition("/")[0] for file in active_files}
        obsolete = []
        for layer in (
            self.layer(n)
            for n in _parse_numeric_suffixes(names, "base-")
            if n not in snapshot.layers
        ):
            if layer.name in referenced_dirs:
                files = layer.matching("*/part-*")
                obsolete += [
                    path
                    for path in files
                    if "/".join(path.split("/")[-3:]) not in active_files
                ]
            else:
                obsolete.append(layer.path)
        return obsolete + [
            self._delta(n).path
            for n in _parse_numeric_suffixes(names, "delta-")
            if n not in snapshot.steps
        ]

    def notes(self, revision: int) -> dict:
        """Return the layer metadata written by ``replace``."""
        return (self.layer(revision) / _METADATA_FILE).read_json()

    def layer(self, revision: int) -> Location:
        return self.root / f"base-{revision:012d}"

    def _add_layer(
        self,
        write: Callable[[str], dict | None],
        snapshot: TableSnapshot,
        keep_layers: int = 0,
    ) -> None:
        """Commit a new layer. ``write`` writes its rows to the given path and returns its metadata."""
        marker_name = (
            f"{snapshot.next_step}-{max(snapshot.layers[:keep_layers], default=0)}"
        )

        def write_with_metadata(path: str) -> None:
            if metadata := write(path):
                (Location(self.spark, path) / _METADATA_FILE).write_json(metadata)
            (Location(self.spark, path) / _LAYER_FOLDER / marker_name).make_folder()

        if not self.layer(snapshot.next_revision).write_once(write_with_metadata):
            raise ConcurrentUpdateError(f"{self.root} was rewritten by another job")

    def _read_layer(self, revision: int) -> DataFrame:
        return self._read([self.layer(revision)], self.schema)

    def _delta(self, step: int) -> Location:
        return self.root / f"delta-{step:012d}"

    def _combine(self, layers: list[DataFrame], steps: tuple[int, ...]) -> DataFrame:
        return reduce(
            DataFrame.union, [*layers, self.deltas(*steps)] if steps else layers
        )

    def _delta_schema(self) -> StructType:
        return self.schema

    def _write_delta(self, df: DataFrame, step: int) -> bool:
        def write(path: str) -> None:
            write_parquet(df.select(*self._delta_schema().names), path)
            self._annotate_delta(Location(self.spark, path), step)

        return self._delta(step).write_once(write)

    def _annotate_delta(self, directory: Location, step: int) -> None:
        """Hook for subclasses to add metadata to a staged delta before it is committed."""

    def _read(self, directories: list[Location], schema: StructType) -> DataFrame:
        if not directories:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .parquet(*map(str, directories))
            .select(*schema.names)
        )


class AggregateTable(Table):
    """A table whose deltas are partial aggregates, merged by ``fold``.

    ``fold`` must preserve the schema, and pre-aggregating a subset of rows must not change the result.
    ``split`` separates the oldest layer into rows that newer data may affect and unaffected rows,
    which are read without re-aggregation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fold: Transform,
        split: Split | None = None,
    ):
        super().__init__(spark, path, schema)
        self.fold = fold
        self.split = split

    def unfolded(self, snapshot: TableSnapshot) -> DataFrame:
        """Read the partial aggregates without merging them, which allows predicate pushdown."""
        return Table(self.spark, self.root.path, self.schema).read(snapshot)

    def _combine(self, layers: list[DataFrame], steps: tuple[int, ...]) -> DataFrame:
        if not (self.split and layers):
            return self.fold(super()._combine(layers, steps)).select(*self.schema.names)
        newer_df = super()._combine(layers[1:], steps)
        affected_df, unaffected_df = self.split(layers[0], newer_df)
        return unaffected_df.union(
            self.fold(affected_df.union(newer_df)).select(*self.schema.names)
        )


class KeyedTable(Table):
    """A table with one row per key, whose deltas upsert or delete rows.

    A delta has at most one row per key, with the change type in the ``change`` column.
    ``deleted`` removes the key; any other value upserts the row.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(keys)

    def compact(self, apply_layout: Transform = lambda df: df) -> None:
        """Rewrite the table as a single layer, dropping superseded and deleted rows."""
        self.rewrite(apply_layout)

    def _combine(self, layers: list[DataFrame], steps: tuple[int, ...]) -> DataFrame:
        return self._changed(
            layers[0] if layers else self._read([], self.schema),
            self.deltas(*steps),
            steps,
        )

    def _changed(
        self, base: DataFrame, changes: DataFrame, steps: tuple[int, ...]
    ) -> DataFrame:
        """Apply the ``changes`` from the given steps to ``base``."""
        latest_changes = (
            get_last_per_key(changes, self.keys, ["step"])
            if len(steps) > 1
            else changes
        )
        upserts = latest_changes.filter(F.col(CHANGE) != DELETED).select(
            *self.schema.names
        )
        join_condition = reduce(
            operator.and_, [base[key].eqNullSafe(changes[key]) for key in self.keys]
        )
        return base.join(changes, join_condition, "left_anti").unionByName(upserts)

    def _delta_schema(self) -> StructType:
        return extend_schema(self.schema, **{CHANGE: STRING, "step": LONG})

    def _write_delta(self, df: DataFrame, step: int) -> bool:
        return super()._write_delta(
            df.withColumn("step", F.lit(step).cast("long")), step
        )


def _parse_numeric_suffixes(names: list[str], prefix: str) -> list[int]:
    return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]
