"""A log of a topic store's batch publications, numbered in commit order.

::

    <folder>/segment=<number div 100>/number=<number>/topic=<name>/...

A publication gets its sequence number from the rename that commits it. It therefore always lands in the
latest segment, regardless of write duration or message age, and full segments are immutable. A reader
can exclude fully consumed segments from its file listing without missing late-arriving files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.plans.materialize import collect_aggregates
from postflow.sources.storage import Location

SEGMENT_SIZE = 100
_SEGMENT_DIGITS = 10

# Marker directory in a reader's checkpoint. Each marker names a segment before which all files have been consumed.
_FINISHED_FOLDER = "_finished_before"


class PublicationLog:
    """An append-only log of numbered publications under ``root``."""

    def __init__(self, root: Location):
        self.root = root

    def next_number(self) -> int:
        """Return the next sequence number, which equals the number of publications committed so far."""
        latest = max(self.root.numbers("segment="), default=0)
        return (
            max(
                self._segment(latest).numbers("number="),
                default=latest * SEGMENT_SIZE - 1,
            )
            + 1
        )

    def append(self, write_fn: Callable[[str], None], name: str | None = None) -> bool:
        """Commit the output of ``write_fn(path)``. Return False if ``name`` has already been published."""
        label = name and f"_name-{hashlib.sha256(name.encode()).hexdigest()}"

        def iter_commit_targets(staging: Location) -> Iterator[Location]:
            # Check the name after choosing the number, so a concurrent writer cannot commit a duplicate in between.
            for number in takewhile(
                lambda _: not self._holds(label), iter(self.next_number, None)
            ):
                segment_dir = self._segment(number // SEGMENT_SIZE)
                for directory in (
                    (staging / label, segment_dir / f"{label}/{number}")
                    if label
                    else (segment_dir,)
                ):
                    directory.make_folder()
                yield self._folder(number)

        if self._holds(label):
            return False
        with self.root.staging() as staging:
            write_fn(staging.path)
            return staging.become_one_of(iter_commit_targets(staging))

    def folders(self, first: int, end: int) -> list[str]:
        """Return the minimal list of directories that covers the publications in ``[first, end)``."""
        directories = []
        for segment in self.root.numbers("segment="):
            low = segment * SEGMENT_SIZE
            high = (segment + 1) * SEGMENT_SIZE
            if first <= low and high <= end:
                directories.append(self._segment(segment))
            elif first < high and low < end:
                numbers = self._segment(segment).numbers("number=")
                directories += [
                    self._folder(number) for number in numbers if first <= number < end
                ]
        return [directory.path for directory in directories]

    def removable(self, end: int) -> list[str]:
        """Return the directories that can be deleted to remove all publications before ``end``.

        The latest publication's directory tracks the sequence number, so only its topic partitions are listed.
        """
        latest = self.next_number() - 1
        topic_dirs = (
            self._folder(latest).matching("topic=*") if 0 <= latest < end else []
        )
        return self.folders(0, min(end, latest)) + topic_dirs

    def unread_pattern(self, first: int, progress: str | None) -> str:
        """Return a glob matching the existing and future segments that may contain unread files.

        ``first`` is the first publication to read, and ``progress`` is the reader's checkpoint directory.
        """
        segment = first // SEGMENT_SIZE
        if progress is not None:
            segment = self._first_unfinished(
                segment, Location(self.root.spark, progress)
            )
        digits = f"{segment:0{_SEGMENT_DIGITS}d}"
        later_globs = [
            f"{digits[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(digits)
            if digit != "9"
        ]
        return f"{self.root}/segment={{{','.join([digits, *later_globs])}}}"

    def _first_unfinished(self, segment: int, progress: Location) -> int:
        """Find and record the first segment that the reader has not fully consumed.

        Full segments from the last recorded marker onward are compared with the files in Spark's checkpoint.
        """
        spark = self.root.spark
        markers = progress / _FINISHED_FOLDER
        segment = max([segment, *markers.numbers("")])
        active_segment = self.next_number() // SEGMENT_SIZE
        full_segments = self.folders(
            segment * SEGMENT_SIZE, active_segment * SEGMENT_SIZE
        )
        if not full_segments or not (progress / "offsets").names():
            return segment

        def count_files_by_publication(
            files_df: DataFrame, path: Column, name: str
        ) -> DataFrame:
            number = F.regexp_extract(path, r"/number=(\d+)/[^/]+/[^/]+$", 1).try_cast(
                "long"
            )
            return files_df.groupBy(number.alias("number")).agg(
                F.count_distinct(path).alias(name)
            )

        stored_df = spark.read.format("binaryFile").load(
            full_segments, recursiveFileLookup=True
        )
        source_log_df = spark.read.option("ignoreMissingFiles", True).text(
            f"{progress}/sources/*"
        )
        counts_df = count_files_by_publication(stored_df, F.col("path"), "stored").join(
            count_files_by_publication(
                source_log_df, F.get_json_object("value", "$.path"), "taken"
            ),
            "number",
            "left",
        )
        first_unread = collect_aggregates(
            counts_df.filter("stored > coalesce(taken, 0)"), first=F.min("number")
        ).first
        segment = (
            active_segment if first_unread is None else first_unread // SEGMENT_SIZE
        )
        (markers / str(segment)).make_folder()
        return segment

    def _holds(self, label: str | None) -> bool:
        """Return whether a publication with ``label`` has been committed.

        Segments record the numbers attempted for each label, and a committed publication contains its label.
        """
        attempts = self.root.matching(f"segment=*/{label}/*") if label else []
        return any(
            (self._folder(int(path.rpartition("/")[2])) / label).exists()
            for path in attempts
        )

    def _segment(self, segment: int) -> Location:
        return self.root / f"segment={segment:0{_SEGMENT_DIGITS}d}"

    def _folder(self, number: int) -> Location:
        return self._segment(number // SEGMENT_SIZE) / f"number={number}"
