"""Streaming job lifecycle: checkpoints, triggers and concurrency control."""

from __future__ import annotations

import math
import threading
import time
import uuid
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.errors import (
    AlreadyRunningError,
    DestinationMismatchError,
    UnknownReadMode,
)
from postflow.functions.times import MILLISECOND
from postflow.schemas import BATCH_INTERVAL
from postflow.session import settings
from postflow.sources.parquet import WRITE_SETTINGS
from postflow.sources.storage import OWNER_FOLDER, Location
from postflow.streaming.lease import Lease

SHARED = "shared"
FAILOVER = "failover"
EXCLUSIVE = "exclusive"
READ_MODES = (SHARED, FAILOVER, EXCLUSIVE)

RESTART_INTERVAL = timedelta(hours=1)

_IDENTITY_FOLDER = "_identity"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state on disk instead of on the heap. Changelog checkpointing uploads only each batch's
# changes, and disabling row count tracking avoids a second lookup per key.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several shell commands per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def parse_read_mode(value: str | None) -> str:
    """Parse a case-insensitive read mode. None defaults to exclusive."""
    mode = EXCLUSIVE if value is None else value.lower()
    if mode not in READ_MODES:
        raise UnknownReadMode(f"read mode {value!r} is none of {', '.join(READ_MODES)}")
    return mode


@dataclass(frozen=True)
class Run:
    """Options shared by all streaming jobs.

    ``progress`` is the job's checkpoint directory; a job restarted with it resumes where
    it stopped. The job triggers a batch every ``interval`` or, with ``until_drained``, processes
    all available data and then stops.

    ``mode`` controls what happens when the job is started while it is already active:
    ``exclusive`` raises an error, ``failover`` stops the earlier run and takes over, and ``shared``
    reuses the active run, which already distributes each batch across its tasks. If the active run
    is in another application, ``failover`` and ``shared`` wait until it ends. A
    new run is rejected if its mode differs from the active run's, or if it would share that run
    but has a different destination.

    A stateful job splits its state into ``state_partitions``, by default the session's shuffle
    partitions. Spark fixes this number on the first start, so size it for long-term growth.
    """

    progress: str
    until_drained: bool = False
    interval: timedelta = BATCH_INTERVAL
    mode: str = EXCLUSIVE
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", parse_read_mode(self.mode))

    def identity(self, spark: SparkSession) -> str:
        """Return the checkpoint's unique id, creating it in the checkpoint directory on first use."""
        folder = Location(spark, self.progress) / _IDENTITY_FOLDER
        folder.write_once(
            lambda path: (Location(spark, path) / uuid.uuid4().hex).make_folder()
        )
        return folder.names()[0]

    def next_batch(self, spark: SparkSession) -> int:
        """Return the id of the first batch not yet committed to this checkpoint."""
        return (
            max((Location(spark, self.progress) / "commits").numbers(""), default=-1)
            + 1
        )

    def claim(self, destination: Location, has_batches: Callable[[], bool]) -> None:
        """Bind ``destination`` to this checkpoint, or raise if either is already bound elsewhere.

        Sinks skip batch ids that they have already written. With a new checkpoint, an existing
        destination would silently drop batches; with an existing checkpoint, a new destination
        would silently miss the earlier ones.
        """
        spark = destination.spark
        checkpoint = Location(spark, self.progress)
        owner = destination / OWNER_FOLDER
        if not owner.exists():
            if has_batches():
                raise DestinationMismatchError(
                    f"{destination} holds batches that another job wrote"
                )
            if (checkpoint / "offsets" / "0").exists() or (
                checkpoint / "commits"
            ).names():
                raise DestinationMismatchError(
                    f"{checkpoint} records what was written to another destination"
                )
            checkpoint_id = self.identity(spark)
            owner.write_once(
                lambda path: (Location(spark, path) / checkpoint_id).make_folder()
            )
        if owner.names() != (checkpoint / _IDENTITY_FOLDER).names():
            raise DestinationMismatchError(
                f"{destination} belongs to another job's progress than {checkpoint}"
            )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        prepare: Callable[[], object] = lambda: None,
        destination: str = "",
    ) -> StreamingQuery:
        """Start ``writer`` with these options. ``prepare`` is called after the lease is acquired.

        A sink that does not ``claim`` its destination passes it as ``destination`` instead.
        """
        checkpoint = Location(spark, self.progress)
        job_name = f"{checkpoint.name}@{self.identity(spark)[:8]}"
        query_name = f"{job_name} {self.mode} {zlib.crc32(destination.encode()):08x}"
        for active_query in spark.streams.active:
            if not (active_query.name or "").startswith(f"{job_name} "):
                continue
            active_mode = active_query.name.split()[-2]
            if self.mode == EXCLUSIVE or self.mode != active_mode:
                raise AlreadyRunningError(
                    f"{checkpoint.name} already has a reader, whose mode is {active_mode}"
                )
            if self.mode == FAILOVER:
                active_query.stop()
            elif active_query.name == query_name:
                return active_query
            else:
                raise AlreadyRunningError(
                    f"{checkpoint.name} is shared, but its readers write to another destination"
                )

        if self.until_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval // MILLISECOND} milliseconds"
            )
        lease = Lease(checkpoint, self.mode)
        lease.acquire(stand_by=self.mode != EXCLUSIVE)
        try:
            prepare()
            with settings(spark, self._settings(checkpoint)):
                query = (
                    writer.queryName(query_name)
                    .option("checkpointLocation", self.progress)
                    .start()
                )
        except BaseException:
            lease.release()
            raise
        lease.hold_during(query)
        return query

    def _settings(self, checkpoint: Location) -> dict[str, str]:
        """Return the Spark config for the query's cloned session. User settings override the defaults."""
        defaults = {
            **_STATE_DEFAULTS,
            **(_LOCAL_DISK_DEFAULTS if checkpoint.is_local() else {}),
        }
        conf = {
            key: value
            for key, value in defaults.items()
            if checkpoint.spark.conf.get(key, None) is None
        }
        conf["spark.sql.streaming.stopActiveRunOnRestart"] = str(
            self.mode == FAILOVER
        ).lower()
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return {**conf, **WRITE_SETTINGS}


def await_all(
    *queries: StreamingQuery,
    stop: threading.Event | None = None,
    at_most: timedelta | None = None,
) -> bool:
    """Wait until the queries terminate, ``stop`` is set or ``at_most`` elapses. If one fails, all are stopped.

    Returns True if all queries terminated on their own.
    """
    running = list(queries)
    deadline = time.monotonic() + (at_most.total_seconds() if at_most else math.inf)
    try:
        while running and not (stop and stop.is_set()) and time.monotonic() < deadline:
            query = running.pop(0)
            if not query.awaitTermination(1):
                running.append(query)
    finally:
        for query in running:
            stop_between_batches(query)
    return not running


def run_with_periodic_restart(
    start_queries: Callable[[], Sequence[StreamingQuery]],
    restart_interval: timedelta | None = RESTART_INTERVAL,
    stop: threading.Event | None = None,
) -> None:
    """Run the queries from ``start_queries``, restarting them periodically, until they end or ``stop`` is set.

    Spark fixes the directories that a stream lists at startup. Each restart lets a subscriber
    exclude fully consumed directories, so the cost per trigger stays constant over time.
    Restarts happen between batches and cause no data loss or duplicates.
    """
    while not await_all(*start_queries(), stop=stop, at_most=restart_interval):
        if stop and stop.is_set():
            return


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop ``query`` gracefully, letting the current batch finish so that all data read is written."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress and progress.batchId

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.05)
    query.stop()
