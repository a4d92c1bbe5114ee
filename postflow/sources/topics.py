"""Durable topics, stored as Parquet under one directory.

::

    <store>/live/topic=<name>/utc_day=<day>/stored_at=<batch>/  output of the store's streaming publisher
    <store>/batches/segment=<n>/number=<n>/topic=<name>/        one directory per batch publication
    <store>/settled/base-<revision>/                            compacted data from the two above
    <store>/_subscriptions/<name>/                              checkpoints of named subscribers

``live`` is Spark's streaming file sink, whose metadata log exposes only complete micro-batches. A
batch publication is committed by a single rename. In both cases, messages published together become
visible atomically, even across topics, and reading one topic prunes the partitions of all others.

Together, these two form the append-only log. Compaction and retention write their output to
``settled`` and record the log offsets it covers. Batch readers and new subscribers read ``settled``
plus the rest of the log, skipping files that are already compacted. A subscriber that started earlier
continues reading the log, so it never receives duplicates.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions.times import utc_day
from postflow.schemas import (
    BINARY,
    DATE,
    LONG,
    MESSAGE,
    STRING,
    build_schema,
    require_columns,
)
from postflow.session import settings
from postflow.sources.archive import (
    RewriteSnapshot,
    MessageArchive,
    get_or_create_start_state,
    with_day_partition,
    restore_empty_topic_names,
)
from postflow.sources.parquet import (
    UNLIMITED,
    UNSORTED_WRITE_SETTINGS,
    BatchLimit,
    file_stream_reader,
    read_parquet,
    stream_parquet,
    write_parquet,
)
from postflow.sources.publications import PublicationLog
from postflow.sources.storage import Location, input_files
from postflow.sources.tables import TableSnapshot

# Start time of a row's micro-batch, in microseconds. Identifies the batch within ``live``.
STORED_AT = "stored_at"
LIVE_PARTITIONS = build_schema(topic=STRING, utc_day=DATE, stored_at=LONG)

_LIVE_MESSAGE = StructType(MESSAGE.fields[:-1] + LIVE_PARTITIONS.fields)
_BATCHED_MESSAGE = StructType(
    MESSAGE.fields[:-1] + build_schema(segment=LONG, number=LONG, topic=STRING).fields
)


@dataclass(frozen=True)
class _CompactedOffsets:
    """Log offsets covered by compaction: the last ``live`` micro-batch and the number of ``publications``."""

    live: int = 0
    publications: int = 0


class TopicStore:
    """Storage for any number of topics under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self.live = self.root / "live"
        self.batches = PublicationLog(self.root / "batches")
        self.settled = MessageArchive(spark, f"{self.root}/settled")
        self.subscriptions = f"{self.root}/_subscriptions"

    def exists(self) -> bool:
        return self.live.exists() or self.batches.root.exists()

    def publish(self, messages: DataFrame, name: str | None = None) -> bool:
        """Append ``messages`` atomically.

        ``name`` is an optional idempotency key: resubmitting a committed publication writes nothing
        and returns False, while a failed one is retried from scratch.
        """
        with settings(messages.sparkSession, UNSORTED_WRITE_SETTINGS):
            return self.batches.append(
                lambda path: write_parquet(
                    to_stored_messages(messages), path, ["topic"]
                ),
                name,
            )

    def read(self, *topics: str) -> DataFrame:
        """Read messages from the given topics, or from all topics if none are given."""
        return filter_topics(self._union(self._parts(), MESSAGE), *topics)

    def read_with_days(self) -> DataFrame:
        """Read all messages, including the ``utc_day`` column for partition pruning."""
        return self._union(self._parts(), self.settled.schema)

    def stream(
        self, *topics: str, limit: BatchLimit = UNLIMITED, progress: str | None = None
    ) -> DataFrame:
        """Streaming equivalent of ``read``. It can be started before the first publisher.

        ``progress`` is the checkpoint directory of the consuming job. If given, a new reader starts
        from the latest compacted snapshot, and that start state is persisted. A resumed reader stops
        listing the publication segments it has fully consumed, so start long-running jobs with
        ``run_with_periodic_restart``. Without ``progress``, the entire log is streamed.
        """
        start_state = get_or_create_start_state(self.spark, progress, self._present)
        offsets = _CompactedOffsets(**start_state.get("covered", {}))

        def stream_files(
            base_dir: Location, pattern: str, schema: StructType
        ) -> DataFrame:
            base_dir.make_folder()
            reader = file_stream_reader(self.spark, limit).schema(schema)
            return reader.option("basePath", base_dir.path).parquet(pattern)

        live_df = stream_files(self.live, self.live.path, _LIVE_MESSAGE)
        unread_glob = self.batches.unread_pattern(offsets.publications, progress)
        batches_df = stream_files(self.batches.root, unread_glob, _BATCHED_MESSAGE)
        dfs = [
            _fill_message_ids(live_df.filter(F.col(STORED_AT) > offsets.live)),
            _fill_message_ids(
                batches_df.filter(F.col("number") >= offsets.publications)
            ),
            *self.settled.stream_layers(start_state, limit),
        ]
        messages = filter_topics(self._union(dfs, MESSAGE), *topics)
        if start_state.get("read_until") is None:
            return messages
        return messages.filter(
            F.col("publish_time") > datetime.fromisoformat(start_state["read_until"])
        )

    def place_reader(self, progress: str, read_until: datetime | None) -> None:
        """Initialize a new reader's position so it skips messages published at or before ``read_until``.

        An existing position in this store is left unchanged.
        """
        position = {"read_until": read_until and read_until.isoformat()}
        get_or_create_start_state(
            self.spark, progress, lambda: self._present() | position
        )

    def draft(self) -> RewriteSnapshot:
        """Snapshot the store for compaction or retention. Messages published afterwards remain in the log."""
        snapshot = self.settled.version()
        offsets = self._covered(snapshot)
        publication_count = self.batches.next_number()
        live_dfs = self._read_live(offsets)
        batch_ids = {
            _parse_batch_id(file) for df in live_dfs for file in input_files(df)
        }
        new_offsets = _CompactedOffsets(
            max({offsets.live, *batch_ids}), publication_count
        )
        appended_df = self._union(
            live_dfs + self._read_batches(offsets, publication_count),
            self.settled.schema,
        )
        return self.settled.draft_of(
            snapshot,
            appended_df,
            new_offsets != offsets,
            {"covered": asdict(new_offsets)},
        )

    def superseded(self) -> list[str]:
        """List directories needed only by subscribers that started before the last maintenance run.

        For ``live``, this lists micro-batch directories rather than day partitions. The former are
        immutable, whereas a day partition can still receive late-arriving messages.
        """
        offsets = self._covered(self.settled.version())
        live_paths = self.live.matching(
            "/".join(f"{name}=*" for name in LIVE_PARTITIONS.names)
        )
        compacted_paths = [
            path for path in live_paths if _parse_batch_id(path) <= offsets.live
        ]
        return (
            self.settled.superseded()
            + self.batches.removable(offsets.publications)
            + compacted_paths
        )

    def _parts(self) -> list[DataFrame]:
        snapshot = self.settled.version()
        offsets = self._covered(snapshot)
        dfs = self._read_live(offsets) + self._read_batches(
            offsets, self.batches.next_number()
        )
        if snapshot.layers:
            dfs.append(self.settled.read(snapshot))
        return dfs

    def _present(self) -> dict:
        snapshot = self.settled.version()
        return {
            **self.settled.start(snapshot),
            "covered": asdict(self._covered(snapshot)),
        }

    def _covered(self, snapshot: TableSnapshot) -> _CompactedOffsets:
        return (
            _CompactedOffsets(**self.settled.notes(snapshot.layers[-1])["covered"])
            if snapshot.layers
            else _CompactedOffsets()
        )

    def _read_live(self, offsets: _CompactedOffsets) -> list[DataFrame]:
        if not self.live.exists():
            return []
        live_df = self.spark.read.schema(_LIVE_MESSAGE).parquet(self.live.path)
        return [_fill_message_ids(live_df.filter(F.col(STORED_AT) > offsets.live))]

    def _read_batches(self, offsets: _CompactedOffsets, end: int) -> list[DataFrame]:
        paths = self.batches.folders(offsets.publications, end)
        reader = self.spark.read.schema(_BATCHED_MESSAGE).option(
            "basePath", self.batches.root.path
        )
        return (
            [with_day_partition(_fill_message_ids(reader.parquet(*paths)))]
            if paths
            else []
        )

    def _union(self, dfs: list[DataFrame], schema: StructType) -> DataFrame:
        if not dfs:
            return self.spark.createDataFrame([], schema).limit(0)
        return reduce(DataFrame.union, [df.select(*schema.names) for df in dfs])


def _parse_batch_id(path: str) -> int:
    return int(path.rpartition(f"/{STORED_AT}=")[2].partition("/")[0])


def to_stored_messages(messages: DataFrame) -> DataFrame:
    """Cast messages to the storage schema, defaulting a missing publish time to the current timestamp."""
    input_columns = require_columns(messages, "topic", "payload").columns
    exprs = {
        name: F.col(name) if name in input_columns else F.lit(None)
        for name in MESSAGE.names
    }
    exprs["publish_time"] = F.coalesce(
        exprs["publish_time"].cast("timestamp"), F.current_timestamp()
    )
    return messages.select(
        *[exprs[f.name].cast(f.dataType).alias(f.name) for f in MESSAGE]
    )


def _fill_message_ids(messages: DataFrame) -> DataFrame:
    """Derive missing message IDs from the file name, topic and row index, which are immutable."""
    base_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_name", "topic"), 2)
    message_id = F.coalesce("message_id", base_id + F.col("_metadata.row_index"))
    return restore_empty_topic_names(messages.withColumn("message_id", message_id))


def filter_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Filter messages by exact topic name. Return all messages if no topics are given."""
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a topic store, an archive, or plain Parquet files with the message schema."""
    store = open_message_store(spark, path)
    if store is None:
        return _require_message_columns(read_parquet(spark, path, MESSAGE))
    return store.read().select(*MESSAGE.names)


def read_messages_between(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read messages published from ``start`` (inclusive) to ``end`` (exclusive).

    Data partitioned by day uses partition pruning. Otherwise, the time filter is pushed down to
    Parquet statistics.
    """
    in_range = (F.col("publish_time") >= start) & (F.col("publish_time") < end)
    store = open_message_store(spark, path)
    if store is None:
        return read_messages(spark, path).filter(in_range)
    day_bounds = [
        utc_day(F.lit(timestamp)) for timestamp in (start, end - timedelta.resolution)
    ]
    messages = store.read_with_days() if isinstance(store, TopicStore) else store.read()
    return messages.filter(in_range & F.col("utc_day").between(*day_bounds)).select(
        *MESSAGE.names
    )


def stream_messages(
    spark: SparkSession,
    path: str,
    limit: BatchLimit = UNLIMITED,
    progress: str | None = None,
) -> DataFrame:
    """Streaming equivalent of ``read_messages``. A missing path is treated as a new topic store."""
    store = (
        open_message_store(spark, path)
        if Location(spark, path).exists()
        else TopicStore(spark, path)
    )
    if store is None:
        return _require_message_columns(stream_parquet(spark, path, MESSAGE, limit))
    return store.stream(limit=limit, progress=progress)


def open_message_store(
    spark: SparkSession, path: str
) -> TopicStore | MessageArchive | None:
    """Return the topic store or archive at ``path``, or None if it is neither."""
    return next(
        (
            store
            for store in (TopicStore(spark, path), MessageArchive(spark, path))
            if store.exists()
        ),
        None,
    )


def _require_message_columns(messages: DataFrame) -> DataFrame:
    """Validate and select the message columns of plain Parquet input. Only ``order_key`` is optional."""
    if "order_key" not in messages.columns:
        messages = messages.withColumn("order_key", F.lit(None).cast(BINARY))
    return require_columns(messages, *MESSAGE.names).select(*MESSAGE.names)
