"""Rewritable message storage: base layers partitioned by topic and day, plus appended deltas.

Retention does not rewrite unaffected partitions. Instead, a layer's metadata can record per-topic
cutoff dates (``retired``) for the layers below it, and readers skip the expired partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.times import utc_day
from postflow.schemas import DATE, MESSAGE, extend_schema
from postflow.sources.parquet import UNLIMITED, BatchLimit, file_stream_reader
from postflow.sources.storage import Location
from postflow.sources.tables import Table, TableSnapshot

MIN_ISO_DATE = date.min.isoformat()

# Spark's directory name for a partition whose value is empty.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_day_partition(messages: DataFrame) -> DataFrame:
    """Add the archive's ``utc_day`` partition column, derived from ``publish_time``."""
    return messages.withColumn("utc_day", utc_day(F.col("publish_time")))


def restore_empty_topic_names(messages: DataFrame) -> DataFrame:
    """Restore empty topic names, which Spark reads back as null after partitioning by topic."""
    return messages.withColumn("topic", F.coalesce("topic", F.lit("")))


def lookup_by_topic(values: Mapping[str, object], default: object) -> Column:
    """Look up each message's topic in ``values``, falling back to ``default``.

    The entries come from configuration, so there are few enough to inline as a map literal.
    """
    if not values:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.coalesce(F.try_element_at(lookup_map, F.col("topic")), F.lit(default))


@dataclass(frozen=True)
class RetentionCutoffs:
    """Last expired day as an ISO date: per topic in ``topics``, with ``others`` as the default."""

    topics: dict[str, str] = field(default_factory=dict)
    others: str = MIN_ISO_DATE

    def of(self, topic: str) -> str:
        return self.topics.get(topic, self.others)

    def last_day(self) -> Column:
        return lookup_by_topic(self.topics, self.others).cast("date")

    def applied_to(self, messages: DataFrame) -> DataFrame:
        normalized = restore_empty_topic_names(messages)
        return (
            normalized
            if self == RetentionCutoffs()
            else normalized.filter(F.col("utc_day") > self.last_day())
        )

    def __or__(self, other: RetentionCutoffs) -> RetentionCutoffs:
        topic_cutoffs = {
            topic: max(self.of(topic), other.of(topic))
            for topic in {*self.topics, *other.topics}
        }
        return RetentionCutoffs(topic_cutoffs, max(self.others, other.others))


@dataclass(frozen=True)
class RewriteSnapshot:
    """A point-in-time snapshot of stored messages for a rewrite job.

    ``commit(df, cutoffs)`` atomically replaces the ``appended`` messages with ``df``. Already
    partitioned messages (``laid_out``) are kept unless ``cutoffs`` expires them. If ``cutoffs``
    is None, they are all replaced too.
    """

    laid_out: DataFrame
    appended: DataFrame
    has_appended: bool
    commit: Callable[[DataFrame, RetentionCutoffs | None], None]

    @property
    def messages(self) -> DataFrame:
        return self.laid_out.union(self.appended)


class MessageArchive(Table):
    """A message table of appended deltas on top of base layers partitioned by topic and day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, extend_schema(MESSAGE, utc_day=DATE), ["topic", "utc_day"]
        )

    def exists(self) -> bool:
        return any(name.startswith(("base-", "delta-")) for name in self.root.names())

    def read(self, snapshot: TableSnapshot | None = None) -> DataFrame:
        snapshot = snapshot or self.version()
        dfs = [
            cutoffs.applied_to(self._read_layer(revision))
            for revision, cutoffs in self._retired(snapshot).items()
        ]
        if snapshot.steps:
            dfs.append(restore_empty_topic_names(self.deltas(*snapshot.steps)))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], self.schema)
        )

    def draft(self) -> RewriteSnapshot:
        snapshot = self.version()
        appended = self.read(TableSnapshot((), snapshot.steps, snapshot.next_step))
        return self.draft_of(snapshot, appended, bool(snapshot.steps), {})

    def draft_of(
        self,
        snapshot: TableSnapshot,
        appended: DataFrame,
        has_appended: bool,
        metadata: dict,
    ) -> RewriteSnapshot:
        """Prepare a rewrite of the layers in ``snapshot`` plus ``appended``. Its commit stores ``metadata``."""

        def commit(df: DataFrame, cutoffs: RetentionCutoffs | None) -> None:
            num_retained_layers = len(snapshot.layers) if cutoffs else 0
            self.replace(
                df,
                snapshot,
                num_retained_layers,
                {**metadata, "retired": asdict(cutoffs or RetentionCutoffs())},
            )

        return RewriteSnapshot(
            self.read(TableSnapshot(snapshot.layers, (), snapshot.next_step)),
            appended,
            has_appended,
            commit,
        )

    def start(self, snapshot: TableSnapshot) -> dict:
        """Return the JSON-serializable start state that ``stream_layers`` needs to read ``snapshot``."""
        layers = [
            [revision, asdict(cutoffs)]
            for revision, cutoffs in self._retired(snapshot).items()
        ]
        return {
            "layers": layers,
            "first_step": min(snapshot.steps, default=snapshot.next_step),
        }

    def stream_layers(
        self, start_state: dict, limit: BatchLimit = UNLIMITED
    ) -> list[DataFrame]:
        """Return one message stream per layer. A layer that was consumed and then deleted yields no rows."""
        streams = []
        for revision, cutoffs in start_state.get("layers", []):
            self.layer(revision).make_folder()
            layer_df = (
                file_stream_reader(self.spark, limit)
                .schema(self.schema)
                .parquet(self.layer(revision).path)
            )
            streams.append(
                RetentionCutoffs(**cutoffs).applied_to(layer_df).select(*MESSAGE.names)
            )
        return streams

    def stream(
        self, limit: BatchLimit = UNLIMITED, progress: str | None = None
    ) -> DataFrame:
        """Read the messages as a streaming DataFrame. See ``TopicStore.stream`` for ``progress``."""
        start_state = get_or_create_start_state(
            self.spark, progress, lambda: self.start(self.version())
        )
        deltas = (
            file_stream_reader(self.spark, limit)
            .schema(self.schema)
            .parquet(f"{self.root}/delta-*")
        )
        step = F.regexp_extract("_metadata.file_path", r"delta-(\d+)/[^/]*$", 1).cast(
            "long"
        )
        appended = restore_empty_topic_names(
            deltas.filter(step >= start_state.get("first_step", 0))
        ).select(*MESSAGE.names)
        return reduce(DataFrame.union, self.stream_layers(start_state, limit), appended)

    def superseded(self) -> list[str]:
        """List the directories that the current snapshot no longer needs, including expired partitions."""
        obsolete_paths = super().superseded()
        for revision, cutoffs in self._retired(self.version()).items():
            for path in (
                self.layer(revision).matching("topic=*/utc_day=*")
                if cutoffs != RetentionCutoffs()
                else []
            ):
                topic, day = (part.partition("=")[2] for part in path.split("/")[-2:])
                if day <= cutoffs.of(
                    "" if topic == _HIVE_DEFAULT_PARTITION else unquote(topic)
                ):
                    obsolete_paths.append(path)
        return obsolete_paths

    def _retired(self, snapshot: TableSnapshot) -> dict[int, RetentionCutoffs]:
        """Map each layer's revision to the combined retention cutoffs of all newer layers."""
        cutoffs_by_revision = {}
        cumulative_cutoffs = RetentionCutoffs()
        for revision in reversed(snapshot.layers):
            cutoffs_by_revision[revision] = cumulative_cutoffs
            cumulative_cutoffs |= RetentionCutoffs(
                **self.notes(revision).get("retired", {})
            )
        return cutoffs_by_revision


def get_or_create_start_state(
    spark: SparkSession, progress: str | None, get_current_state: Callable[[], dict]
) -> dict:
    """Load a reader's start state from its checkpoint, saving ``get_current_state()`` on the first run.

    If ``progress`` is None, the state is empty and the reader consumes everything ever appended.
    """
    if progress is None:
        return {}
    state_dir = Location(spark, progress) / "_start"
    if not (Location(spark, progress) / "offsets").names():
        state_dir.write_once(
            lambda path: (Location(spark, path) / "start.json").write_json(
                get_current_state()
            )
        )
    return (state_dir / "start.json").read_json()
