"""Exactly-once sinks. Writes are idempotent, so a batch retried after a crash is never stored twice."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.plans.materialize import cached
from postflow.session import settings
from postflow.sources.archive import with_day_partition
from postflow.sources.lines import MANIFEST_FOLDER, TextExportDestination
from postflow.sources.parquet import UNSORTED_WRITE_SETTINGS
from postflow.sources.tables import Table, Transform
from postflow.sources.topics import (
    LIVE_PARTITIONS,
    STORED_AT,
    TopicStore,
    to_stored_messages,
)
from postflow.streaming.run import Run

# A table is compacted once this many uncompacted batches have accumulated.
COMPACT_EVERY = 100

BatchWrite = Callable[[DataFrame, int], bool]


def to_topics(messages: DataFrame, store: TopicStore, run: Run) -> StreamingQuery:
    """Publish a stream of messages. Each batch is committed atomically across all its topics."""
    stored = with_day_partition(to_stored_messages(messages)).withColumn(
        STORED_AT, F.unix_micros(F.current_timestamp())
    )
    writer = stored.writeStream.format("parquet").partitionBy(*LIVE_PARTITIONS.names)
    claim_store(store, run)
    with settings(messages.sparkSession, UNSORTED_WRITE_SETTINGS):
        return run.start(messages.sparkSession, writer.option("path", store.live.path))


def to_topics_by_batch(
    stream: DataFrame,
    store: TopicStore,
    run: Run,
    build_messages: Transform,
    mode: str = "append",
    reread: bool = False,
) -> StreamingQuery:
    """Publish like ``to_topics``, for messages that require batch operations such as joins.

    With ``reread``, each batch is cached so ``build_messages`` can reuse it without rescanning the source.
    """
    claim_store(store, run)
    checkpoint_id = run.identity(stream.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        with cached(batch) if reread else nullcontext(batch) as df:
            return store.publish(build_messages(df), f"{checkpoint_id}-{batch_id:012d}")

    return for_each_batch(stream, run, write_batch, mode)


def to_table(
    stream: DataFrame,
    table: Table,
    run: Run,
    build_delta: Transform = lambda batch: batch,
    mode: str = "append",
    compact: bool = True,
) -> StreamingQuery:
    """Write ``build_delta(batch)`` to ``table`` as one step per batch, compacting periodically if enabled."""
    claim_table(table, run)

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        written = table.write_step(build_delta(batch), batch_id)
        if compact:
            compact_if_due(table.using(batch.sparkSession))
        return written

    return for_each_batch(stream, run, write_batch, mode)


def claim_store(store: TopicStore, run: Run) -> None:
    """Register ``run`` as the store's only streaming publisher."""
    run.claim(store.root, lambda: bool((store.live / MANIFEST_FOLDER).names()))


def claim_table(table: Table, run: Run) -> None:
    """Register ``run`` as the only writer of the table's steps."""
    run.claim(table.root, lambda: table.has_step(0))


def compact_if_due(table: Table, apply_layout: Transform = lambda df: df) -> None:
    """Compact ``table`` if it has at least ``COMPACT_EVERY`` uncompacted steps."""
    if len(table.version().steps) >= COMPACT_EVERY:
        table.compact(apply_layout)


def to_lines(
    lines: DataFrame, destination: TextExportDestination, run: Run
) -> StreamingQuery:
    """Export a stream of lines as text.

    An export started from the same checkpoint is resumed; any other is replaced. An existing
    checkpoint may be used with a new destination, which then receives only the new lines.
    """
    spark = lines.sparkSession
    writer = lines.writeStream.format("text").option("lineSep", "\n")

    def open_export() -> None:
        writer.option(
            "path",
            destination.open_for(run.identity(spark), run.next_batch(spark)).path,
        )

    return run.start(spark, writer, open_export, destination.root.path)


def for_each_batch(
    stream: DataFrame, run: Run, write_batch: BatchWrite, mode: str = "append"
) -> StreamingQuery:
    """Call ``write_batch`` for each batch. The callback returns False if the batch was already written."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not write_batch(batch, batch_id):
            # Force evaluation with a no-op write: streaming state advances only if the batch is computed.
            batch.write.format("noop").mode("append").save()

    return run.start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch).outputMode(mode),
    )
