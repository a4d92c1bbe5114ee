"""Interval join of the live content and info topics on post id.

Spark's built-in stream-stream outer join requires a watermark, so it drops late messages
and withholds unmatched rows at the end of the stream. Instead, this module joins each batch
with the stored messages in the relevant time slots. Unmatched content is written immediately and
retracted if its info arrives. The table is therefore complete after every batch, in any arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.times import HOUR, floor_div, to_micros
from postflow.operators.records import decode_valid_content, decode_valid_info
from postflow.schemas import BOOLEAN, INT, LONG, STRING, build_schema
from postflow.sources.tables import AggregateTable, Table
from postflow.streaming.run import Run
from postflow.streaming.sinks import claim_table, compact_if_due, for_each_batch

_PAIR = build_schema(
    content_message_id=LONG,
    info_message_id=LONG,
    id=LONG,
    screen_name=STRING,
    fav_count=INT,
    retweet_count=INT,
)
_SEEN_MESSAGE = build_schema(
    is_content=BOOLEAN,
    message_id=LONG,
    id=LONG,
    published=LONG,
    screen_name=STRING,
    fav_count=INT,
    retweet_count=INT,
    batch_id=LONG,
    slot=LONG,
    hour=LONG,
)

# Stored messages are partitioned by hour, then sorted by time slots of this width.
_SLOT = timedelta(minutes=10)
_SLOTS_PER_HOUR = HOUR // _SLOT


def pair_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the output table of ``join_records``: matched pairs plus content that is still unmatched."""
    return AggregateTable(spark, path, _PAIR, _drop_matched_placeholders)


def seen_messages_table(pairs: AggregateTable) -> Table:
    """Return the state table of all valid messages seen so far, which later batches join against."""
    return Table(
        pairs.spark, f"{pairs.root}/_seen", _SEEN_MESSAGE, partition_by=["hour"]
    )


def prune_to_join_window(
    history: DataFrame, batch: DataFrame, window_micros: int
) -> DataFrame:
    """Filter ``history`` to the time slots within ``window_micros`` of a message in ``batch``.

    Partition pruning skips other hours, and Parquet statistics skip other slots. The driver
    collects one integer per distinct time slot that the batch touches.
    """
    bounds = [
        floor_div(F.col("published") + offset, to_micros(_SLOT))
        for offset in (-window_micros, window_micros)
    ]
    slots = [
        row[0]
        for row in batch.select(F.explode(F.sequence(*bounds))).distinct().collect()
    ]
    hours = sorted({slot // _SLOTS_PER_HOUR for slot in slots})
    return history.filter(F.col("hour").isin(hours) & F.col("slot").isin(slots))


def join_records(
    content: DataFrame,
    info: DataFrame,
    table: AggregateTable,
    run: Run,
    join_window: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Join valid content and info messages on post id when published at most ``join_window`` apart."""
    common_cols = ["message_id", "id", F.unix_micros("publish_time").alias("published")]
    messages = (
        decode_valid_content(content)
        .select(F.lit(True).alias("is_content"), *common_cols, "screen_name")
        .unionByName(
            decode_valid_info(info).select(
                F.lit(False).alias("is_content"),
                *common_cols,
                "fav_count",
                "retweet_count",
            ),
            allowMissingColumns=True,
        )
    )
    claim_table(table, run)

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        pairs = table.using(batch.sparkSession)
        seen = seen_messages_table(pairs)
        if not pairs.has_step(batch_id):
            previous_version = seen.version()
            slot, hour = (
                floor_div(F.col("published"), to_micros(width))
                for width in (_SLOT, HOUR)
            )
            with_slots = batch.withColumns(
                {"batch_id": F.lit(batch_id).cast("long"), "slot": slot, "hour": hour}
            )
            seen.write_step(with_slots.sortWithinPartitions("slot"), batch_id)
            history = (
                seen.read(previous_version).filter(F.col("batch_id") < batch_id)
                if batch_id
                else None
            )
            pairs.write_step(
                _join_new_messages(
                    seen.deltas(batch_id), history, to_micros(join_window)
                ),
                batch_id,
            )
        compact_if_due(seen, lambda rows: rows.orderBy("hour", "slot"))
        compact_if_due(pairs)
        return True

    return for_each_batch(messages, run, write_batch)


def _join_new_messages(
    batch: DataFrame, history: DataFrame | None, window_micros: int
) -> DataFrame:
    """Return pairs with at least one new message, plus a placeholder row for each new content message."""
    is_content = F.col("is_content")
    pairs = _join_by_id_and_slot(
        batch.filter(is_content), batch.filter(~is_content), window_micros
    )
    if history is not None:
        candidates = prune_to_join_window(history, batch, window_micros)
        pairs = pairs.union(
            _join_by_id_and_slot(
                batch.filter(is_content), candidates.filter(~is_content), window_micros
            )
        )
        pairs = pairs.union(
            _join_by_id_and_slot(
                candidates.filter(is_content), batch.filter(~is_content), window_micros
            )
        )
    placeholders = batch.filter(is_content).select(
        F.col("message_id").alias("content_message_id"), "id", "screen_name"
    )
    return pairs.unionByName(placeholders, allowMissingColumns=True)


def _join_by_id_and_slot(
    content: DataFrame, info: DataFrame, window_micros: int
) -> DataFrame:
    """Inner join on id and time slot, so a hot key's messages are compared only with those close in time.

    Slots are twice as wide as ``window_micros``, so each info message has two candidate slots.
    """
    slot_width = max(2 * window_micros, 1)
    first_slot = floor_div(F.col("published") - window_micros, slot_width)
    content_by_slot = content.select(
        F.col("message_id").alias("content_message_id"),
        "id",
        "screen_name",
        F.col("published").alias("content_published"),
        floor_div(F.col("published"), slot_width).alias("slot"),
    )
    info_by_slot = info.select(
        F.col("message_id").alias("info_message_id"),
        "id",
        "fav_count",
        "retweet_count",
        "published",
        F.explode(F.array(first_slot, first_slot + 1)).alias("slot"),
    )
    in_window = F.abs(F.col("published") - F.col("content_published")) <= window_micros
    return (
        content_by_slot.join(info_by_slot, ["id", "slot"])
        .filter(in_window)
        .select(*_PAIR.names)
    )


def _drop_matched_placeholders(rows: DataFrame) -> DataFrame:
    is_pair = F.col("info_message_id").isNotNull()
    matched_ids = rows.filter(is_pair).select("content_message_id").distinct()
    unmatched = rows.filter(~is_pair).join(
        matched_ids, "content_message_id", "left_anti"
    )
    return rows.filter(is_pair).unionByName(unmatched)
