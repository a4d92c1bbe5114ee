"""Stream upserts and deletes from the content and info topics into the post archive.

A state table next to the archive tracks each post's latest content and info records, whether it
was ever deleted, and its row's timestamp before any message was applied. All of these are
max or min aggregates, so the result is independent of batch boundaries and arrival order.

Both tables are partitioned by id range. A batch reads only the parts and deltas that can contain its posts, and
writes only the changed rows. Every hundredth batch compacts those rows, rewriting only the affected parts.
A batch larger than one part also triggers compaction, so later small batches do not have to scan its delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postflow.operators.post_archive import INSERTED, UPDATED
from postflow.operators.publishing import with_replays
from postflow.operators.records import decode_valid_content, decode_valid_info
from postflow.plans.materialize import cached
from postflow.schemas import (
    BINARY,
    BOOLEAN,
    CONTENT,
    CONTENT_TOPIC,
    INFO,
    INFO_TOPIC,
    LONG,
    TIMESTAMP,
    build_schema,
)
from postflow.sources.id_ranges import IdRangeTable
from postflow.sources.tables import CHANGE, DELETED
from postflow.sources.topics import filter_topics
from postflow.streaming.run import Run
from postflow.streaming.sinks import claim_table, compact_if_due, for_each_batch

_TOPIC_POSITION = build_schema(publish_time=TIMESTAMP, order_key=BINARY)
_POST_STATE = build_schema(
    id=LONG,
    content=build_schema(place=_TOPIC_POSITION, message_id=LONG, fields=CONTENT),
    info=build_schema(place=_TOPIC_POSITION, message_id=LONG, fields=INFO),
    is_deleted=BOOLEAN,
    loaded_as_of=LONG,
)
_MISSING_SENTINEL = -(2**63)


def update_posts(
    messages: DataFrame,
    archive: IdRangeTable,
    run: Run,
    content_topic: str = CONTENT_TOPIC,
    info_topic: str = INFO_TOPIC,
) -> StreamingQuery:
    """Apply each batch of records and tombstones to ``archive`` as a single step.

    A post's latest content/info pair overwrites its whole row, unless the initially loaded row
    is at least as recent. A record is held in state until its counterpart, with the same publish time
    and order key, arrives. Deletes are permanent, even if records are published after the tombstone.

    Replayed messages are treated like the originals: they backfill gaps but never overwrite newer data.
    """
    claim_table(archive, run)

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        posts = archive.using(batch.sparkSession)
        state_table = IdRangeTable(
            posts.spark, f"{posts.root}/_received", _POST_STATE, posts.part_rows
        )
        is_large_batch = False
        if not state_table.has_step(batch_id):
            with cached(
                _merge_post_state(_parse_post_events(batch, content_topic, info_topic))
            ) as updates:
                state_table.write_step(
                    _with_history(updates, state_table, posts), batch_id
                )
                is_large_batch = updates.count() > posts.part_rows
        if not posts.has_step(batch_id):
            posts.write_step(
                _build_archive_delta(state_table.deltas(batch_id)), batch_id
            )
        for table in (state_table, posts):
            if is_large_batch:
                table.compact()
            compact_if_due(table)
        return True

    return for_each_batch(
        with_replays(messages, content_topic, info_topic), run, write_batch
    )


def _parse_post_events(
    messages: DataFrame, content_topic: str, info_topic: str
) -> DataFrame:
    def to_events(records: DataFrame, name: str, schema: StructType) -> DataFrame:
        event = F.struct(
            F.struct(*_TOPIC_POSITION.names).alias("place"),
            "message_id",
            F.struct(*schema.names).alias("fields"),
        )
        return records.select("id", event.alias(name))

    tombstones = messages.filter(F.col("payload").isNull()).select(
        F.col("msg_key").try_cast(LONG).alias("id"), F.lit(True).alias("is_deleted")
    )
    return (
        to_events(
            decode_valid_content(filter_topics(messages, content_topic)),
            "content",
            CONTENT,
        )
        .unionByName(
            to_events(
                decode_valid_info(filter_topics(messages, info_topic)), "info", INFO
            ),
            allowMissingColumns=True,
        )
        .unionByName(tombstones.dropna(), allowMissingColumns=True)
        .withColumn("loaded_as_of", F.lit(None).cast(LONG))
    )


def _with_history(
    updates: DataFrame, state_table: IdRangeTable, posts: IdRangeTable
) -> DataFrame:
    """Merge ``updates`` with each post's stored state and return the delta for ``state_table``."""
    stored = posts.lookup(updates).select(
        "id", F.unix_micros("updated_at").alias("stored_as_of")
    )
    as_of = F.coalesce("stored_as_of", F.lit(_MISSING_SENTINEL))
    with_as_of = (
        updates.join(stored, "id", "left")
        .withColumn("loaded_as_of", as_of)
        .drop("stored_as_of")
    )
    return _merge_post_state(
        with_as_of.unionByName(state_table.lookup(updates))
    ).withColumn(CHANGE, F.lit(UPDATED))


def _merge_post_state(state: DataFrame) -> DataFrame:
    max_aggs = [F.max(name).alias(name) for name in ("content", "info", "is_deleted")]
    return state.groupBy("id").agg(
        *max_aggs, F.min("loaded_as_of").alias("loaded_as_of")
    )


def _build_archive_delta(state: DataFrame) -> DataFrame:
    publish_time = F.col("content.place.publish_time")
    loaded_as_of = F.col("loaded_as_of")
    should_upsert = (F.col("content.place") == F.col("info.place")) & (
        F.unix_micros(publish_time) > loaded_as_of
    )
    change_type = F.when(F.col("is_deleted"), DELETED).when(
        should_upsert,
        F.when(loaded_as_of == _MISSING_SENTINEL, INSERTED).otherwise(UPDATED),
    )
    return state.select(
        "id",
        *[f"content.fields.{name}" for name in CONTENT.names[1:]],
        *[f"info.fields.{name}" for name in INFO.names[1:]],
        publish_time.alias("updated_at"),
        change_type.alias(CHANGE),
    ).filter(F.col(CHANGE).isNotNull())
