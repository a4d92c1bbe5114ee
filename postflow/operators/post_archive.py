"""Post storage: the archive that consumers upsert into, and the separate content and info tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.errors import ConcurrentUpdateError
from postflow.operators.feed import get_deleted_ids
from postflow.operators.posts import filter_by_keyword, split_records
from postflow.operators.records import get_current_posts
from postflow.plans.materialize import materialize
from postflow.schemas import (
    ARCHIVED_POST,
    CONTENT,
    CONTENT_TOPIC,
    INFO,
    INFO_TOPIC,
    LONG,
    extend_schema,
)
from postflow.sources.id_ranges import MAX_ROWS_PER_PART, IdRangeTable
from postflow.sources.parquet import write_parquet
from postflow.sources.storage import Location
from postflow.sources.tables import CHANGE, DELETED

INSERTED = "inserted"
UPDATED = "updated"


def get_post_table(
    spark: SparkSession, path: str, max_rows_per_part: int = MAX_ROWS_PER_PART
) -> IdRangeTable:
    """Return the archive table: one row of content and info per post. Ids grow over time, so new posts span few partitions."""
    return IdRangeTable(spark, path, ARCHIVED_POST, max_rows_per_part)


def merge_records(
    archive: IdRangeTable,
    messages: DataFrame,
    content_topic: str = CONTENT_TOPIC,
    info_topic: str = INFO_TOPIC,
) -> int:
    """Upsert each post's latest records into ``archive`` and return the commit version.

    A record is applied if the post is new or the record was published after the row's
    ``updated_at``, so stale messages never overwrite newer data and reruns are
    idempotent. Only changed rows are written, marked ``inserted`` or ``updated``.

    Only the archive partitions containing the incoming posts are read. If those posts are few
    enough to broadcast, the archive is not shuffled.
    """
    version = archive.version()
    incoming_posts = materialize(
        get_current_posts(messages, content_topic, info_topic), "sent-posts"
    )
    stored_posts = archive.lookup(incoming_posts, version)
    stored_updated_at = F.col("stored.updated_at")

    def get_time_if_newer(column_name: str) -> Column:
        publish_time = F.col(column_name)
        return F.when(
            stored_updated_at.isNull() | (publish_time > stored_updated_at),
            publish_time,
        )

    def merge_columns(names: list[str], update_time: Column) -> list[Column]:
        return [
            F.when(update_time.isNull(), F.col(f"stored.{n}"))
            .otherwise(F.col(f"sent.{n}"))
            .alias(n)
            for n in names
        ]

    content_time = get_time_if_newer("content_time")
    info_time = get_time_if_newer("info_time")
    changes = (
        incoming_posts.alias("sent")
        .join(stored_posts.alias("stored"), "id", "left")
        .select(
            "id",
            *merge_columns(CONTENT.names[1:], content_time),
            *merge_columns(INFO.names[1:], info_time),
            F.greatest(content_time, info_time).alias("updated_at"),
            F.when(stored_updated_at.isNull(), INSERTED)
            .otherwise(UPDATED)
            .alias(CHANGE),
        )
    )
    return archive.commit(changes.filter(F.col("updated_at").isNotNull()), version)


def apply_deletes(archive: IdRangeTable, lines: DataFrame) -> int:
    """Delete the posts referenced by the feed's delete notices and return the commit version.

    Deletes are visible to readers immediately. The data is physically removed from the table's
    current files by the next ``compact``.
    """
    version = archive.version()
    deleted_ids = materialize(get_deleted_ids(lines), "deleted-ids")
    matched_ids = archive.lookup(deleted_ids, version).select("id")
    null_columns = {
        f.name: F.lit(None).cast(f.dataType) for f in ARCHIVED_POST if f.name != "id"
    }
    return archive.commit(
        matched_ids.withColumns({**null_columns, CHANGE: F.lit(DELETED)}), version
    )


def write_record_tables(statuses: DataFrame, keyword: str, path: str) -> None:
    """Write the matching statuses to a new directory as the tables ``content`` and ``info``.

    Both tables are committed atomically. Ids are not unique, so ``row_key`` is added as a join key.
    """
    records = split_records(filter_by_keyword(statuses, keyword))

    def write_tables(output_dir: str) -> None:
        keyed_records = materialize(
            records.withColumn("row_key", F.monotonically_increasing_id()), "records"
        )
        for name in ("content", "info"):
            write_parquet(
                keyed_records.select(f"{name}.*", "row_key"), f"{output_dir}/{name}"
            )

    if not Location(statuses.sparkSession, path).write_once(write_tables):
        raise ConcurrentUpdateError(f"{path} already exists")


def read_record_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``content`` and ``info`` tables written by ``write_record_tables``."""
    content = spark.read.schema(extend_schema(CONTENT, row_key=LONG)).parquet(
        f"{path}/content"
    )
    info = spark.read.schema(extend_schema(INFO, row_key=LONG)).parquet(f"{path}/info")
    return content, info
