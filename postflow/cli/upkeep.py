"""Commands that load and maintain stored tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.cli.options import (
    KEYWORD,
    MESSAGE_SOURCE,
    STATUS_SOURCE,
    STORE_DESTINATION,
    STREAMING_OPTIONS,
    SUBSCRIPTIONS,
    TABLE_DESTINATION,
    command,
    load_message_stream,
    optional_option,
    positive,
    required_option,
    build_run_config,
)
from postflow.errors import PostflowError
from postflow.functions.times import HOUR
from postflow.operators import dead_letters, feed, post_archive, repair, upkeep
from postflow.schemas import (
    ARCHIVED_POST,
    FEED_LINE,
    STATUS,
    SUBSCRIPTION,
    build_schema,
    require_columns,
)
from postflow.sources.archive import MessageArchive
from postflow.sources.feed import read_feed
from postflow.sources.lines import TextExportDestination
from postflow.sources.parquet import read_parquet
from postflow.sources.tables import Table
from postflow.sources.topics import TopicStore, open_message_store, read_messages
from postflow.streaming import migration, post_updates, subscribers

_MESSAGE_ARCHIVE = required_option(
    "--archive", "topic store, or folder that the archive command fills"
)
_POST_ARCHIVE = required_option("--archive", "folder of the post archive")


@command(required_option("--source", "Parquet table of feed lines"), TABLE_DESTINATION)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load stored feed lines into a typed table, quarantining invalid lines."""
    feed.ingest_feed(
        read_parquet(spark, args.source, FEED_LINE),
        feed.get_feed_table(spark, args.destination),
    )


@command(
    STATUS_SOURCE,
    required_option("--destination", "new folder for both tables"),
    KEYWORD,
)
def split_tables(spark: SparkSession, args: Namespace) -> None:
    """Write the posts that mention a keyword to separate content and info tables."""
    post_archive.write_record_tables(
        read_parquet(spark, args.source, STATUS), args.keyword, args.destination
    )


@command(MESSAGE_SOURCE, TABLE_DESTINATION, *STREAMING_OPTIONS)
def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append all messages to an archive that can be compacted, expired and rewritten."""
    table = MessageArchive(spark, args.destination)
    run_config = build_run_config(args)
    return subscribers.archive_messages(
        load_message_stream(spark, args, run_config), table, run_config
    )


@command(MESSAGE_SOURCE, SUBSCRIPTIONS, STORE_DESTINATION)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy all topics to a new store, preserving each subscription's read position."""
    subscriptions = read_parquet(spark, args.subscriptions, SUBSCRIPTION)
    store = TopicStore(spark, args.destination)
    for subscription in migration.migrate(
        read_messages(spark, args.source), subscriptions, store
    ):
        print(f"{subscription.name} has moved")


@command(required_option("--store", "topic store that the validate command fills"))
def redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable dead-letter messages and publish them to <topic>_retry."""
    dead_letters.redrive(TopicStore(spark, args.store)).groupBy(
        "topic", "outcome"
    ).count().show()


def _open_storage(spark: SparkSession, path: str) -> upkeep.MessageStorage:
    if (storage := open_message_store(spark, path)) is None:
        raise PostflowError(f"{path} is neither a topic store nor a message archive")
    return storage


@command(_MESSAGE_ARCHIVE)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Keep only the latest message for each key in a topic store or archive."""
    upkeep.compact_messages(_open_storage(spark, args.archive))


@command(
    _MESSAGE_ARCHIVE,
    SUBSCRIPTIONS,
    optional_option(
        "--hours",
        "retention period",
        type=positive,
        default=upkeep.DEFAULT_RETENTION // HOUR,
    ),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Drop messages past retention from a topic store or archive, unless a subscription still needs them."""
    subscriptions = read_parquet(spark, args.subscriptions, SUBSCRIPTION)
    upkeep.expire_messages(
        _open_storage(spark, args.archive), subscriptions, timedelta(hours=args.hours)
    )


@command(_MESSAGE_ARCHIVE)
def rewrite_by_day(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a topic store or archive into larger ones, by topic and day."""
    upkeep.lay_out_by_day(_open_storage(spark, args.archive))


@command(
    required_option("--source", "Parquet table with one row per post"), _POST_ARCHIVE
)
def load_posts(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the post archive with an existing table of posts."""
    posts = require_columns(
        read_parquet(spark, args.source, ARCHIVED_POST), *ARCHIVED_POST.names
    )
    post_archive.get_post_table(spark, args.archive).replace(posts)


@command(MESSAGE_SOURCE, _POST_ARCHIVE)
def merge_posts(spark: SparkSession, args: Namespace) -> None:
    """Merge the latest content and info records into the post archive."""
    table = post_archive.get_post_table(spark, args.archive)
    post_archive.merge_records(table, read_messages(spark, args.source))


@command(MESSAGE_SOURCE, TABLE_DESTINATION, *STREAMING_OPTIONS)
def update_posts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream upserts and deletes from the record topics into the post archive."""
    table = post_archive.get_post_table(spark, args.destination)
    run_config = build_run_config(args)
    return post_updates.update_posts(
        load_message_stream(spark, args, run_config), table, run_config
    )


@command(_POST_ARCHIVE, STORE_DESTINATION)
def repair_pairs(spark: SparkSession, args: Namespace) -> None:
    """Publish the missing record of each incomplete content/info pair from the post archive."""
    posts = post_archive.get_post_table(spark, args.archive).read()
    repair.repair_pairs(TopicStore(spark, args.destination), posts).groupBy(
        "outcome"
    ).count().show()


@command(
    required_option("--source", "folder of raw feed files"),
    _POST_ARCHIVE,
    optional_option(
        "--compact",
        "also write their parts anew without the removed rows",
        action="store_true",
    ),
)
def delete_posts(spark: SparkSession, args: Namespace) -> None:
    """Apply the feed's delete notices to the post archive."""
    table = post_archive.get_post_table(spark, args.archive)
    post_archive.apply_deletes(table, read_feed(spark, args.source))
    if args.compact:
        table.compact()


@command(
    required_option(
        "--table", "folder of a topic store, archive, tracked table or export"
    )
)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List obsolete directories for the storage retention job to clean up."""
    storage = open_message_store(spark, args.table) or Table(
        spark, args.table, build_schema()
    )
    for path in (
        storage.superseded() + TextExportDestination(spark, args.table).superseded()
    ):
        print(path)


COMMANDS = (
    ingest,
    split_tables,
    archive,
    migrate,
    redrive,
    compact,
    expire,
    rewrite_by_day,
    load_posts,
    merge_posts,
    update_posts,
    repair_pairs,
    delete_posts,
    superseded,
)
