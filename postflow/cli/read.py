"""Commands that read topics."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postflow.cli.options import (
    MICRO_BATCH_OPTIONS,
    KEYWORD,
    MESSAGE_SOURCE,
    STORE_DESTINATION,
    STREAMING_OPTIONS,
    SUBSCRIPTIONS,
    TABLE_DESTINATION,
    TOPIC,
    command,
    load_message_stream,
    required_option,
    build_run_config,
    build_subscription_run_config,
)
from postflow.operators import upkeep
from postflow.schemas import CONTENT_RECORD, INFO_RECORD, SUBSCRIPTION
from postflow.sources.lines import TextExportDestination
from postflow.sources.parquet import read_parquet
from postflow.sources.topics import TopicStore, read_messages
from postflow.streaming import subscribers
from postflow.streaming.subscribers import Subscription

_EXPORT_DESTINATION = required_option("--destination", "folder of text exports")
_NAMED_SCHEMAS = {"content": CONTENT_RECORD, "info": INFO_RECORD}


@command(MESSAGE_SOURCE, TOPIC, _EXPORT_DESTINATION, *STREAMING_OPTIONS)
def export(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Subscribe to a topic and write its messages to text files, one per line.

    Rerunning with the same checkpoint (--progress) appends new messages. A new checkpoint starts a
    fresh export that replaces the destination's contents.
    """
    subscription = Subscription(args.topic, args.mode)
    destination = TextExportDestination(spark, args.destination)
    run_config = build_subscription_run_config(spark, args, subscription)
    query = subscribers.export_lines(
        load_message_stream(spark, args, run_config),
        subscription,
        destination,
        run_config,
    )
    print(f"exporting to {destination.current()}", flush=True)
    return query


@command(MESSAGE_SOURCE, TOPIC, _EXPORT_DESTINATION)
def export_ordered(spark: SparkSession, args: Namespace) -> None:
    """Export a whole topic to files that preserve topic order when concatenated by file name."""
    destination = TextExportDestination(spark, args.destination)
    print(
        f"exported to {upkeep.export_ordered(read_messages(spark, args.source), args.topic, destination)}"
    )


@command(_EXPORT_DESTINATION)
def export_files(spark: SparkSession, args: Namespace) -> None:
    """List the files of the current export, for tools that do not read Spark's manifest."""
    for file in TextExportDestination(spark, args.destination).files():
        print(file)


@command(
    MESSAGE_SOURCE,
    TOPIC,
    required_option("--schema", "content, info, or any schema as DDL"),
    TABLE_DESTINATION,
    *STREAMING_OPTIONS,
)
def receive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Subscribe to a topic of JSON records and write them to a typed table."""
    schema = _NAMED_SCHEMAS.get(args.schema) or StructType.fromDDL(args.schema)
    subscription = Subscription(args.topic, args.mode)
    table = subscribers.received_records_table(spark, args.destination, schema)
    run_config = build_subscription_run_config(spark, args, subscription)
    return subscribers.receive_records(
        load_message_stream(spark, args, run_config), subscription, table, run_config
    )


@command(
    MESSAGE_SOURCE,
    SUBSCRIPTIONS,
    required_option("--destination", "folder of inboxes"),
    *MICRO_BATCH_OPTIONS,
)
def subscribe(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Run every configured subscription, each delivering to its own inbox."""
    subscriptions, _ = subscribers.configured_subscriptions(
        read_parquet(spark, args.subscriptions, SUBSCRIPTION)
    )

    def start_subscription(subscription: Subscription) -> StreamingQuery:
        run_config = build_subscription_run_config(spark, args, subscription)
        inbox = TopicStore(spark, subscription.folder(args.destination))
        return subscribers.deliver_messages(
            load_message_stream(spark, args, run_config),
            subscription,
            inbox,
            run_config,
        )

    return [start_subscription(subscription) for subscription in subscriptions]


@command(
    MESSAGE_SOURCE,
    required_option("--content-topic", "topic to read"),
    STORE_DESTINATION,
    TOPIC,
    KEYWORD,
    *STREAMING_OPTIONS,
)
def refilter(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Derive a text topic by filtering a content topic on a second keyword."""
    subscription = Subscription(args.content_topic, args.mode)
    store = TopicStore(spark, args.destination)
    run_config = build_subscription_run_config(spark, args, subscription)
    return subscribers.refilter_content(
        load_message_stream(spark, args, run_config),
        subscription,
        store,
        args.topic,
        args.keyword,
        run_config,
    )


@command(MESSAGE_SOURCE, STORE_DESTINATION, *STREAMING_OPTIONS)
def validate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Copy valid record messages and route invalid ones to the dead_letters topic."""
    store = TopicStore(spark, args.destination)
    run_config = build_run_config(args)
    return subscribers.validate_records(
        load_message_stream(spark, args, run_config), store, run_config
    )


COMMANDS = (
    export,
    export_ordered,
    export_files,
    receive,
    subscribe,
    refilter,
    validate,
)
