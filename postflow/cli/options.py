"""Shared CLI options and helpers that build source streams and run configurations from them."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.errors import PostflowError, UnknownReadMode
from postflow.operators.feed import STATUS_LINE, classify_lines
from postflow.schemas import BATCH_INTERVAL, FEED_LINE, STATUS
from postflow.sources.feed import stream_feed
from postflow.sources.parquet import BatchLimit, stream_parquet
from postflow.sources.storage import Location
from postflow.sources.topics import TopicStore, open_message_store, stream_messages
from postflow.streaming.run import (
    EXCLUSIVE,
    READ_MODES,
    RESTART_INTERVAL,
    Run,
    parse_read_mode,
)
from postflow.streaming.subscribers import Subscription

Option = tuple[str, dict]


@dataclass(frozen=True)
class Command:
    """A subcommand and its options. The handler takes ``(spark, args)`` and returns any queries it starts."""

    name: str
    description: str
    function: Callable
    options: tuple[Option, ...]

    def add_to(self, subparsers) -> None:
        summary = self.description.splitlines()[0].replace("%", "%%")
        parser = subparsers.add_parser(
            self.name, help=summary, description=self.description
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(command=self.function, job=self.name)


@dataclass(frozen=True)
class CommandGroup:
    """Subcommands nested under a parent command."""

    name: str
    description: str
    commands: tuple[Command, ...]

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.name, help=self.description, description=self.description
        )
        group_subparsers = parser.add_subparsers(metavar="NAME", required=True)
        for subcommand in self.commands:
            subcommand.add_to(group_subparsers)


def command(*options: Option) -> Callable[[Callable], Command]:
    """Turn a function into a command, using its name as the command name and its docstring as help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), inspect.getdoc(func), func, options
    )


def required_option(flag: str, help: str, **kwargs) -> Option:
    return flag, {"required": True, "help": help, **kwargs}


def optional_option(flag: str, help: str, **kwargs) -> Option:
    return flag, {
        "help": help + (" (default: %(default)s)" if "default" in kwargs else ""),
        **kwargs,
    }


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def byte_count(text: str) -> int:
    """Parse a positive size such as 500, 64k, 128m or 2g into bytes."""
    if not (match := re.fullmatch(r"(\d+)([kmgt]?)", text.lower())):
        raise argparse.ArgumentTypeError(
            "must be a number of bytes, with k, m, g or t if you like"
        )
    return positive(match[1]) * 1024 ** " kmgt".index(match[2] or " ")


def mode(text: str) -> str:
    try:
        return parse_read_mode(text)
    except UnknownReadMode as error:
        raise argparse.ArgumentTypeError(str(error)) from None


STATUS_SOURCE = required_option("--source", "Parquet file or folder of statuses")
MESSAGE_SOURCE = required_option(
    "--source", "topic store, archive, or Parquet file or folder of messages"
)
STORE_DESTINATION = required_option("--destination", "topic store to publish to")
TABLE_DESTINATION = required_option("--destination", "folder of the table to keep")
TOPIC = required_option("--topic", "name of the topic")
KEYWORD = required_option(
    "--keyword", "literal, case-sensitive text that a post must contain"
)
ROUTES = required_option("--routes", "Parquet table of topic and keyword")
SUBSCRIPTIONS = required_option(
    "--subscriptions", "Parquet table of topic, sub_mode and read_until"
)
RAW_FEED = optional_option(
    "--raw-feed",
    "the source is JSON lines, whose statuses are used",
    action="store_true",
)

MICRO_BATCH_OPTIONS = (
    optional_option(
        "--progress",
        "folder for progress; by default in the destination, or for a subscription in its source store",
    ),
    optional_option(
        "--until-drained", "stop once all that has landed is done", action="store_true"
    ),
    optional_option(
        "--interval",
        "seconds between batches",
        type=positive,
        default=BATCH_INTERVAL.seconds,
    ),
    optional_option(
        "--bytes-per-batch",
        "most bytes of a backlog to take in one batch; by default one input split for every core",
        type=byte_count,
    ),
    optional_option(
        "--files-per-batch",
        "most source files to take in one batch, in place of bytes",
        type=positive,
    ),
    optional_option(
        "--renew-minutes",
        "restart the job this often, to list fewer folders and to reread its configuration",
        type=positive,
        default=RESTART_INTERVAL // timedelta(minutes=1),
    ),
    optional_option(
        "--tasks", "most tasks, and so files per topic, in one batch", type=positive
    ),
)
STREAMING_OPTIONS = (
    *MICRO_BATCH_OPTIONS,
    optional_option(
        "--mode", f"one of {', '.join(READ_MODES)}", type=mode, default=EXCLUSIVE
    ),
)
STATE_PARTITIONS = optional_option(
    "--state-partitions", "parts of the state, fixed at the first start", type=positive
)


def build_run_config(args: argparse.Namespace) -> Run:
    """Build the job's run options, with a checkpoint directory named after the job."""
    checkpoint_root = args.progress or f"{args.destination}/_progress"
    interval = timedelta(seconds=args.interval)
    state_partitions = getattr(args, "state_partitions", None)
    return Run(
        f"{checkpoint_root}/{args.job}",
        args.until_drained,
        interval,
        args.mode,
        state_partitions,
    )


def build_subscription_run_config(
    spark: SparkSession, args: argparse.Namespace, subscription: Subscription
) -> Run:
    """Build a subscription's run options. Its checkpoint belongs to the topic rather than a destination.

    Plain Parquet sources do not store subscriptions, so their checkpoints default to the destination.
    """
    is_plain_parquet = (
        Location(spark, args.source).exists()
        and open_message_store(spark, args.source) is None
    )
    default_root = (
        f"{args.destination}/_progress"
        if is_plain_parquet
        else TopicStore(spark, args.source).subscriptions
    )
    return subscription.run(
        args.progress or default_root,
        args.until_drained,
        timedelta(seconds=args.interval),
    )


def get_batch_limit(spark: SparkSession, args: argparse.Namespace) -> BatchLimit:
    """Return the micro-batch size limit, which lets a job catch up incrementally after a long outage."""
    if args.files_per_batch:
        return BatchLimit(files=args.files_per_batch)
    return (
        BatchLimit(bytes=args.bytes_per_batch)
        if args.bytes_per_batch
        else BatchLimit.one_wave(spark)
    )


def load_line_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream and classify feed lines from raw text files or a Parquet table."""
    limit = get_batch_limit(spark, args)
    if args.raw_feed:
        return classify_lines(
            _coalesce_stream(stream_feed(spark, args.source, limit), args)
        )
    return classify_lines(
        _coalesce_stream(stream_parquet(spark, args.source, FEED_LINE, limit), args)
    )


def load_status_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream statuses from the source. For a raw feed, ``received_at`` is the file's arrival time."""
    if args.raw_feed:
        is_status = F.col("kind") == STATUS_LINE
        return load_line_stream(spark, args).withColumn(
            "received_at", F.when(is_status, F.col("landed_at"))
        )
    return _coalesce_stream(
        stream_parquet(spark, args.source, STATUS, get_batch_limit(spark, args)), args
    )


def load_message_stream(
    spark: SparkSession, args: argparse.Namespace, run_config: Run
) -> DataFrame:
    """Stream messages from the source. A continuous consumer may start before its publisher does."""
    if args.until_drained and not Location(spark, args.source).exists():
        raise PostflowError(f"there is nothing to drain at {args.source}")
    return _coalesce_stream(
        stream_messages(
            spark, args.source, get_batch_limit(spark, args), run_config.progress
        ),
        args,
    )


def _coalesce_stream(stream: DataFrame, args: argparse.Namespace) -> DataFrame:
    return stream.coalesce(args.tasks) if args.tasks else stream
