"""Commands that compute a result and show it or write it to Parquet."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postflow import schemas
from postflow.cli import options
from postflow.cli.options import (
    Command,
    CommandGroup,
    Option,
    command,
    instant,
    optional_option,
    required_option,
)
from postflow.operators import (
    countries,
    feed,
    keyword_reports,
    mentions,
    post_reports,
    record_reports,
    records,
    reposts,
    retweets,
    themes,
    topic_reports,
)
from postflow.queries.catalog import QUERIES
from postflow.sources.parquet import read_parquet, write_parquet
from postflow.sources.topics import read_messages

OUTPUT = optional_option(
    "--output", "new Parquet folder for the whole result; otherwise its head is shown"
)


@dataclass(frozen=True)
class ReportInput:
    """A CLI option and the loader that converts its value into a report argument."""

    option: Option
    load: Callable[[SparkSession, Namespace], DataFrame | datetime | str]


def _table(option: Option, schema: StructType) -> ReportInput:
    name = option[0].removeprefix("--")
    return ReportInput(
        option, lambda spark, args: read_parquet(spark, getattr(args, name), schema)
    )


STATUSES = _table(options.STATUS_SOURCE, schemas.STATUS)
FEED_LINES = _table(
    required_option("--source", "Parquet table of feed lines"), schemas.FEED_LINE
)
ROUTES = _table(options.ROUTES, schemas.ROUTE)
SUBSCRIPTIONS = _table(options.SUBSCRIPTIONS, schemas.SUBSCRIPTION)
MESSAGES = ReportInput(
    options.MESSAGE_SOURCE, lambda spark, args: read_messages(spark, args.source)
)
KEYWORD = ReportInput(options.KEYWORD, lambda _, args: args.keyword)
SPLIT_AT = ReportInput(
    required_option(
        "--split-at",
        "learn from the posts before this time, and judge the rest",
        type=instant,
    ),
    lambda _, args: args.split_at,
)


def _build_report_command(
    name: str, compute: Callable[..., DataFrame], *inputs: ReportInput
) -> Command:
    """Build a command that runs the built-in query ``name`` with user-supplied paths and parameters."""

    def run_report(spark: SparkSession, args: Namespace) -> None:
        write_or_show(
            compute(*[report_input.load(spark, args) for report_input in inputs]), args
        )

    return Command(
        name,
        QUERIES[name].__doc__,
        run_report,
        (*[report_input.option for report_input in inputs], OUTPUT),
    )


report = CommandGroup(
    "report",
    "Report on a feed, its keywords and authors, or on topics.",
    (
        _build_report_command("feed_hourly_health", feed.hourly_health, FEED_LINES),
        _build_report_command(
            "status_field_profile", post_reports.field_profile, STATUSES
        ),
        _build_report_command(
            "topic_throughput", topic_reports.hourly_throughput, MESSAGES
        ),
        _build_report_command("topic_silences", topic_reports.silences, MESSAGES),
        _build_report_command(
            "subscription_backlog", topic_reports.backlog, SUBSCRIPTIONS, MESSAGES
        ),
        _build_report_command(
            "producer_retries", topic_reports.retries_by_producer, MESSAGES
        ),
        _build_report_command(
            "text_payload_audit", topic_reports.audit_text_payloads, MESSAGES
        ),
        _build_report_command(
            "approx_publish_lag", record_reports.publish_lag, MESSAGES
        ),
        _build_report_command(
            "reconcile_record_topics", record_reports.reconcile_pairs, MESSAGES
        ),
        _build_report_command(
            "payload_field_drift", record_reports.field_drift, MESSAGES
        ),
        _build_report_command("count_history", record_reports.count_versions, MESSAGES),
        _build_report_command("rejoin_record_topics", records.rejoined_posts, MESSAGES),
        _build_report_command(
            "matching_tokens", keyword_reports.caught_tokens, STATUSES, KEYWORD
        ),
        _build_report_command(
            "keyword_daily_yield", keyword_reports.daily_yield, STATUSES, ROUTES
        ),
        _build_report_command(
            "keyword_overlap", keyword_reports.overlaps, STATUSES, ROUTES
        ),
        _build_report_command(
            "approx_keyword_reach", keyword_reports.reach, STATUSES, ROUTES
        ),
        _build_report_command(
            "suggest_keywords", keyword_reports.suggestions, STATUSES, KEYWORD
        ),
        _build_report_command(
            "approx_frequent_tokens", keyword_reports.frequent_tokens, STATUSES
        ),
        _build_report_command(
            "engagement_rollup", post_reports.engagement_totals, STATUSES, KEYWORD
        ),
        _build_report_command(
            "top_posts", post_reports.most_engaging, STATUSES, KEYWORD
        ),
        _build_report_command(
            "author_summary", post_reports.author_output, STATUSES, KEYWORD
        ),
        _build_report_command(
            "mention_rank",
            lambda df: mentions.compute_pagerank(mentions.build_mention_edges(df)),
            STATUSES,
        ),
        _build_report_command(
            "mention_groups",
            lambda df: mentions.find_connected_components(
                mentions.build_mention_edges(df)
            ),
            STATUSES,
        ),
        _build_report_command("trace_reposts", reposts.repost_cascades, STATUSES),
        _build_report_command(
            "predict_retweets", retweets.retweet_chances, STATUSES, SPLIT_AT
        ),
        _build_report_command(
            "infer_country", countries.likely_countries, STATUSES, SPLIT_AT
        ),
        _build_report_command(
            "discover_themes",
            lambda *inputs: themes.find_themes(*inputs).summary(),
            STATUSES,
            KEYWORD,
        ),
    ),
)


@command(
    (
        "name",
        {"choices": sorted(QUERIES), "metavar": "NAME", "help": "one of %(choices)s"},
    ),
    required_option("--data", "folder that holds <table>.parquet"),
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a directory of tables."""
    write_or_show(QUERIES[args.name](spark, args.data), args)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_parquet(df, args.output)
    else:
        df.show(truncate=80)


COMMANDS = (report, query)
