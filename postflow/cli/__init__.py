"""Command-line interface: ``python -m postflow <command> --help``.

All arguments are validated before Spark starts, so invalid arguments never affect a destination.
"""

from __future__ import annotations

import argparse
import logging
import signal
import sys
import threading
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.cli import publish, read, report, track, upkeep
from postflow.errors import PostflowError
from postflow.session import build_session
from postflow.streaming.run import run_with_periodic_restart


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postflow", description="Jobs over posts and their topics."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (publish, read, track, upkeep, report):
        for command in module.COMMANDS:
            command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A streaming job runs until it is drained, interrupted or terminated."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        _run_command(build_session(), args)
    except (PostflowError, AnalysisException) as error:
        print(f"postflow: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    stop_event = threading.Event()
    restart_minutes = getattr(args, "renew_minutes", None)
    with ExitStack() as signal_handlers:

        def start_queries() -> Sequence[StreamingQuery]:
            """Run the command. A signal exits immediately unless a streaming batch has to finish first."""
            signal_handlers.close()
            queries = args.command(spark, args) or []
            for signum in (signal.SIGINT, signal.SIGTERM) if queries else ():
                signal_handlers.callback(
                    signal.signal,
                    signum,
                    signal.signal(signum, lambda *_: stop_event.set()),
                )
            return [queries] if isinstance(queries, StreamingQuery) else queries

        run_with_periodic_restart(
            start_queries,
            restart_minutes and timedelta(minutes=restart_minutes),
            stop_event,
        )
