"""Spark sessions, scoped settings and scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from postflow.errors import PostflowError

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "postflow",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the SparkSession used by the CLI. The library also works with any other session."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for a write or query start, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [
        key for key, value in values.items() if previous_values[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` directory.

    Data written there survives executor loss. A checkpoint directory is required except in
    local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise PostflowError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/postflow-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
