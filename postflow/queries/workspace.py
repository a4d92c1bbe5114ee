"""Input tables and scratch space for a single query."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import schemas
from postflow.functions.text import payload_size, payload_text
from postflow.session import new_scratch_path
from postflow.sources.parquet import read_parquet, stream_parquet
from postflow.sources.topics import TopicStore, read_messages, stream_messages
from postflow.streaming.run import Run
from postflow.streaming.subscribers import Subscription

# Filter keyword used by the built-in queries.
KEYWORD = "stream"

MESSAGE_TABLE = "topic_messages"
TABLE_SCHEMAS = {
    "statuses": schemas.STATUS,
    "feed_lines": schemas.FEED_LINE,
    "post_archive": schemas.ARCHIVED_POST,
    "keyword_routes": schemas.ROUTE,
    "subscriptions": schemas.SUBSCRIPTION,
}


class Workspace:
    """Reads the input tables in ``data_dir`` and provides scratch paths for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        if name == MESSAGE_TABLE:
            return read_messages(self.spark, self._input(name))
        if name not in TABLE_SCHEMAS:
            return self.spark.read.parquet(self._input(name))
        return read_parquet(self.spark, self._input(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        if name == MESSAGE_TABLE:
            return stream_messages(self.spark, self._input(name))
        return stream_parquet(
            self.spark,
            self._input(name),
            TABLE_SCHEMAS.get(name) or self.table(name).schema,
        )

    def path(self, name: str) -> str:
        """Return a path under this query's scratch directory."""
        return f"{self._scratch}/{name}"

    def store(self, name: str = "topics") -> TopicStore:
        return TopicStore(self.spark, self.path(name))

    def drain(self, job: str | Subscription = "publisher") -> Run:
        """Return options to process all available input and stop, checkpointing under the job's name."""
        if isinstance(job, Subscription):
            return job.run(self.path("progress"), until_drained=True)
        return Run(self.path(f"progress/{job}"), until_drained=True)

    def _input(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @cached_property
    def _scratch(self) -> str:
        return new_scratch_path(self.spark, "query")


def payload_text_column() -> Column:
    return payload_text(F.col("payload")).alias("payload")


def payload_hex_column() -> Column:
    return F.hex("payload").alias("payload_hex")


def payload_bytes() -> Column:
    return payload_size(F.col("payload")).alias("payload_bytes")
