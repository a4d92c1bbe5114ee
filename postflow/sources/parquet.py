"""Batch and streaming I/O for Parquet files and directories with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from postflow.schemas import intersect_schemas
from postflow.session import settings
from postflow.sources.storage import Location

WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse compiled code for stages that repeat in a loop or across batches.
    "spark.sql.codegen.useIdInClassName": "false",
}

# For partitioned writes of unsorted rows: each task keeps one writer open per partition,
# up to a small limit, to avoid a sort.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# By default Spark ignores files a week older than the latest one seen. This effectively disables that cutoff.
MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class BatchLimit:
    """The maximum number of ``files`` or ``bytes`` that one micro-batch reads from a source.

    A batch always reads at least one file, regardless of size. Later batches read the backlog oldest first.
    """

    files: int | None = None
    bytes: int | None = None

    def __post_init__(self) -> None:
        if self.files and self.bytes:
            raise ValueError("a batch is limited by files or by bytes, not by both")

    @classmethod
    def one_wave(cls, spark: SparkSession) -> BatchLimit:
        """Return a byte limit that gives each core in the cluster one full input split."""
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        return cls(bytes=spark.sparkContext.defaultParallelism * split_bytes)

    def options(self) -> dict[str, int]:
        limits = {"maxFilesPerTrigger": self.files, "maxBytesPerTrigger": self.bytes}
        return {name: value for name, value in limits.items() if value}


UNLIMITED = BatchLimit()


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` that are present in the files."""
    df = _read_with_fallback_schema(spark, path, schema)
    read_schema = intersect_schemas(schema, df.schema)
    if all(field.dataType == df.schema[field.name].dataType for field in read_schema):
        return df.select(*read_schema.names)
    return spark.read.schema(read_schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, limit: BatchLimit = UNLIMITED
) -> DataFrame:
    """Stream the same columns as ``read_parquet``, reading each existing or newly landed file once."""
    read_schema = intersect_schemas(
        schema, _read_with_fallback_schema(spark, path, schema).schema
    )
    return (
        file_stream_reader(spark, limit)
        .schema(read_schema)
        .parquet(resolve_stream_path(spark, path))
    )


def file_stream_reader(
    spark: SparkSession, limit: BatchLimit = UNLIMITED
) -> DataStreamReader:
    """Return a stream reader that processes every file once, regardless of its modification time."""
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **limit.options())


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an equivalent glob, because file streams require a directory or glob."""
    location = Location(spark, path)
    return location.sibling(f"{{{location.name}}}").path if location.is_file() else path


def _read_with_fallback_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read with the inferred schema, falling back to ``schema`` if there are no files yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a path that does not exist yet."""
    with settings(df.sparkSession, WRITE_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(path)
