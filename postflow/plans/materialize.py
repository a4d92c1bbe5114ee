"""Materialization and caching of reused intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row

from postflow.session import new_scratch_path
from postflow.sources.parquet import write_parquet


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark
    accurate size statistics, so a later join broadcasts the rows only if they are under
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles them and splits skewed
    partitions.
    """
    path = new_scratch_path(rows.sparkSession, label)
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of a micro-batch, leaving no files in scratch space.

    The lineage is preserved, so the blocks of a lost executor are recomputed.
    """
    try:
        # A noop write fills the cache in one stage, whereas a count would rescan it and shuffle.
        rows.persist().select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> Row:
    """Collect global aggregates of ``rows`` to the driver, for use in a job's control flow.

    This runs a separate query rather than using an ``Observation``, after which Spark 4.1 can no
    longer send fitted ML models to the executors of the same session.
    """
    return rows.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    ).collect()[0]
