"""Helpers to build small inputs and to compare results as multisets."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.schemas import MESSAGE, STATUS
from postflow.session import settings
from postflow.streaming.run import Run

START = datetime(2024, 3, 4, tzinfo=UTC)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test week."""
    return START + timedelta(**offset)


def status(
    id: int, text: str | None = "a stream", name: str | None = "ann", **overrides
) -> dict:
    created_at = overrides.get("created_at", START)
    return {
        "id": id,
        "text": text,
        "created_at": created_at,
        "favorite_count": 0,
        "retweet_count": 0,
        "lang": "en",
        "author": {"screen_name": name},
        "place": None,
        "received_at": created_at or START,
        **overrides,
    }


def make_message(
    message_id: int, topic: str, payload, key=None, time: datetime = START, props=None
) -> dict:
    """Build a stored message row, encoding a dict payload as JSON and a string payload as UTF-8."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return {
        "message_id": message_id,
        "msg_key": None if key is None else str(key),
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "props": props,
        "publish_time": time,
        "topic": topic,
    }


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def make_statuses_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), STATUS)


def messages_of(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), MESSAGE)


def append_parquet_file(
    table_dir: Path, rows: list[dict] | pa.Table, schema: StructType | None = None
) -> str:
    """Add one Parquet file to ``table_dir`` and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(rows, schema)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )
    return str(table_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples, normalizing timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(map(_normalize_value, rows))


def assert_rows_equal(actual: DataFrame, expected: DataFrame | pa.Table | list) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())[:3]
    missing = list((expected_rows - actual_rows).items())[:3]
    assert (
        not extra and not missing
    ), f"unexpected: {extra!r:.900}\nmissing: {missing!r:.900}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that ``actual`` matches DuckDB's result over the same tables, and return the row count."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)
    return expected.num_rows


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute ``df`` with auto-broadcast joins and AQE disabled, and sum ``metric`` over all shuffles."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(df.sparkSession, static_plan_conf):
        df = df.select("*")
        df.collect()
        return sum_subtree(df._jdf.queryExecution().executedPlan())


def drain(base_dir: Path, name: str = "job") -> Run:
    return Run(str(base_dir / "progress" / name), until_drained=True)


def delete_last_commit(run_options: Run) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = Path(run_options.progress) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    for path in [
        *commits_dir.glob(str(last_batch_id)),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()
