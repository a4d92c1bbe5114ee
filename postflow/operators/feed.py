"""Parse and ingest the raw feed, which mixes statuses with notices, keep-alives and malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.binding import let
from postflow.functions.json_records import parse_json_record, with_parsed_column
from postflow.functions.json_values import (
    JSON_WHITE_SPACE,
    is_json_null,
    parse_json_object,
    member,
)
from postflow.functions.text import payload_text
from postflow.functions.times import HOUR, floor_timestamp
from postflow.schemas import (
    FEED_STATUS,
    LONG,
    STATUS,
    STRING,
    extend_schema,
    build_schema,
    require_columns,
)
from postflow.sources.tables import Table

BLANK = "blank"
STATUS_LINE = "status"
NOTICE = "notice"
BAD = "bad"

# Top-level fields that identify a delete notice or a rate-limit notice.
NOTICE_FIELDS = ("delete", "limit")
DELETE_NOTICE_SCHEMA = build_schema(delete=build_schema(status=build_schema(id=LONG)))
LIMIT_NOTICE_SCHEMA = build_schema(limit=build_schema(track=LONG))

INGESTED_LINE_SCHEMA = extend_schema(
    STATUS, line_id=LONG, file_name=STRING, raw_line=STRING, kind=STRING
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each ``raw_line``, adding its ``kind`` and the typed status columns.

    A status is a single JSON object with an integer id and no mistyped or out-of-range fields.
    Any other line is ``blank``, ``notice`` or ``bad``, and has null status columns.
    """
    text = payload_text(F.col("raw_line"))

    def is_notice(json_object: Column) -> Column:
        return ~F.forall(
            F.array(*[member(json_object, name) for name in NOTICE_FIELDS]),
            is_json_null,
        )

    def classify(parse_result: Column) -> Column:
        is_status = parse_result["fits"] & parse_result["record"]["id"].isNotNull()
        kind = (
            F.when(is_status, STATUS_LINE)
            .when(F.trim(text, F.lit(JSON_WHITE_SPACE)) == "", BLANK)
            .when(
                parse_result["is_object"] & let(parse_json_object(text), is_notice),
                NOTICE,
            )
            .otherwise(BAD)
        )
        return F.struct(
            kind.alias("kind"),
            F.when(is_status, parse_result["record"]).alias("status"),
        )

    classified_line = let(
        parse_json_record(text, FEED_STATUS, iso_times=True), classify
    )
    column_renames = {"user": "author"}
    status_columns = [
        F.col(f"_line.status.{name}").alias(column_renames.get(name, name))
        for name in FEED_STATUS.names
    ]
    parsed = with_parsed_column(
        require_columns(lines, "raw_line"), "_line", classified_line
    )
    return parsed.select(*lines.columns, "_line.kind", *status_columns)


def _may_be_delete_notice() -> Column:
    """Prefilter for lines that may contain a literal or Unicode-escaped ``delete`` key, to avoid parsing the rest."""
    line = F.col("raw_line")
    return line.contains("delete") | line.contains("\\u006") | line.contains("\\u007")


def with_deleted_id(lines: DataFrame) -> DataFrame:
    """Add ``deleted_id``: the post id in a delete notice, or null for other lines."""
    deleted_id = parse_json_record(
        payload_text(F.col("raw_line")), DELETE_NOTICE_SCHEMA
    )["record"]["delete"]["status"]["id"]
    return with_parsed_column(
        lines, "deleted_id", F.when(_may_be_delete_notice(), deleted_id)
    )


def get_deleted_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values in the feed's delete notices."""
    notices = with_deleted_id(lines.filter(_may_be_delete_notice()))
    return notices.select(F.col("deleted_id").alias("id")).dropna().distinct()


def hourly_health(lines: DataFrame) -> DataFrame:
    """Compute feed health per landing hour: file count, line counts by kind, rate limiting and latency.

    ``most_withheld`` is the maximum number of undelivered posts reported by a limit notice.
    ``worst_delay_ms`` is the maximum latency between a status's creation and landing times.
    """
    kind = F.col("kind")
    landed_at = F.col("landed_at")
    notice = parse_json_record(payload_text(F.col("raw_line")), LIMIT_NOTICE_SCHEMA)
    withheld_count = F.when(kind == NOTICE, notice["record"]["limit"]["track"])
    kind_by_metric = {
        "statuses": STATUS_LINE,
        "notices": NOTICE,
        "keep_alives": BLANK,
        "bad_lines": BAD,
    }
    return (
        classify_lines(lines)
        .groupBy(floor_timestamp(landed_at, HOUR).alias("hour_start"))
        .agg(
            F.count_distinct("file_name").alias("files"),
            *[
                F.count_if(kind == value).alias(name)
                for name, value in kind_by_metric.items()
            ],
            F.max(withheld_count).alias("most_withheld"),
            F.max(F.unix_millis(landed_at) - F.unix_millis("created_at")).alias(
                "worst_delay_ms"
            ),
        )
    )


def get_feed_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``ingest_feed``, partitioned by ``kind``."""
    return Table(spark, path, INGESTED_LINE_SCHEMA, partition_by=["kind"])


def ingest_feed(lines: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with the stored feed lines, parsing each once.

    The ``status`` partition is a status table with ``received_at`` set to the line's landing
    time. The ``bad`` partition quarantines invalid lines unchanged, with their file names.
    """
    classified = classify_lines(
        require_columns(lines, "line_id", "file_name", "landed_at")
    )
    table.replace(
        classified.withColumns(
            {
                "received_at": F.col("landed_at"),
                "raw_line": F.when(F.col("kind").isin(BAD, NOTICE), F.col("raw_line")),
            }
        )
    )


def read_ingested_statuses(table: Table) -> DataFrame:
    """Read the statuses from a feed table."""
    return table.read().filter(F.col("kind") == STATUS_LINE).select(*STATUS.names)


def read_quarantined_lines(table: Table) -> DataFrame:
    """Read the quarantined (``bad``) lines from a feed table."""
    return (
        table.read()
        .filter(F.col("kind") == BAD)
        .select("line_id", "file_name", "raw_line")
    )
