"""Schema definitions for statuses, records, messages and configuration."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from postflow.errors import SchemaMismatchError

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
PROPERTIES = MapType(STRING, STRING)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + build_schema(**fields).fields)


# One delivery of a post, as it appears in a raw feed line.
FEED_STATUS = build_schema(
    id=LONG,
    text=STRING,
    created_at=TIMESTAMP,
    favorite_count=INT,
    retweet_count=INT,
    lang=STRING,
    user=build_schema(screen_name=STRING),
    place=build_schema(country=STRING),
)

# One delivery of a post, parsed. ``user`` is an SQL keyword, so tables call it ``author``.
STATUS = build_schema(
    id=LONG,
    text=STRING,
    created_at=TIMESTAMP,
    favorite_count=INT,
    retweet_count=INT,
    lang=STRING,
    author=build_schema(screen_name=STRING),
    place=build_schema(country=STRING),
    received_at=TIMESTAMP,
)

FEED_LINE = build_schema(
    line_id=LONG, file_name=STRING, landed_at=TIMESTAMP, raw_line=STRING
)

# The two records that a post is split into, with the field names that consumers expect in JSON.
CONTENT_RECORD = build_schema(
    Id=LONG, text=STRING, userScreenName=STRING, tweetDate=TIMESTAMP
)
INFO_RECORD = build_schema(
    Id=LONG, favCount=INT, retweetCount=INT, tweetLang=STRING, country=STRING
)

# The same two records with table column names, in the same field order.
CONTENT = build_schema(id=LONG, text=STRING, screen_name=STRING, tweet_date=TIMESTAMP)
INFO = build_schema(
    id=LONG, fav_count=INT, retweet_count=INT, tweet_lang=STRING, country=STRING
)

ARCHIVED_POST = StructType(
    CONTENT.fields + INFO.fields[1:] + build_schema(updated_at=TIMESTAMP).fields
)

# A keyed message with a null payload is a tombstone. Messages in a topic are ordered by
# publish_time, then the producer's optional order_key, then message_id.
MESSAGE = build_schema(
    message_id=LONG,
    msg_key=STRING,
    payload=BINARY,
    props=PROPERTIES,
    publish_time=TIMESTAMP,
    order_key=BINARY,
    topic=STRING,
)
TOPIC_ORDER = ("publish_time", "order_key", "message_id")

ROUTE = build_schema(route_id=LONG, topic=STRING, keyword=STRING)
SUBSCRIPTION = build_schema(topic=STRING, sub_mode=STRING, read_until=TIMESTAMP)

TEXT_TOPIC = "tweets"
CONTENT_TOPIC = "tweets_content"
INFO_TOPIC = "tweets_info"

# A subscription name is the topic name plus this suffix. Publishers send one batch per interval.
SUBSCRIPTION_SUFFIX = "-subscription"
BATCH_INTERVAL = timedelta(seconds=20)


def require_columns(df: DataFrame, *column_paths: str) -> DataFrame:
    """Return ``df``, raising if a required column is missing. Use ``outer.inner`` for nested fields."""
    schema = df.schema
    missing = [path for path in column_paths if not _has_path(schema, path.split("."))]
    if missing:
        raise SchemaMismatchError(
            f"the source lacks needed columns: {', '.join(missing)}"
        )
    return df


def _has_path(data_type: DataType, path_parts: list[str]) -> bool:
    if not path_parts:
        return True
    if not isinstance(data_type, StructType) or path_parts[0] not in data_type.names:
        return False
    return _has_path(data_type[path_parts[0]].dataType, path_parts[1:])


def intersect_schemas(declared: StructType, stored: StructType) -> StructType:
    """Return the declared fields that also exist in the stored schema.

    Spark fills a declared column with nulls when it is missing from the files. Omitting these
    columns makes a job that needs one fail fast instead of publishing nulls.
    """
    fields = []
    for field in declared:
        if field.name not in stored.names:
            continue
        expected_type = field.dataType
        actual_type = stored[field.name].dataType
        if isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            expected_type = intersect_schemas(expected_type, actual_type)
            if not expected_type.fields:
                continue
        elif expected_type.simpleString() != actual_type.simpleString():
            raise SchemaMismatchError(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
        fields.append(StructField(field.name, expected_type))
    return StructType(fields)
