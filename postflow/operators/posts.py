"""Filter statuses and split them into records. All functions also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import matches_keyword, one_line
from postflow.functions.times import MILLISECOND, floor_timestamp
from postflow.schemas import CONTENT, CONTENT_RECORD, INFO, INFO_RECORD, require_columns

RECORD_SOURCE_COLUMNS = (
    "id",
    "text",
    "created_at",
    "favorite_count",
    "retweet_count",
    "lang",
    "author.screen_name",
    "place.country",
)


def filter_by_keyword(statuses: DataFrame, keyword: str) -> DataFrame:
    """Return the rows whose original text matches ``keyword``, including duplicates."""
    return require_columns(statuses, "text").filter(
        matches_keyword(F.col("text"), keyword)
    )


def content_record() -> Column:
    """Build the content struct: id, single-line text, author and creation time at millisecond precision."""
    values = (
        F.col("id"),
        one_line(F.col("text")),
        F.col("author.screen_name"),
        floor_timestamp(F.col("created_at"), MILLISECOND),
    )
    return F.struct(
        *[value.alias(name) for value, name in zip(values, CONTENT_RECORD.names)]
    )


def info_record() -> Column:
    """Build the info struct: id, favourite and retweet counts, language and country."""
    sources = ("id", "favorite_count", "retweet_count", "lang", "place.country")
    return F.struct(
        *[F.col(source).alias(name) for source, name in zip(sources, INFO_RECORD.names)]
    )


def split_records(statuses: DataFrame) -> DataFrame:
    """Split each status into ``content`` and ``info`` structs that use the table column names.

    A missing author or place yields a null field and never drops the row.
    """
    return require_columns(statuses, *RECORD_SOURCE_COLUMNS).select(
        content_record().cast(CONTENT).alias("content"),
        info_record().cast(INFO).alias("info"),
    )


def get_latest_posts(
    statuses: DataFrame, where: Column | None = None, **columns: Column
) -> DataFrame:
    """Deduplicate statuses by ``id``, selecting ``columns`` from each post's latest delivery.

    ``where`` keeps the posts whose latest delivery satisfies it. The columns are computed
    before the shuffle, and only for matching deliveries, so the text need not be shuffled.
    Partial aggregation within each task handles skew from a post that is delivered
    many times.
    """
    require_columns(statuses, "id", "received_at")
    post = F.struct(*[column.alias(name) for name, column in columns.items()])
    deliveries = statuses.select(
        "id",
        "received_at",
        (post if where is None else F.when(where, post)).alias("post"),
    )
    latest = deliveries.groupBy("id").agg(F.max_by("post", "received_at").alias("post"))
    return latest.filter(F.col("post").isNotNull()).select("id", "post.*")
