"""UTC timestamp arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
EARLIEST_MILLIS = -62_135_596_800_000
LATEST_MILLIS = 253_402_300_799_999

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact even above 2^53."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket at ``bucket_index``."""
    return F.timestamp_micros(bucket_index * to_micros(width))


def floor_timestamp(timestamp: Column, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its time bucket."""
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    epoch_micros = F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), timestamp_ntz)
    return F.timestamp_micros(epoch_micros)


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a timestamp without time zone, using UTC."""
    return F.expr(_NTZ_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        millis.between(EARLIEST_MILLIS, LATEST_MILLIS), F.timestamp_millis(millis)
    )


def timestamp_from_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset. Return null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), parsed)
