"""Helpers for video time offsets and UTC calendar units, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_micros,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def length_ms() -> Column:
    """Return the length of the row's interval in milliseconds."""
    return col("end_ms") - col("begin_ms")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp_col: str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_micros(timestamp_col) / to_micros(period))


def period_start(timestamp_col: str, period: timedelta) -> Column:
    """Truncate the timestamp to the start of its UTC hour, day or other fixed period."""
    return timestamp_micros(period_index(timestamp_col, period) * to_micros(period))


def utc_date(timestamp_col: str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        period_index(timestamp_col, timedelta(days=1)).cast("int")
    )
