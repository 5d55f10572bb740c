"""Expressions on ``timestamp_ntz`` columns that hold UTC times. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index, trunc

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_local_time(column: str, utc_offset_hours: int) -> Column:
    return expr(f"{column} + INTERVAL {utc_offset_hours} HOURS")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return expr(f"CAST({end} - {start} AS DECIMAL(20, 6))")


def to_epoch_seconds(column: str) -> Column:
    return seconds_between(EPOCH, column)


def format_to_minute(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm``. Avoids ``date_format``, which is subject to the session time zone's DST gaps."""
    return substring_index(timestamp.cast("string"), ":", 2)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given day."""
    return trunc(day, "week")
