"""UTC date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Morning and evening rush hours, in UTC.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def slot_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the epoch-based index of the tumbling window of ``width`` that contains ``timestamp``."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, to_micros(width)), lit(to_micros(width))
    )


def slot_start(index: Column, width: timedelta) -> Column:
    """Return the start of the tumbling window at ``index``; the inverse of :func:`slot_number`."""
    return timestamp_micros(index * to_micros(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its tumbling window."""
    return slot_start(slot_number(timestamp, width), width)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(slot_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(slot_number(timestamp, HOUR), 24).cast("int")


def is_rush_hour(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` is within 07:00-09:59 or 17:00-19:59, on any day of the week."""
    return utc_hour(timestamp).isin(*RUSH_HOURS)


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls on a Saturday or Sunday."""
    return weekday(utc_date(timestamp)) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def duration_exceeds(
    start: Column | str, end: Column | str, threshold: timedelta
) -> Column:
    """Check whether ``end`` is more than ``threshold`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > to_micros(threshold)
