"""UTC dates, hours and time buckets, computed arithmetically to ignore the session time zone."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_millis,
    unix_millis,
)

SECOND_MICROS = 1_000_000
SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

HOURS = [f"{hour:02d}" for hour in range(24)]

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_to(value: Column | str, width: int) -> Column:
    """Round an integer down to a multiple of `width`, towards negative infinity."""
    column = col(value) if isinstance(value, str) else value
    return column - pmod(column, lit(width))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def date_of_ms(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def hour_of_ms(ms: Column | str) -> Column:
    """Extract the UTC hour ('00' to '23') from epoch milliseconds."""
    return lpad(pmod(floor_div(ms, HOUR_MS), lit(24)).cast("string"), 2, "0")


def to_local_ms(ms: Column | str, time_zone: str) -> Column:
    """Shift epoch milliseconds so their UTC date and hour match local time in `time_zone`."""
    return unix_millis(from_utc_timestamp(timestamp_millis(ms), time_zone))


def validate_time_zone(spark: SparkSession, time_zone: str) -> None:
    """Raise `ValueError` if `time_zone` is not in Spark's time zone database."""
    if time_zone not in spark._jvm.java.time.ZoneId.getAvailableZoneIds():
        raise ValueError(
            f"unknown time zone {time_zone!r}; use a name such as Asia/Shanghai"
        )


def date_of(instant: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return date_of_ms(unix_millis(instant))


def hour_of(instant: Column | str) -> Column:
    """Extract the UTC hour ('00' to '23') from a timestamp."""
    return hour_of_ms(unix_millis(instant))


def window_starts(ms: Column, window_ms: int, slide_ms: int) -> Column:
    """Return the start of each sliding window containing `ms`; requires `window_ms >= slide_ms`."""
    first_start = floor_to(ms - window_ms, slide_ms) + slide_ms
    return sequence(first_start, floor_to(ms, slide_ms), lit(slide_ms))


def parse_day(day: date | str) -> date:
    """Parse a date argument, raising `ValueError` unless it is a valid `yyyy-MM-dd` date."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(str(day))


def start_of_day(day: date | str) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(parse_day(day), time(), UTC)


def parse_instant(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no time zone."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def epoch_ms(instant: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (instant - _EPOCH) // timedelta(milliseconds=1)
