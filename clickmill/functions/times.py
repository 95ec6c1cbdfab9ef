"""Event timestamp parsing and UTC date/time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000
# Seconds from the Unix epoch to the first Sunday (1970-01-04).
FIRST_SUNDAY_OFFSET = 3 * DAY

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTIONAL_TIME_PATTERN = _TIME_PATTERN + r"(?:\.\d{1,6})?"
_ZONED_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:T{_FRACTIONAL_TIME_PATTERN}Z| {_FRACTIONAL_TIME_PATTERN}(?:Z|[+-]\d\d:?\d\d))\z"
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(?: UTC)?\z"
_MICROS_BEFORE_YEAR_10000 = 253_402_300_800 * MICROS_PER_SECOND


def parse_zoned_timestamp(text: Column) -> Column:
    """The instant of ``2025-01-20T09:30:00Z`` or ``2025-01-20 10:30:00+01:00``, else null.

    The seconds may have a fraction. The pattern checks the form, and the cast the calendar.
    """
    return when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_timestamp(text: Column) -> Column:
    """The instant of a zoned time, or of ``2025-01-20 09:30:00`` with or without `` UTC``."""
    as_utc = concat(substring_index(text, " ", 2), lit("Z")).try_cast("timestamp")
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), as_utc).otherwise(
        parse_zoned_timestamp(text)
    )


def parse_micros_or_timestamp(text: Column) -> Column:
    """Parse all-digit strings as epoch microseconds (through year 9999), falling back to ``parse_timestamp``."""
    micros = when(text.rlike(r"\A\d+\z"), text.try_cast("long"))
    return coalesce(
        when(micros < _MICROS_BEFORE_YEAR_10000, timestamp_micros(micros)),
        parse_timestamp(text),
    )


def event_timestamp() -> Column:
    """Parse the ``event_time`` column and truncate it to seconds, returning null if invalid."""
    return timestamp_seconds(unix_seconds(parse_timestamp(col("event_time"))))


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Sunday 00:00 UTC)."""
    return add_seconds(
        floor_timestamp(add_seconds(timestamp, -FIRST_SUNDAY_OFFSET), WEEK),
        FIRST_SUNDAY_OFFSET,
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def days_since_epoch(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days from the Unix epoch to a timestamp."""
    return floor(unix_seconds(timestamp) / DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(days_since_epoch(timestamp).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(DAY)) / HOUR).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(utc_date(timestamp)) - 1


def format_utc_timestamp(timestamp: Column | str, separator: str = "T") -> Column:
    """The instant in the form ``2025-01-20T09:30:00.25``."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return replace(utc_ntz.cast("string"), lit(" "), lit(separator))


def day_name(date: Column | str) -> Column:
    """Return the full English weekday name of a date."""
    return date_format(date, "EEEE")
