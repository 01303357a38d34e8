"""Date and time arithmetic in UTC.

Spark's built-in date functions use the session time zone. These use epoch offsets instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
    weekday,
)

from trendweir.functions.text import first_match

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of a timestamp's fixed-size time bucket, counted from the epoch."""
    return floor(unix_seconds(time) / bucket_size.total_seconds())


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(time, HOUR), lit(24)).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return micros_between(start, end) / to_micros(HOUR)


def format_time(time: Column) -> Column:
    """Write an instant as UTC text like '2025-03-01 08:15:00', cutting off any fraction."""
    since_epoch = expr("INTERVAL 1 SECOND") * unix_seconds(time)
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def parse_time(text: Column) -> Column:
    """Read UTC text written exactly like '2025-03-01 08:15:00'. Impossible times are null."""
    return _parse_utc_timestamp(text, rf"\A({_DATE_PATTERN} {_TIME_PATTERN})\z")


def parse_iso_time(text: Column) -> Column:
    """Read text like '2025-03-01T08:15:00Z', cutting off any fraction of a second."""
    return _parse_utc_timestamp(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})(?:\.[0-9]+)?Z\z"
    )


def _parse_utc_timestamp(text: Column, pattern: str) -> Column:
    return concat(first_match(text, pattern), lit("Z")).try_cast("timestamp_ltz")
