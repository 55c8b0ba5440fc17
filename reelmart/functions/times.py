"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    expr,
    lit,
    month,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(instant).cast("date")


def truncate_to_second(instant: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(instant))


def request_time(instant: Column | str) -> Column:
    """Format a timestamp for video API requests: ``YYYY-MM-DDThh:mm:ssZ``."""
    utc_string = to_utc_ntz(truncate_to_second(instant)).cast("string")
    return concat(translate(utc_string, " ", "T"), lit("Z"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional days of 86,400 seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_DAY


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, month and day attributes of the date dimension."""
    return {
        "year_num": year(date_col),
        "month_num": month(date_col),
        "day_num": dayofmonth(date_col),
    }
