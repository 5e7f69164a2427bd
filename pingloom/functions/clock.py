"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    date_from_unix_date,
    extract,
    floor,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_seconds,
    unix_date,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Inclusive epoch-second bounds of the supported date range (years 1 to 9999).
_VALID_EPOCH_RANGE = (-62135596800, 253402300799)


def floor_to(seconds: Column, interval: int) -> Column:
    """Round down to a multiple of ``interval``."""
    return seconds - pmod(seconds, lit(interval))


def day_number(seconds: Column) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return floor(seconds / DAY)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null if outside the supported date range."""
    return date_from_unix_date(
        when(seconds.between(*_VALID_EPOCH_RANGE), day_number(seconds)).cast("int")
    )


def beyond_calendar(*timestamps: Column) -> Column:
    """Check whether any epoch timestamp is outside the years 1 to 9999, e.g. because it is in milliseconds."""
    return array_contains(
        array(*(~ts.between(*_VALID_EPOCH_RANGE) for ts in timestamps)), True
    ).eqNullSafe(True)


def partition_day(seconds: Column) -> Column:
    """Return the UTC partition date. Null or out-of-range times map to 1970-01-01, as other clock errors do."""
    return coalesce(utc_day(seconds), lit("1970-01-01").cast("date"))


def first_second(day: Column) -> Column:
    """Return the epoch second at 00:00:00 on the given date."""
    return unix_date(day).cast("bigint") * DAY


def last_second(day: Column) -> Column:
    """Return the epoch second at 23:59:59 on the given date."""
    return first_second(day) + (DAY - 1)


def epoch_hour(timestamp_ntz: Column) -> Column:
    """Convert a timezone-naive timestamp, interpreted as UTC, to epoch seconds truncated to the hour."""
    return first_second(timestamp_ntz.cast("date")) + F.hour(timestamp_ntz) * HOUR


def epoch_minute(timestamp_ntz: Column) -> Column:
    """Convert a timezone-naive timestamp, interpreted as UTC, to epoch seconds truncated to the minute."""
    return epoch_hour(timestamp_ntz) + F.minute(timestamp_ntz) * MINUTE


def as_utc(timestamp_ntz: Column) -> Column:
    """Convert a timezone-naive timestamp, interpreted as UTC, to a timezone-aware timestamp."""
    return timestamp_seconds(
        epoch_minute(timestamp_ntz) + extract(lit("SECOND"), timestamp_ntz)
    )


def utc_date_range(start: Column, stop: Column) -> Column:
    """Return the UTC dates from ``start`` to ``stop`` inclusive; null if the start date is after the end date."""
    start_date = utc_day(start)
    end_date = utc_day(stop)
    return when(start_date <= end_date, sequence(start_date, end_date))


def minute_stamp(seconds: Column) -> Column:
    """Format epoch seconds as ``YYYY-MM-DD-HH-MM``."""
    hour, minute = (
        lpad(floor(pmod(seconds, lit(period)) / unit).cast("string"), 2, "0")
        for period, unit in ((DAY, HOUR), (HOUR, MINUTE))
    )
    return concat(utc_day(seconds).cast("string"), lit("-"), hour, lit("-"), minute)
