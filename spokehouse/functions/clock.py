"""UTC date and time helpers. They use epoch arithmetic because Spark's truncation uses the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.lit(as_utc(dt))


def date_literal(dt: datetime) -> Column:
    """Return the UTC date of `dt` as a date literal."""
    return F.lit(as_utc(dt).date())


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, HOUR) * int(HOUR.total_seconds())
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Interval arithmetic would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)
