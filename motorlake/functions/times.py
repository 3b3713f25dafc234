"""Epoch millisecond and UTC date helpers, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorlake.functions.numbers import floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_ms(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return (as_utc(moment) - EPOCH) // timedelta(milliseconds=1)


def floor_ms(ms: Column, interval_ms: int) -> Column:
    """Round epoch milliseconds down to the start of an interval, such as a minute or an hour."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(interval_ms)))


def epoch_day(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC epoch day, where 1970-01-01 is day 0."""
    return floor_div(ms, DAY_MS)


def utc_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(ms).try_cast("int"))


def first_midnight(moment: Column) -> Column:
    """Return the epoch day of the first UTC midnight at or after a timestamp."""
    return -floor_div(-F.unix_micros(moment), DAY_MS * 1000)
