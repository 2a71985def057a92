"""Date and time arithmetic in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at which ``day`` starts in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY_SECONDS)


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR_SECONDS), 24)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
