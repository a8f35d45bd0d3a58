"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tallyline.functions.numbers import floor_div

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are interpreted as UTC."""
    since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH
    return timestamp_micros(lit(since_epoch // timedelta(microseconds=1)))


def period_index(ts: Column | str, period_s: int) -> Column:
    """Return the number of whole periods of ``period_s`` seconds between the epoch and the timestamp."""
    return floor_div(unix_seconds(ts), period_s)


def floor_time(ts: Column | str, period_s: int) -> Column:
    """Round the timestamp down to a multiple of ``period_s`` seconds since the epoch."""
    seconds = unix_seconds(ts)
    return timestamp_seconds(seconds - pmod(seconds, lit(period_s)))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(ts) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(ts, HOUR_S), lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY_S).cast("int"))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return timestamp_add("SECOND", unix_seconds(ts), expr(_EPOCH_NTZ)).cast("string")


def has_four_digit_year(ts: Column | str) -> Column:
    """Check whether the timestamp is in the range supported by ``format_utc_timestamp``."""
    return unix_seconds(ts).between(
        unix_seconds(timestamp_literal(datetime.min)),
        unix_seconds(timestamp_literal(datetime.max)),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a string as a UTC timestamp with second precision, returning null if it is invalid."""
    since_epoch = text.try_cast("timestamp_ntz") - expr(_EPOCH_NTZ)
    return timestamp_seconds(since_epoch.cast("bigint"))
