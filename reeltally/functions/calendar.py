"""Timestamp and date expressions that are independent of the session time zone.

Source feeds contain invalid epoch values, such as milliseconds instead of seconds. Values outside
the years 1 to 9999 are converted to null to prevent overflows downstream.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds fall in the years 1 to 9999. Null input returns null."""
    return as_column(seconds).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.when(is_valid_epoch(seconds), F.timestamp_seconds(seconds))


def epoch_to_date(seconds: ColumnOrName, tz: str | None = None) -> Column:
    """Convert epoch seconds to a date in time zone `tz` (UTC by default)."""
    seconds = as_column(seconds)
    if tz is not None:
        seconds = F.when(
            seconds.between(MIN_EPOCH_SECONDS - DAY, MAX_EPOCH_SECONDS + DAY),
            F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), tz)),
        )
    return F.when(
        is_valid_epoch(seconds),
        F.date_from_unix_date(F.floor(seconds / DAY).cast("int")),
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(F.unix_seconds(timestamp))


def date_to_epoch(date_col: ColumnOrName) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(date_col).cast("long") * DAY


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_day(value: date) -> Column:
    """Create a date literal."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((aware_dt - EPOCH) // timedelta(microseconds=1)))
