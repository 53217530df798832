"""Instant parsing and fixed-offset calendar bins as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, 'Z' or +hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Local time of the metric bins: UTC minus four hours, no daylight saving.
LOCAL_OFFSET_HOURS = -4


def parse_instant(col: Column) -> Column:
    """Timestamp of an ISO-8601 instant string; null for any other text."""
    return F.when(col.rlike(ISO_INSTANT), F.try_to_timestamp(col))


def parse_zoneless_utc(col: Column) -> Column:
    """Timestamp of an ISO-8601 time; a time without zone is read as UTC."""
    has_zone = col.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.when(has_zone, F.try_to_timestamp(col)).otherwise(
        F.try_to_timestamp(F.concat(col, F.lit("Z"))))


def local_date(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date at a fixed UTC offset, independent of the session zone."""
    secs = F.unix_seconds(ts) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def utc_date(ts: Column) -> Column:
    return local_date(ts, 0)


def week_start(day: Column) -> Column:
    """The Sunday that starts the week of a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def local_day_of(now: dt.datetime, offset_hours: int = LOCAL_OFFSET_HOURS) -> dt.date:
    """Local calendar date of a UTC instant, computed on the driver for literals."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return (now.astimezone(dt.timezone.utc) + dt.timedelta(hours=offset_hours)).date()


def local_midnight_utc(day: dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> dt.datetime:
    """UTC instant of local midnight of a date."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) - dt.timedelta(hours=offset_hours)
