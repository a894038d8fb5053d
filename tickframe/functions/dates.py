"""Helpers for UTC timestamps, durations and weekday counts."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.conventions import PERIOD_DAYS


def as_utc(dt: date | datetime) -> datetime:
    """Convert to UTC, treating dates as midnight and naive datetimes as UTC regardless of the system time zone."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time.min)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def epoch_micros(dt: date | datetime) -> int:
    return (as_utc(dt) - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        microseconds=1
    )


def timestamp_literal(dt: date | datetime) -> Column:
    return F.lit(as_utc(dt).isoformat()).cast("timestamp")


def load_time() -> Column:
    """Return the current time as a literal, so that all writes in a job share the same timestamp."""
    return timestamp_literal(datetime.now(timezone.utc))


def period_start(run_date: date, period: str) -> date:
    """Return the start date of a lookback period such as `1M`. Unknown periods default to five years."""
    return run_date - timedelta(days=PERIOD_DAYS.get(period, PERIOD_DAYS["5Y"]))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return _weekdays_before(end) - _weekdays_before(F.date_add(start, 1))


def _weekdays_before(day: Column) -> Column:
    # Weeks are counted from Monday 1969-12-29, three days before the epoch.
    return 5 * F.floor((F.unix_date(day) + 3) / 7) + F.least(F.weekday(day), F.lit(5))
