"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    make_date,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MONTHLY_RUN_HOUR = 6


def utc_date_sql(instant: str) -> str:
    """Build SQL for the UTC date of a timestamp expression, for use in views."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({instant}) / {SECONDS_PER_DAY}) AS INT))"


def utc_midnight_sql(day: str) -> str:
    """Build SQL that converts a date expression to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def next_run_sql(now: str) -> str:
    """Build SQL for the next monthly run (06:00 UTC on the first of the month) after a timestamp expression."""
    run_hour = f"INTERVAL {MONTHLY_RUN_HOUR} HOURS"
    last_run_month = f"trunc({utc_date_sql(f'{now} - {run_hour}')}, 'month')"
    return f"({utc_midnight_sql(f'add_months({last_run_month}, 1)')} + {run_hour})"


def timestamp_literal_sql(instant: datetime) -> str:
    """Build a SQL timestamp literal with an explicit UTC offset."""
    return f"TIMESTAMP '{as_utc(instant).isoformat()}'"


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be in UTC."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def or_now(instant: datetime | None) -> datetime:
    """Return ``instant`` in UTC, or the current time if it is None."""
    return as_utc(instant) if instant else datetime.now(UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, UTC)


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(utc_date_sql(column))


def utc_midnight(day: Column) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format (year 1 or later); return null otherwise."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def within(column: Column | str, start: date | None, end: date | None) -> Column:
    """Build an inclusive range predicate. A bound of None adds no filter to the query plan."""
    value = col(column) if isinstance(column, str) else column
    condition = lit(True)
    if start is not None:
        condition &= value >= lit(start)
    if end is not None:
        condition &= value <= lit(end)
    return condition


def time_in_range(start: date | None, end: date | None) -> Column:
    """Apply :func:`within` to the raw tables' ``time`` column, in a form that allows Parquet predicate pushdown."""
    return within("time", start and start_of_day(start), end and start_of_day(end))


def shift_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def rolling_window(logical_date: date) -> tuple[date, date]:
    """Return a monthly run's extraction window: 1 January of the previous year through the run's month."""
    return date(logical_date.year - 1, 1, 1), logical_date.replace(day=1)
