"""Date and time expressions."""

import datetime as dt


def utc_wall_time(timestamp: dt.datetime) -> dt.datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(dt.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def date_literal(date: dt.date) -> str:
    return f"DATE '{date.isoformat()}'"


def wall_time_literal(timestamp: dt.datetime) -> str:
    """Build a TIMESTAMP_NTZ literal holding the UTC wall-clock time."""
    return f"TIMESTAMP_NTZ '{utc_wall_time(timestamp).isoformat()}'"


def instant_literal(timestamp: dt.datetime) -> str:
    """Build a TIMESTAMP_LTZ literal that represents the same instant in every session time zone."""
    return f"TIMESTAMP_LTZ '{utc_wall_time(timestamp).isoformat()}Z'"


def month_of(date: str) -> str:
    """Truncate a date to the start of its month, the storage granularity of dated tables."""
    return f"trunc({date}, 'month')"


def days_between(start: str, end: str) -> str:
    """Return the calendar dates from `start` to `end` inclusive, or null if the range is empty."""
    return f"CASE WHEN {start} <= {end} THEN sequence({start}, {end}) END"


def month_ends(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return the last day of each month from the month of `start` to the month of `end` inclusive."""
    next_months = range(start.year * 12 + start.month, end.year * 12 + end.month + 1)
    return [
        dt.date(month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
        for month in next_months
    ]
