"""Helpers for load dates and run dates.

A *load* is a full export of the shop as of the end of one day, its *load date*. A *run* executes on
a *run date* and usually processes the previous day's load.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

DateLike = date | str

# Used when the caller does not specify a load date. Scheduled runs always pass one.
DEFAULT_LOAD_DATE = date(2025, 5, 22)


def as_date(value: DateLike) -> date:
    """Convert ``value`` to a date; strings must be valid dates in ``YYYY-MM-DD`` format."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"invalid date {value!r}: expected YYYY-MM-DD")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"invalid date {value!r}: {error}") from error


def days_before(day: DateLike, days: int = 1) -> date:
    """Return the date ``days`` before ``day``, e.g. to derive a load date from a run date."""
    return as_date(day) - timedelta(days=days)


def month_start(day: DateLike, months_before: int = 0) -> date:
    """Return the first day of the month containing ``day``, or of an earlier month."""
    day = as_date(day)
    year, month = divmod(day.year * 12 + day.month - 1 - months_before, 12)
    return date(year, month + 1, 1)


def week_start(day: DateLike, weeks_before: int = 0) -> date:
    """Return the Monday of the week containing ``day``, or of an earlier week."""
    return days_before(day, as_date(day).weekday() + 7 * weeks_before)


def date_range(start: DateLike, end: DateLike) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"the first date {start} is after the last date {end}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
