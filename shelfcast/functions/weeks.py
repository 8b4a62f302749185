"""Date expressions for weeks starting on Monday, independent of the session time zone."""

from __future__ import annotations

from datetime import date


def week_of(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({day}, 'week')"


def add_weeks(day: str, weeks: str | int) -> str:
    return f"date_add({day}, 7 * ({weeks}))"


def weeks_between(start_date: str, end_date: str) -> str:
    """Return the number of whole weeks from ``start_date`` to ``end_date``."""
    return f"int(datediff({end_date}, {start_date}) DIV 7)"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def date_literal(day: date | None) -> str:
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)"
