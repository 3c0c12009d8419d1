"""UTC date and time arithmetic based on Unix epoch values."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> str:
    """Build a constant timestamp expression from a datetime."""
    return f"timestamp_millis({to_epoch_ms(dt)}L)"


def period_number(value: str, period_length: int) -> str:
    """Return the index of the period containing ``value``, using floor division by ``period_length``."""
    return f"((({value}) - pmod({value}, {period_length}L)) div {period_length}L)"


def epoch_day(timestamp: str) -> str:
    """Convert a timestamp to the number of UTC days since 1970-01-01."""
    return f"int({period_number(f'unix_millis({timestamp})', DAY_MS)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date({epoch_day(timestamp)})"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'MM')"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    return f"timestamp_millis({period_number(f'unix_millis({timestamp})', HOUR_MS)} * {HOUR_MS}L)"


def is_late_arrival(event_time: str, arrival_time: str) -> str:
    """Check whether a row arrived more than 24 hours after its event time."""
    return (
        f"(unix_micros({arrival_time}) - unix_micros({event_time}) > {DAY_MS * 1000}L)"
    )
