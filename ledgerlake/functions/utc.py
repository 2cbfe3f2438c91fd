"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PARTS = 4


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch; ``duration`` must be whole seconds."""
    return F.floor(F.unix_seconds(ts) / duration.total_seconds())


def to_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, timedelta(days=1)).cast("int"))


def day_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC day."""
    return F.timestamp_micros(
        period_index(ts, timedelta(days=1)) * to_micros(timedelta(days=1))
    )


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing ``ts``."""
    return F.trunc(to_date(ts), "month")


def day_part(ts: Column | str) -> Column:
    """Return the six-hour bucket of ``ts``: 0 (night), 1 (morning), 2 (afternoon) or 3 (evening)."""
    return F.pmod(
        period_index(ts, timedelta(days=1) / DAY_PARTS), F.lit(DAY_PARTS)
    ).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
