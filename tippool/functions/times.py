"""Arithmetic on wall-clock timestamps.

These timestamps have no time zone. ``timestampdiff`` and ``date_trunc`` would apply the session
time zone and shift values in a daylight-saving gap, so these functions use intervals instead.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, trunc, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Precedes every input timestamp, so tick counts are never negative.
_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def day_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports any calendar year."""
    return expr(f"DATE '{day.isoformat()}'")


def is_in_dates(dates: Iterable[date], column: str = "shift_date") -> Column:
    """Check whether the date in ``column`` is one of ``dates``."""
    return col(column).isin([*map(day_literal, dates)])


def interval(count: int, unit: str) -> Column:
    """Build an interval literal, such as ``interval(16, "HOUR")``."""
    return expr(f"INTERVAL {count} {unit}")


def timestamp_diff(start: Column, end: Column, unit: str) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", end - start, interval(1, unit))


def to_ticks(moment: Column, unit: str) -> Column:
    """Return the index of the hour, minute or other time bucket containing a timestamp."""
    return timestamp_diff(timestamp(_ORIGIN), moment, unit)


def from_ticks(ticks: Column, unit: str) -> Column:
    """Return the start timestamp of the time bucket with index ``ticks``."""
    return timestamp(_ORIGIN) + ticks * interval(1, unit)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return micros / float(MICROS_PER_SECOND)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def to_utc(instant: Column) -> Column:
    """Convert an instant to UTC wall-clock time, regardless of the session time zone."""
    return timestamp(_UNIX_EPOCH) + unix_micros(instant) * interval(1, "MICROSECOND")
