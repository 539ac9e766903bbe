"""Wall-clock time arithmetic, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelane.functions.rules import Expression, to_column, integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

_YEAR = r"((?!0000)\d{4})"
_TIME_OF_DAY = r"( \d\d:\d\d(?::\d\d)?)?"

# Epoch for spreadsheet serial dates, and the valid range (years 1 to 9999) in seconds from it.
_SERIAL_ORIGIN = datetime(1899, 12, 30)
_SERIAL_SECONDS = (-693_593 * 86_400, 2_958_466 * 86_400 - 1)


class TimeFormat(Enum):
    """Timestamp formats that a feed can accept, as regexes matching the whole string."""

    ISO = rf"\A{_YEAR}-\d\d-\d\d{_TIME_OF_DAY}\z"
    ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
    DAY_FIRST = rf"\A(\d\d?)/(\d\d?)/{_YEAR}{_TIME_OF_DAY}\z"


def parse_time(text: Expression, time_format: TimeFormat) -> Column:
    """Parse a timestamp, returning null if it is invalid or does not match ``time_format``."""
    raw_text = iso_text = to_column(text)
    if time_format is TimeFormat.DAY_FIRST:
        iso_text = F.regexp_replace(raw_text, time_format.value, "$3-$2-$1$4")
    return F.when(raw_text.rlike(time_format.value), iso_text.try_cast("timestamp_ntz"))


def parse_serial_time(days: Expression) -> Column:
    """Parse a spreadsheet serial date to the nearest second, returning null if out of range."""
    seconds = F.round(to_column(days) * 86_400)
    offset = F.expr("interval 1 second") * seconds.try_cast("long")
    return F.when(
        seconds.between(*_SERIAL_SECONDS),
        timestamp_ntz_literal(_SERIAL_ORIGIN) + offset,
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"timestamp_ntz '{value.isoformat(sep=' ')}'")


def add_days(timestamp: Expression, days: int) -> Column:
    """Add days to a timestamp, preserving the time of day."""
    return (
        to_column(timestamp) + F.expr(f"interval {days} days")
        if days
        else to_column(timestamp)
    )


def day_of(timestamp: Expression) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def week_start(timestamp: Expression) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Expression) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def calendar_days(start: Expression, end: Expression) -> Column:
    """Return the signed difference in calendar days, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def elapsed(unit: str, start: Expression, end: Expression) -> Column:
    """Return the signed time difference in whole units (``"hour"``, ``"microsecond"``, ...)."""
    return integer_divide(
        to_column(end) - to_column(start), F.expr(f"interval 1 {unit}")
    )


def since_epoch(unit: str, timestamp: Expression) -> Column:
    """Return whole units since the Unix epoch; monotonically non-decreasing in ``timestamp``."""
    return elapsed(unit, timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def elapsed_days(start: Expression, end: Expression) -> Column:
    """Return the signed number of whole 24-hour periods; can be one less than `calendar_days`."""
    return elapsed("day", start, end).cast("int")


def forward_days(start: Expression, end: Expression) -> Column:
    """Return `elapsed_days`, or null if ``end`` is before ``start``."""
    return F.when(to_column(start) <= to_column(end), elapsed_days(start, end))


def elapsed_minutes(start: Expression, end: Expression) -> Column:
    """Return the signed time difference in fractional minutes."""
    return elapsed("microsecond", start, end) / MICROS_PER_MINUTE
