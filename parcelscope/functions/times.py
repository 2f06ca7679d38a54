"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Spark's `timestampdiff` and `date_format` first convert a timestamp to the session time zone, which
shifts times that fall in a daylight-saving gap. This module never calls them on a timestamp.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName, as_column

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# The marts store durations in days to four decimal places; one tick is 0.0001 days.
TICKS_PER_DAY = 10_000


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a TIMESTAMP_NTZ."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole elapsed seconds, negative if `end` is before `start`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch."""
    return seconds_between(start_of_day(date(1970, 1, 1)), timestamp)


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed hours, truncated toward zero."""
    return (seconds_between(start, end) / SECONDS_PER_HOUR).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed time in fractional days, unrounded."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def rounded_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed days to four decimal places, rounding ties away from zero.

    Adding a signed 0.5 and truncating avoids the per-row BigDecimal that Spark's `round` allocates.
    """
    ticks = seconds_between(start, end) * TICKS_PER_DAY / SECONDS_PER_DAY
    return (ticks + F.signum(ticks) / 2).cast("bigint") / TICKS_PER_DAY


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return F.datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def add_days(timestamp: ColumnOrName, days: Column) -> Column:
    """Add a fractional number of days, rounded to the nearest second, to a timestamp."""
    seconds = F.rint(days * SECONDS_PER_DAY).cast("bigint")
    return as_column(timestamp) + seconds.cast("interval second")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the month as 'yyyy-MM'."""
    return F.substring(as_column(timestamp).cast("date").cast("string"), 1, 7)


def mean_days(days: ColumnOrName) -> Column:
    """Aggregate function: return the mean of unrounded durations, in days.

    Summing whole seconds is exact regardless of row order, so groups with equal means tie exactly
    and rankings are deterministic across runs.
    """
    return F.avg(F.rint(as_column(days) * SECONDS_PER_DAY)) / SECONDS_PER_DAY
