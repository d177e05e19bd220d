"""Column expressions for dates and wall-clock timestamps.

Neither source system records a time zone. All timestamps stay in ``timestamp_ntz``, so results
are independent of the session time zone, even for times inside a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    hour,
    lit,
    make_dt_interval,
    octet_length,
    regexp_replace,
    trunc,
    when,
)

# Date argument format: yyyy-M-d.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# Due time format in the warehouse report: 'd/M/yyyy H:m:s', including the single quotes.
DUE_TIME_PATTERN = r"\A'(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?:\d\d?)'\z"

# The zero-padded format, and the (start, length) of day, month, year and time (with leading space).
_PADDED_DUE_TIME = "'dd/MM/yyyy HH:mm:ss'"
_PADDED_FIELD_POSITIONS = ((2, 2), (5, 2), (8, 4), (12, 9))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` date, returning null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_due_time(text: Column) -> Column:
    """Parse ``'d/M/yyyy H:m:s'``, returning null for other formats and invalid timestamps."""
    # Fast path: nearly all values are zero-padded, and slicing by position is several times faster.
    day, month, year, time_of_day = (
        text.substr(*position) for position in _PADDED_FIELD_POSITIONS
    )
    year_first = when(
        octet_length(text) == len(_PADDED_DUE_TIME),
        concat(year, lit("-"), month, lit("-"), day, time_of_day),
    ).otherwise(regexp_replace(text, DUE_TIME_PATTERN, "$3-$2-$1 $4"))
    return when(text.rlike(DUE_TIME_PATTERN), year_first.try_cast("timestamp_ntz"))


def date_literal(day: date) -> Column:
    """Build a date literal without any time zone or hybrid calendar conversion."""
    return lit(day.isoformat()).cast("date")


def day_start(day: Column) -> Column:
    """Return the timestamp at the start of ``day``."""
    return day.cast("timestamp_ntz")


def day_ceiling(timestamp: Column) -> Column:
    """Return the first date that starts at or after ``timestamp``."""
    day = timestamp.cast("date")
    return when(timestamp == day_start(day), day).otherwise(date_add(day, 1))


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts to the session time zone."""
    return day_start(timestamp.cast("date")) + make_dt_interval(hours=hour(timestamp))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the date of ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def add_days(timestamp: Column, days: int) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day."""
    return timestamp + make_dt_interval(days=lit(days))
