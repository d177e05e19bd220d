"""The date window that a run covers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, format_string, when

from shipstop.functions.dates import DATE_PATTERN, date_literal, day_start

# Name template for a window's published output, formatted with its start and end dates.
OUTPUT_NAME = "Open + Refunded %s - %s.csv"
OUTPUT_NAME_PATTERN = re.escape(OUTPUT_NAME).replace("%s", f"({DATE_PATTERN})")


def to_day(value: str | date) -> date:
    """Parse a date argument. Raise ``ValueError`` unless it is a valid ``yyyy-M-d`` date."""
    text = str(value)
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"{value!r} is not a date written yyyy-M-d")
    try:
        return date(*map(int, text.split("-")))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real date") from error


def format_output_name(start: Column, end: Column) -> Column:
    """Format ``OUTPUT_NAME`` from two date columns, returning null if either is null."""
    name = format_string(OUTPUT_NAME, start.cast("string"), end.cast("string"))
    return when(start.isNotNull() & end.isNotNull(), name)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``. A reversed window is valid but empty."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str | date, end: str | date) -> DateWindow:
        """Validate a pair of date arguments and build a window from them."""
        return cls(to_day(start), to_day(end))

    @property
    def csv_name(self) -> str:
        """The name of this window's published CSV output."""
        return OUTPUT_NAME % (self.start, self.end)

    @property
    def day_count(self) -> int:
        """The number of days in the window."""
        return max((self.end - self.start).days + 1, 0)

    def holds_day(self, timestamp: Column) -> Column:
        """Return the shop's window predicate, which includes the entire end date."""
        return timestamp.cast("date").between(
            date_literal(self.start), date_literal(self.end)
        )

    def holds_time(self, timestamp: Column) -> Column:
        """Return the warehouse's window predicate, up to and including 00:00 on the end date."""
        return timestamp.between(
            day_start(date_literal(self.start)), day_start(date_literal(self.end))
        )

    def dates(self) -> list[date]:
        """Return the dates in the window in ascending order."""
        return [self.start + timedelta(offset) for offset in range(self.day_count)]

    def days(self, spark: SparkSession, column_name: str) -> DataFrame:
        """Return a DataFrame with one row per date in the window, stored in ``column_name``."""
        offsets = spark.range(self.day_count, numPartitions=1)
        day = date_add(date_literal(self.start), col("id").cast("int"))
        return offsets.select(day.alias(column_name))


# Used when a job is called without an explicit window.
DEFAULT_WINDOW = DateWindow(date(2021, 2, 1), date(2021, 6, 30))
