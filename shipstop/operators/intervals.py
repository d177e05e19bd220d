"""Range joins between rows and date windows that avoid a nested-loop join.

Window tables have the inclusive date bounds ``window_start`` and ``window_end``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from shipstop.functions.dates import month_start

WINDOW_COLUMNS = ["window_start", "window_end"]


def join_windows(
    df: DataFrame, first_day: Column, last_day: Column, windows: DataFrame
) -> DataFrame:
    """Join each row to every window that contains ``first_day`` through ``last_day``.

    Each window is exploded into one row per month it overlaps, which turns the range join into an
    equi-join on the month.
    """
    start, end = map(col, WINDOW_COLUMNS)
    months = sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
    by_month = windows.where(start <= end).withColumn("_month", explode(months))
    in_window = (
        (col("_month") == month_start(first_day))
        & (start <= first_day)
        & (last_day <= end)
    )
    return df.join(by_month, in_window).drop("_month")


def max_window_end_by_day(windows: DataFrame) -> DataFrame:
    """Return each covered ``day`` and the latest end of the windows containing it, as ``reach``.

    A window contains the range [a, b] if and only if ``reach`` for day a is at least b. The result
    has at most one row per calendar day, regardless of the number of windows.
    """
    start, end = map(col, WINDOW_COLUMNS)
    days = windows.where(start <= end).withColumn("day", explode(sequence(start, end)))
    return days.groupBy("day").agg(F.max(end).alias("reach"))
