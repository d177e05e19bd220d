"""Detection of windows whose published results are stale because of later cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from shipstop.functions.columns import is_true, or_zero
from shipstop.functions.dates import day_ceiling
from shipstop.operators.intervals import WINDOW_COLUMNS, join_windows
from shipstop.operators.joins import union_by_name
from shipstop.plans.lines import (
    JOIN_KEY,
    get_cancelled_orders,
    get_dated_lines,
    shop_lines,
)
from shipstop.plans.reconciliation.requests import parse_requests
from shipstop.sources.tables import Tables


def check_window_staleness(
    requests: DataFrame, report: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count each window's current conflicts and flag it if their orders changed since its last run.

    Lines and items are counted per join key and day. The counts are multiplied, then summed by the
    date range a window must cover. Only these totals are joined to windows, so the join input is
    bounded by the number of distinct date ranges.
    """
    requests_by_window = (
        parse_requests(requests).dropna(subset=WINDOW_COLUMNS).groupBy(WINDOW_COLUMNS)
    )
    latest_runs = requests_by_window.agg(F.max("submitted_at").alias("last_run_at"))
    due_by = day_ceiling(col("requested_ts")).alias("due_by")
    line_counts = (
        get_dated_lines(report).groupBy(*JOIN_KEY, "requested_date", due_by).count()
    )
    item_counts = (
        shop_lines(get_cancelled_orders(orders).dropna(subset="created_at"), items)
        .groupBy(*JOIN_KEY, col("created_at").cast("date").alias("created_day"))
        .agg(count("*").alias("items"), F.max("updated_at").alias("changed_at"))
    )
    range_totals = (
        line_counts.join(item_counts, JOIN_KEY)
        .groupBy(
            least("requested_date", "created_day").alias("first_day"),
            greatest("due_by", "created_day").alias("last_day"),
        )
        .agg(
            expr("sum(count * items) AS pairs"), F.max("changed_at").alias("changed_at")
        )
    )
    covered_ranges = join_windows(
        range_totals, col("first_day"), col("last_day"), latest_runs
    )
    last_run = F.max("last_run_at")
    last_change = F.max("changed_at")
    return (
        union_by_name([latest_runs, covered_ranges])
        .groupBy(WINDOW_COLUMNS)
        .agg(
            or_zero(F.sum("pairs")).alias("conflicts"),
            last_run.alias("last_run_at"),
            last_change.alias("last_change_at"),
            is_true(last_change > last_run).alias("stale"),
        )
    )


def stale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows that need a rerun because orders were cancelled after their last run."""
    tables = Tables(spark, data_dir)
    return check_window_staleness(
        tables.requests, tables.report, tables.orders, tables.items
    )
