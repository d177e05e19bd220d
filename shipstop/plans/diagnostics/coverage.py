"""Lines excluded from the reconciliation, with the reason for each exclusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, when

from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.columns import is_true
from shipstop.functions.dates import day_ceiling
from shipstop.functions.statuses import is_cancelled
from shipstop.operators.intervals import max_window_end_by_day
from shipstop.operators.joins import flag_matches, lookup
from shipstop.operators.salting import find_hot_keys
from shipstop.plans.lines import (
    DEFAULT_RULES,
    JOIN_KEY,
    get_cancelled_orders,
    get_dated_lines,
    line_keys,
    match_lines,
    with_order_no,
    shop_lines,
    typed_lines,
)
from shipstop.plans.reconciliation.requests import get_requested_windows
from shipstop.sources.tables import Tables


def classify_line_outcomes(
    report: DataFrame, orders: DataFrame, items: DataFrame, window: DateWindow
) -> DataFrame:
    """Label each report row with its first failed reconciliation check, or ``conflict`` if none.

    Shop data is reduced to one row per order number and one per join key to avoid join fan-out.
    """
    order_flags = (
        with_order_no(orders)
        .groupBy("order_no")
        .agg(
            F.max(is_true(is_cancelled())).alias("cancelled"),
            F.max(is_true(DEFAULT_RULES.selects_order(window))).alias("selected"),
        )
    )
    shop_items = shop_lines(get_cancelled_orders(orders, window), items)
    hot_order_nos, hot_keys = (
        find_hot_keys(report, keys, line_keys) for keys in (["order_no"], JOIN_KEY)
    )
    lines = typed_lines(report).select(*JOIN_KEY, "requested_ts")
    lines = lookup(lines, order_flags, ["order_no"], hot=hot_order_nos)
    lines = flag_matches(lines, shop_items, JOIN_KEY, "ordered", hot_keys)
    outcome = (
        when(col("requested_ts").isNull(), "unreadable_time")
        .when(~window.holds_time(col("requested_ts")), "due_outside")
        .when(col("order_no").isNull() | col("sku").isNull(), "null_key")
        .when(col("cancelled").isNull(), "unknown_order")
        .when(~col("cancelled"), "not_cancelled")
        .when(~col("selected"), "created_outside")
        .when(~col("ordered"), "unknown_sku")
        .otherwise("conflict")
    )
    return lines.select(*JOIN_KEY, "requested_ts", outcome.alias("outcome"))


def find_uncovered_conflicts(
    windows: DataFrame, report: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return all conflicts for which no single window covers both due time and creation date."""
    dated_orders = get_cancelled_orders(orders).dropna(subset="created_at")
    conflicts = match_lines(get_dated_lines(report), dated_orders, items, "created_at")
    due_from = col("requested_date")
    due_to = day_ceiling(col("requested_ts"))
    created_day = col("created_at").cast("date")
    max_window_ends = max_window_end_by_day(windows)

    first_day = least(due_from, created_day)
    last_day = greatest(due_to, created_day)
    conflicts = _flag_window_coverage(
        conflicts, first_day, last_day, max_window_ends, "both"
    )
    conflicts = _flag_window_coverage(
        conflicts.where(~col("both")), due_from, due_to, max_window_ends, "due_held"
    )
    conflicts = _flag_window_coverage(
        conflicts, created_day, created_day, max_window_ends, "created_held"
    )
    reason = (
        when(~col("due_held"), "due_uncovered")
        .when(~col("created_held"), "created_uncovered")
        .otherwise("split")
    )
    return conflicts.select(
        *JOIN_KEY, "requested_ts", "created_at", reason.alias("reason")
    )


def open_line_outcomes(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Explain why the reconciliation does or does not report each warehouse line."""
    tables = Tables(spark, data_dir)
    return classify_line_outcomes(tables.report, tables.orders, tables.items, window)


def schedule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled but open lines that no requested window reports, with the reason for each."""
    tables = Tables(spark, data_dir)
    windows = get_requested_windows(tables.requests)
    return find_uncovered_conflicts(windows, tables.report, tables.orders, tables.items)


def _flag_window_coverage(
    df: DataFrame,
    first_day: Column,
    last_day: Column,
    max_window_ends: DataFrame,
    flag_name: str,
) -> DataFrame:
    """Add a flag for whether a single window covers ``first_day`` through ``last_day``."""
    # Safe to broadcast: two dates per calendar day, and four-digit years span under 3.7M days.
    joined = df.join(broadcast(max_window_ends), first_day == col("day"), "left")
    return joined.withColumn(flag_name, is_true(last_day <= col("reach"))).drop(
        "day", "reach"
    )
