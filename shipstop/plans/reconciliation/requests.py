"""Parse and validate the date arguments of run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from shipstop.date_window import format_output_name
from shipstop.functions.dates import day_ceiling, day_start, parse_date
from shipstop.operators.intervals import WINDOW_COLUMNS, join_windows
from shipstop.operators.joins import lookup, union_by_name
from shipstop.plans.lines import get_cancelled_orders, get_dated_lines
from shipstop.sources.tables import Tables


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the start and end date strings into ``WINDOW_COLUMNS``; invalid dates become null."""
    return requests.withColumns(
        {
            "window_start": parse_date(col("start_date")),
            "window_end": parse_date(col("end_date")),
        }
    )


def get_requested_windows(requests: DataFrame) -> DataFrame:
    """Return the distinct requested windows with two valid dates, including reversed windows."""
    return parse_requests(requests).select(WINDOW_COLUMNS).dropna().distinct()


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the raw requests whose start or end date is missing or unparseable."""
    is_invalid = col("window_start").isNull() | col("window_end").isNull()
    return parse_requests(requests).where(is_invalid).select(requests.columns)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request and derive its bounds, output name and its window's first run ID."""
    start, end = map(col, WINDOW_COLUMNS)
    has_valid_dates = start.isNotNull() & end.isNotNull()
    verdict = (
        when(~has_valid_dates, "invalid")
        .when(start > end, "reversed")
        .otherwise("valid")
    )
    parsed = parse_requests(requests)
    first_runs = parsed.groupBy(WINDOW_COLUMNS).agg(
        F.min(struct("submitted_at", "run_id"))["run_id"].alias("first_run_id")
    )
    return lookup(parsed, first_runs, WINDOW_COLUMNS).select(
        "run_id",
        *WINDOW_COLUMNS,
        verdict.alias("verdict"),
        when(has_valid_dates, day_start(start)).alias("from_ts"),
        when(has_valid_dates, day_start(end)).alias("to_ts"),
        format_output_name(start, end).alias("csv_name"),
        "first_run_id",
    )


def flag_empty_sides(
    windows: DataFrame, report: DataFrame, orders: DataFrame
) -> DataFrame:
    """Flag whether each window has no cancelled shop orders and whether it has no warehouse lines.

    Both inputs are reduced to distinct dates before being joined to the windows.
    """
    created_date = col("created_at").cast("date")
    shop_days = get_cancelled_orders(orders).select(
        created_date.alias("first"),
        created_date.alias("last"),
        lit("shop").alias("side"),
    )
    warehouse_days = get_dated_lines(report).select(
        col("requested_date").alias("first"),
        day_ceiling(col("requested_ts")).alias("last"),
        lit("warehouse").alias("side"),
    )
    days = union_by_name([shop_days, warehouse_days]).distinct()
    matched_days = join_windows(days, col("first"), col("last"), windows)
    flags = [
        (count_if(col("side") == side) == 0).alias(f"{side}_empty")
        for side in ("shop", "warehouse")
    ]
    return union_by_name([windows, matched_days]).groupBy(WINDOW_COLUMNS).agg(*flags)


def window_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the date arguments of every requested run and derive its bounds and output name."""
    return validate_requests(Tables(spark, data_dir).requests)


def is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the shop or warehouse input is empty for each requested window."""
    tables = Tables(spark, data_dir)
    return flag_empty_sides(
        get_requested_windows(tables.requests), tables.report, tables.orders
    )
