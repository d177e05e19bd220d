"""Reconciliation steps for the warehouse report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.dates import parse_date, parse_due_time
from shipstop.plans.lines import JOIN_KEY, get_due_lines, typed_lines
from shipstop.plans.reports.warehouse import KEY_AND_DUE_COLUMNS, report_filter
from shipstop.sources.tables import Tables

KEY_RENAMES = {"sales_order_no": "order_no", "item_code": "sku"}


def chosen_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEY_AND_DUE_COLUMNS
) -> DataFrame:
    """Select columns from the unfiltered report by header name."""
    return report_filter(spark, data_dir, columns, predicate=None)


def renamed_report(
    spark: SparkSession, data_dir: str, renames: Mapping[str, str] = KEY_RENAMES
) -> DataFrame:
    """Rename report columns to match the shop, keeping other columns and ignoring unknown names."""
    return Tables(spark, data_dir).report.withColumnsRenamed(dict(renames))


def typed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the report's due date string with a parsed timestamp and add a date column."""
    return typed_lines(Tables(spark, data_dir).report)


def due_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw due date string with its parsed timestamp, which is null if parsing fails."""
    raw = col("requested_delivery_date")
    return Tables(spark, data_dir).report.select(
        raw, parse_due_time(raw).alias("requested_ts")
    )


def plain_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with a date-only ``yyyy-M-d`` due string, which a run treats as unparseable."""
    report = renamed_report(spark, data_dir)
    day = parse_date(col("requested_delivery_date")).alias("requested_date")
    return report.select(*JOIN_KEY, "requested_delivery_date", day).dropna(
        subset="requested_date"
    )


def keys_due_in_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return lines due from 00:00 on the start date through 00:00 on the end date, inclusive."""
    return get_due_lines(Tables(spark, data_dir).report, window).select(
        *JOIN_KEY, "requested_ts"
    )
