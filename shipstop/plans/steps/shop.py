"""Reconciliation steps for shop orders and items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, dayofmonth, month, year

from shipstop.date_window import DEFAULT_WINDOW, DateWindow, format_output_name
from shipstop.functions.dates import day_start, week_start
from shipstop.functions.statuses import CANCELLED_STATUSES, has_status
from shipstop.plans.lines import (
    JOIN_KEY,
    join_items,
    with_order_no,
    shop_lines,
    cast_items,
)
from shipstop.plans.reports.shop import ORDER_COLUMNS
from shipstop.sources.tables import Tables


def orders_in_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return orders whose creation date is within the window."""
    orders = Tables(spark, data_dir).orders.select(*ORDER_COLUMNS)
    return orders.where(window.holds_day(col("created_at")))


def orders_with_status(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = CANCELLED_STATUSES
) -> DataFrame:
    """Return orders whose status exactly matches one of ``statuses``."""
    orders = Tables(spark, data_dir).orders.select(*ORDER_COLUMNS)
    return orders.where(has_status(col("status"), statuses))


def creation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's creation date, which determines the window it belongs to."""
    created_day = col("created_at").cast("date").alias("created_day")
    return Tables(spark, data_dir).orders.select("entity_id", "created_at", created_day)


def creation_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day and start-of-day timestamp from each order's creation date."""
    created_day = col("created_day")
    return creation_days(spark, data_dir).select(
        "entity_id",
        year(created_day).alias("year"),
        month(created_day).alias("month"),
        dayofmonth(created_day).alias("day"),
        day_start(created_day).alias("day_start"),
    )


def weekly_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the weekly (Monday to Sunday) output each order would be reported in."""
    monday = week_start(col("created_at"))
    csv_name = format_output_name(monday, date_add(monday, 6)).alias("csv_name")
    return Tables(spark, data_dir).orders.select("entity_id", csv_name)


def whole_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ordered quantity and its integer refund quantity."""
    return cast_items(Tables(spark, data_dir).items)


def numbered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order items with the order number used by the warehouse."""
    tables = Tables(spark, data_dir)
    return shop_lines(with_order_no(tables.orders), tables.items).select(
        *JOIN_KEY, "qty_ordered"
    )


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to items; an order without items yields one row with null item columns."""
    tables = Tables(spark, data_dir)
    order_lines = join_items(with_order_no(tables.orders), tables.items).left()
    return order_lines.select("entity_id", *JOIN_KEY, "qty_ordered")
