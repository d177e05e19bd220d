"""Diagnostics for unmatched join keys between the shop and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.columns import or_zero
from shipstop.functions.statuses import PAID_STATUS
from shipstop.operators.joins import anti_join, flag_matches, union_with_labels
from shipstop.plans.lines import (
    JOIN_KEY,
    get_cancelled_orders,
    get_due_lines,
    line_keys,
    with_order_no,
    aggregate_product_totals,
    shop_lines,
    typed_lines,
)
from shipstop.sources.tables import Tables


def compare_key_counts(lines: DataFrame, shop_items: DataFrame) -> DataFrame:
    """Count each key's rows on both sides and derive its conflict count without running a join."""
    sources = {
        True: lines.select(JOIN_KEY),
        False: shop_items.select(*JOIN_KEY, "item_qty_refunded"),
    }
    open_rows = count_if("is_line")
    shop_rows = count_if(~col("is_line"))
    side = (
        when(shop_rows == 0, "warehouse_only")
        .when(open_rows == 0, "shop_only")
        .otherwise("both")
    )
    return (
        union_with_labels(sources, "is_line")
        .dropna(subset=JOIN_KEY)
        .groupBy(JOIN_KEY)
        .agg(
            open_rows.alias("open_rows"),
            shop_rows.alias("shop_rows"),
            (open_rows * shop_rows).alias("result_rows"),
            or_zero(F.sum("item_qty_refunded")).alias("shop_qty"),
            side.alias("side"),
        )
    )


def trace_unknown_orders(
    report: DataFrame, orders: DataFrame, order_copy: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find report order numbers missing from ``orders`` and flag which other tables have them."""
    sources = {
        "report": typed_lines(report).select("order_no", "requested_ts"),
        "shop": with_order_no(orders).select("order_no"),
        "copy": with_order_no(order_copy).select("order_no"),
        "changes": with_order_no(changes).select("order_no"),
    }
    row_counts = {name: count_if(col("origin") == name) for name in sources}
    order_summary = (
        union_with_labels(sources, "origin")
        .dropna(subset="order_no")
        .groupBy("order_no")
        .agg(
            row_counts["report"].alias("open_rows"),
            F.min("requested_ts").alias("first_due"),
            *[
                (row_counts[name] > 0).alias(f"in_{name}")
                for name in ("shop", "copy", "changes")
            ],
        )
    )
    return order_summary.where((col("open_rows") > 0) & ~col("in_shop")).drop("in_shop")


def find_unlisted_products(
    report: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return products on paid orders that have no matching report line."""
    paid_orders = with_order_no(orders).where(col("status") == PAID_STATUS)
    report_keys = line_keys(report)
    unmatched = anti_join(
        aggregate_product_totals(paid_orders, items.dropna(subset="sku")),
        report_keys,
        JOIN_KEY,
    )
    return flag_matches(unmatched, report_keys, ["order_no"], "order_listed").select(
        "entity_id", "sku", "order_no", "item_rows", "qty", "order_listed"
    )


def key_balance(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare row counts per join key to show unmatched keys and fan-out from duplicates."""
    tables = Tables(spark, data_dir)
    shop_items = shop_lines(get_cancelled_orders(tables.orders, window), tables.items)
    return compare_key_counts(get_due_lines(tables.report, window), shop_items)


def unknown_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warehouse orders missing from the shop, and the other sources that contain them."""
    tables = Tables(spark, data_dir)
    return trace_unknown_orders(
        tables.report, tables.orders, tables.order_copy, tables.changes
    )


def unsent_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products on paid shop orders that are missing from the warehouse report."""
    tables = Tables(spark, data_dir)
    return find_unlisted_products(tables.report, tables.orders, tables.items)
