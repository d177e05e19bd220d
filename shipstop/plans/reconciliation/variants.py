"""Reconciliation variants that relax the selection rules or avoid double counting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    every,
    least,
    lit,
    sort_array,
    when,
)

from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.keys import whole_quantity
from shipstop.functions.statuses import is_cancelled
from shipstop.operators.joins import lookup, union_with_labels
from shipstop.operators.ordering import (
    desc,
    build_ordered_groups,
    sum_preceding,
    sum_over_group,
)
from shipstop.plans.lines import (
    CONFLICT_COLUMNS,
    JOIN_KEY,
    SelectionRules,
    get_cancelled_orders,
    conflicts,
    get_due_lines,
    aggregate_product_totals,
    shop_lines,
)
from shipstop.sinks.destination import Destination
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

DEFAULT_LOOKBACK = date(2021, 1, 1)
WORKLIST_NAME = "Refund worklist.csv"


def find_relaxed_conflicts(
    report: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    window: DateWindow,
    created_from: date,
) -> DataFrame:
    """Return the conflicts with all rules relaxed, flagging which relaxations each row needs."""
    rules = SelectionRules(
        lenient_status=True, whole_end_day=True, created_from=created_from
    )
    return conflicts(
        report, orders, items, window, rules, keep=("created_at", "status")
    ).select(
        *CONFLICT_COLUMNS,
        (~window.holds_time(col("requested_ts"))).alias("needs_end_day"),
        (~window.holds_day(col("created_at"))).alias("needs_lookback"),
        (~is_cancelled()).alias("needs_lenient_status"),
    )


def pair_one_to_one(lines: DataFrame, shop_items: DataFrame) -> DataFrame:
    """Pair the n-th earliest due line with the n-th largest item for each key in both inputs."""
    is_line = col("is_line")
    inputs = {
        True: lines.select(*JOIN_KEY, "requested_ts"),
        False: shop_items.select(*JOIN_KEY, "qty_ordered"),
    }
    combined = materialize(union_with_labels(inputs, "is_line").dropna(subset=JOIN_KEY))
    # Sort warehouse lines before shop items within each key so both are numbered in one pass.
    sort_order = [desc("is_line"), "requested_ts", desc("qty_ordered")]
    with_counts = build_ordered_groups(combined, JOIN_KEY, sort_order).with_running(
        rows_before=sum_preceding(lit(1)),
        lines=sum_over_group(is_line.cast("int")),
        items=sum_over_group((~is_line).cast("int")),
    )
    line_no = col("rows_before") + 1 - when(is_line, 0).otherwise(col("lines"))
    pairing = (
        when(count("*") == 2, "paired")
        .when(F.max(is_line), "extra_warehouse")
        .otherwise("extra_shop")
    )
    return (
        with_counts.where(least("lines", "items") > 0)
        .rows()
        .groupBy(*JOIN_KEY, line_no.alias("line_no"))
        .agg(
            F.max("requested_ts").alias("requested_ts"),
            whole_quantity(F.max("qty_ordered")).alias("item_qty_refunded"),
            pairing.alias("pairing"),
        )
    )


def find_orders_to_refund(
    lines: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per cancelled order that has an open line, counting each item row once.

    Both sides are aggregated to one row per key first, so duplicates cannot cause join fan-out.
    The only values collected per order are the distinct SKUs included in the output.
    """
    first_due = lines.groupBy(JOIN_KEY).agg(F.min("requested_ts").alias("first_due"))
    products = lookup(
        aggregate_product_totals(orders, items, "status"), first_due, JOIN_KEY
    )
    is_open = col("first_due").isNotNull()
    open_skus = collect_list(when(is_open, col("sku")))
    worklist = products.groupBy("entity_id", "order_no", "status").agg(
        array_join(sort_array(open_skus), "|").alias("skus"),
        F.min("first_due").alias("first_due"),
        F.sum(when(is_open, col("qty"))).alias("qty"),
        every(is_open).alias("whole_order"),
    )
    return worklist.where(is_open)


def reconcile_widened(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    created_from: date = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Reconcile with the full end day, older orders and lenient statuses, flagging the extra rows.

    Rows with no flag set match the result of the default rules.
    """
    tables = Tables(spark, data_dir)
    return find_relaxed_conflicts(
        tables.report, tables.orders, tables.items, window, created_from
    )


def reconcile_one_to_one(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Pair warehouse and shop lines with duplicate keys one-to-one to prevent double refunds."""
    tables = Tables(spark, data_dir)
    shop_items = shop_lines(get_cancelled_orders(tables.orders, window), tables.items)
    return pair_one_to_one(get_due_lines(tables.report, window), shop_items)


def refund_worklist(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
) -> DataFrame:
    """Publish a worklist with one row per order to stop and refund manually."""
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    worklist = find_orders_to_refund(
        get_due_lines(tables.report, window),
        get_cancelled_orders(tables.orders, window),
        tables.items,
    )
    output.publish(worklist, WORKLIST_NAME)
    return output.reopen(worklist.schema, WORKLIST_NAME)
