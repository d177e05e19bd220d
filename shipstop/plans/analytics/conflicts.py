"""Conflict summaries for a date window.

Conflicts are counted without materializing them: each side is aggregated to one row per join key
and the counts are multiplied. This avoids join fan-out on keys heavily duplicated on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    first,
    grouping,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)

from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.columns import or_zero
from shipstop.functions.dates import month_start
from shipstop.operators.joins import flag_matches, union_by_name
from shipstop.plans.lines import (
    JOIN_KEY,
    get_cancelled_orders,
    get_due_lines,
    aggregate_product_totals,
    shop_lines,
)
from shipstop.sources.tables import Tables

RATE_DAYS = 7


def count_conflicts(
    report: DataFrame, orders: DataFrame, items: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the ``conflicts`` count and total ``qty`` per order, SKU and ``due_month``."""
    line_counts = (
        get_due_lines(report, window)
        .groupBy(*JOIN_KEY, month_start(col("requested_ts")).alias("due_month"))
        .agg(count("*").alias("open_rows"))
    )
    product_totals = aggregate_product_totals(
        get_cancelled_orders(orders, window), items, "store_id", "status"
    )
    return product_totals.join(line_counts, JOIN_KEY).withColumns(
        {"conflicts": expr("open_rows * item_rows"), "qty": expr("open_rows * qty")}
    )


def compute_daily_trend(
    lines: DataFrame, shop_items: DataFrame, window: DateWindow
) -> DataFrame:
    """Compute open lines, conflicting lines and the rolling conflict rate per day of the window."""
    key_counts = lines.groupBy(*JOIN_KEY, "requested_date").count()
    daily_counts = (
        flag_matches(key_counts, shop_items, JOIN_KEY, "matched")
        .groupBy("requested_date")
        .agg(
            F.sum("count").alias("lines"),
            F.sum(col("count") * col("matched").cast("int")).alias("in_conflict"),
        )
    )
    is_current_day = col("days_ago") == 0
    # Explode each day into itself and the next six to avoid an unpartitioned window function.
    return (
        union_by_name([daily_counts, window.days(lines.sparkSession, "requested_date")])
        .withColumn("days_ago", explode(lit(list(range(RATE_DAYS)))))
        .withColumn("requested_date", date_add("requested_date", "days_ago"))
        .where(window.holds_day(col("requested_date")))
        .groupBy("requested_date")
        .agg(
            or_zero(F.sum(when(is_current_day, col("lines")))).alias("open_rows"),
            or_zero(F.sum(when(is_current_day, col("in_conflict")))).alias(
                "conflict_rows"
            ),
            try_divide(F.sum("in_conflict"), F.sum("lines")).alias("rate_7d"),
        )
    )


def rank_skus(conflict_counts: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` SKUs by order count, given ``count_conflicts`` output.

    The monthly total is ranked with the SKUs as place 0, so shares are computed in the same pass.
    Spark applies the rank limit inside each task, so no task has to collect an entire month.
    """
    totals = conflict_counts.groupingSets(
        [["due_month", "sku"], ["due_month"]], "due_month", "sku"
    ).agg(
        grouping("sku").alias("is_total"),
        count("*").alias("order_count"),
        F.sum("conflicts").alias("conflicts"),
    )
    rank_window = Window.partitionBy("due_month").orderBy(
        desc("is_total"), desc("order_count"), "sku"
    )
    top_ranked = totals.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top_n + 1
    )
    return top_ranked.select(
        "due_month",
        (col("rank") - 1).alias("place"),
        "sku",
        "order_count",
        "conflicts",
        (col("conflicts") / first("conflicts").over(rank_window)).alias("share"),
    ).where("place > 0")


def roll_up_conflicts(conflict_counts: DataFrame) -> DataFrame:
    """Roll up ``count_conflicts`` output by store, due month and status, up to a grand total."""
    dimensions = ["store_id", "due_month", "status"]
    totals = conflict_counts.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("conflicts").alias("conflicts"),
        count_distinct("entity_id").alias("order_count"),
        F.sum("qty").alias("qty"),
    )
    return totals.where("conflicts > 0").select(
        "depth", *dimensions, "conflicts", "order_count", "qty"
    )


def daily_conflict_trend(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Track the share of warehouse lines that belong to cancelled orders, by due date."""
    tables = Tables(spark, data_dir)
    shop_items = shop_lines(get_cancelled_orders(tables.orders, window), tables.items)
    return compute_daily_trend(get_due_lines(tables.report, window), shop_items, window)


def top_conflict_skus(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    top_n: int = 10,
) -> DataFrame:
    """Rank each month's products that are most often cancelled but still open."""
    tables = Tables(spark, data_dir)
    return rank_skus(
        count_conflicts(tables.report, tables.orders, tables.items, window), top_n
    )


def conflict_rollup(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarise the conflicts by store, due month and status, with subtotals."""
    tables = Tables(spark, data_dir)
    return roll_up_conflicts(
        count_conflicts(tables.report, tables.orders, tables.items, window)
    )
