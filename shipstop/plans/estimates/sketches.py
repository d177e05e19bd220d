"""Estimates from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from shipstop.operators.intervals import WINDOW_COLUMNS, join_windows
from shipstop.plans.lines import get_cancelled_orders, get_dated_lines, shop_lines
from shipstop.plans.reconciliation.requests import get_requested_windows
from shipstop.sources.tables import Tables

# 2^14 buckets give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# With this many counters, the count error is under 0.03% of all rows. A 0.45% threshold therefore
# includes every SKU with at least 0.5% of the rows and excludes any with under 0.4%.
TRACKED_SKUS = 10_000
HEAVY_HITTER_THRESHOLD = 0.0045

# Each task builds a sketch. Merge them in two stages so that no single task receives them all.
SKETCHES_PER_MERGE = 256


def estimate_window_sizes(windows: DataFrame, report: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and SKUs per window, including the full end day.

    HyperLogLog sketches are built once per due date and merged for each window, so the cost does
    not depend on how much the windows overlap.
    """
    due_date = col("requested_date")
    daily_sketches = (
        get_dated_lines(report)
        .groupBy(due_date)
        .agg(
            count("*").alias("lines"),
            _distinct_sketch(col("order_no")).alias("orders"),
            _distinct_sketch(col("sku")).alias("skus"),
        )
    )
    window_sizes = (
        join_windows(daily_sketches, due_date, due_date, windows)
        .groupBy(WINDOW_COLUMNS)
        .agg(
            F.sum("lines").alias("open_rows"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("skus")).alias("approx_skus"),
        )
    )
    return windows.join(window_sizes, WINDOW_COLUMNS, "left").fillna(0)


def estimate_heavy_hitter_skus(lines: DataFrame) -> DataFrame:
    """Estimate which SKUs reach ``HEAVY_HITTER_THRESHOLD`` of all lines, without shuffling lines."""
    partial_sketches = (
        lines.dropna(subset="sku")
        .withColumn("part", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(sku, {TRACKED_SKUS}) sketch"),
            expr("count(*) n"),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_SKUS})"
    top_k = int(2 / HEAVY_HITTER_THRESHOLD)
    # Without a grouping key, Spark fails on a task that has no sketch to merge.
    estimates = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_estimate({merge_expr}, {top_k})").alias("top"),
        F.sum("n").alias("total_rows"),
    )
    sku_counts = estimates.select(
        inline("top").alias("sku", "approx_rows"), "total_rows"
    )
    return sku_counts.where(
        col("approx_rows") >= HEAVY_HITTER_THRESHOLD * col("total_rows")
    )


def approx_window_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders and products due in every requested window, to size runs."""
    tables = Tables(spark, data_dir)
    return estimate_window_sizes(get_requested_windows(tables.requests), tables.report)


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs among the lines of cancelled orders."""
    tables = Tables(spark, data_dir)
    return estimate_heavy_hitter_skus(
        shop_lines(get_cancelled_orders(tables.orders), tables.items)
    )


def _distinct_sketch(column: Column) -> Column:
    # Hash values first because the sketch skips empty strings, which must be counted here.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), HLL_PRECISION)
