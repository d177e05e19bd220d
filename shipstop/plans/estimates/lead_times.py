"""Lead times from an order's creation to the due times of its lines.

A line has one lead time per order with the same order number, so duplicate order numbers would
cause join fan-out. Both sides are therefore reduced to quantile summaries per order number before
the join. This adds a rank error of at most 0.25% to each store's percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shipstop.functions.dates import seconds_between
from shipstop.operators.joins import salted_join
from shipstop.operators.quantiles import build_quantile_summary, weighted_percentiles
from shipstop.plans.lines import get_dated_lines, with_order_no
from shipstop.session import run_concurrently
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

PERCENTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def estimate_lead_times(report: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each store's exact lead-time count and approximate ``PERCENTILES`` in seconds."""
    valid_orders = (
        with_order_no(orders).select("order_no", "store_id", "created_at").dropna()
    )
    lines = get_dated_lines(report).dropna(subset="order_no")
    due_summary, created_summary = run_concurrently(
        report.sparkSession,
        lambda: materialize(
            build_quantile_summary(lines, ["order_no"], "requested_ts", "lines")
        ),
        lambda: materialize(
            build_quantile_summary(
                valid_orders, ["order_no", "store_id"], "created_at", "orders"
            )
        ),
    )
    lead_time = seconds_between(col("created_at"), col("requested_ts")).alias("lead")
    grouped = salted_join(due_summary, created_summary, ["order_no"]).groupBy(
        "store_id", lead_time
    )
    histogram = materialize(grouped.agg(expr("sum(lines * orders) AS pairs")))
    return weighted_percentiles(histogram, ["store_id"], "lead", "pairs", PERCENTILES)


def approx_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead-time percentiles, to help choose the lookback period for shop orders."""
    tables = Tables(spark, data_dir)
    return estimate_lead_times(tables.report, tables.orders)
