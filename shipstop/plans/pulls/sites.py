"""Cancellation backlog metrics for each warehouse site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shipstop.functions.columns import or_zero
from shipstop.functions.dates import seconds_between
from shipstop.operators.csv_records import get_valid_records
from shipstop.operators.joins import lookup, union_by_name
from shipstop.plans.lines import get_cancelled_orders
from shipstop.sources.responses import (
    PULL_KEY,
    get_latest_complete_pulls,
    parse_page_records,
)
from shipstop.sources.tables import Tables
from shipstop.storage import materialize


def score_sites(responses: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the lines in each site's latest complete pull whose order was already cancelled.

    An order number's cancellation time is the minimum ``updated_at`` of its cancelled orders.
    ``longest_wait_s`` is the number of seconds from the earliest such cancellation to the pull.
    """
    pulls = materialize(get_latest_complete_pulls(responses).select(PULL_KEY).dropna())
    open_counts = (
        get_valid_records(parse_page_records(responses, pulls))
        .groupBy(*PULL_KEY, col("sales_order_no").alias("order_no"))
        .count()
    )
    cancelled = (
        get_cancelled_orders(orders)
        .groupBy("order_no")
        .agg(F.min("updated_at").alias("since"))
    )
    is_already_cancelled = col("since") <= col("pulled_at")
    wait_seconds = seconds_between(col("since"), col("pulled_at"))
    return (
        union_by_name([pulls, lookup(open_counts, cancelled, ["order_no"])])
        .groupBy(PULL_KEY)
        .agg(
            or_zero(F.sum("count")).alias("open_rows"),
            or_zero(F.sum(when(is_already_cancelled, col("count")))).alias(
                "stuck_rows"
            ),
            count_if(is_already_cancelled).alias("stuck_orders"),
            F.max(when(is_already_cancelled, wait_seconds)).alias("longest_wait_s"),
        )
    )


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's count of open lines on cancelled orders, and the longest wait."""
    tables = Tables(spark, data_dir)
    return score_sites(tables.responses, tables.orders)
