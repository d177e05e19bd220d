"""Cancellation analytics by weekly cohort and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, unix_date, when

from shipstop.functions.columns import or_zero
from shipstop.functions.dates import seconds_between, week_start
from shipstop.functions.statuses import is_cancelled
from shipstop.operators.ordering import (
    build_ordered_groups,
    sum_preceding,
    sum_over_group,
)
from shipstop.operators.sizing import repartition_by_row_count
from shipstop.plans.lines import shop_lines
from shipstop.sources.tables import Tables

SECONDS_PER_DAY = 86_400
COHORT_DAYS = (1, 7, 30)

# A spike is a week that meets the minimum counts and reaches a multiple of the prior weeks' rate.
BASELINE_WEEKS = 4
MIN_CANCELLED = 3
MIN_BASELINE_ORDERS = 5
SPIKE_FACTOR = 2


def build_weekly_cohorts(orders: DataFrame) -> DataFrame:
    """Aggregate cancellation counts and time to cancellation by order creation week.

    The exact median is computed from cumulative counts of the distinct delays, because Spark's
    ``percentile`` would hold all of a week's delays in one task.
    """
    created_at = col("created_at")
    delay = when(is_cancelled(), seconds_between(created_at, col("updated_at")))
    histogram = (
        orders.where(created_at.isNotNull())
        .groupBy(week_start(created_at).alias("week_start"), delay.alias("delay"))
        .agg(
            F.count("*").alias("orders"),
            count_if(is_cancelled()).alias("cancelled"),
            F.count(delay).alias("delays"),
        )
    )
    cumulative = build_ordered_groups(
        histogram, ["week_start"], ["delay"]
    ).with_running(
        shorter=sum_preceding(col("delays")), all_delays=sum_over_group(col("delays"))
    )
    cancelled_within = {
        f"within_{days}d": when(col("delay") <= days * SECONDS_PER_DAY, col("delays"))
        for days in COHORT_DAYS
    }
    reaches_median = expr("2 * (shorter + delays) >= all_delays")
    return (
        cumulative.rows()
        .groupBy("week_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("cancelled").alias("cancelled"),
            *[
                or_zero(F.sum(count)).alias(name)
                for name, count in cancelled_within.items()
            ],
            F.min(when(reaches_median, col("delay"))).alias("median_delay_s"),
        )
    )


def find_spikes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the weeks in which a SKU's cancellation rate spikes above its trailing baseline."""
    dated_orders = orders.dropna(subset="created_at").select(
        "entity_id",
        week_start(col("created_at")).alias("week_start"),
        is_cancelled().alias("is_cancelled"),
    )
    weekly_counts = (
        shop_lines(dated_orders, items.dropna(subset="sku"))
        .select("sku", *dated_orders.columns)
        .distinct()
        .groupBy("sku", "week_start")
        .agg(
            F.count("*").alias("order_count"),
            count_if("is_cancelled").alias("cancelled"),
        )
    )
    # Each SKU has at most one row per week here, so popular SKUs cannot skew the window.
    baseline_window = (
        Window.partitionBy("sku")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    with_baseline = repartition_by_row_count(
        weekly_counts, items.count(), "sku"
    ).withColumns(
        {
            "base_orders": F.sum("order_count").over(baseline_window),
            "base_cancelled": F.sum("cancelled").over(baseline_window),
        }
    )
    cancelled = col("cancelled")
    base_orders = col("base_orders")
    is_spike = cancelled * base_orders >= SPIKE_FACTOR * col("base_cancelled") * col(
        "order_count"
    )
    return with_baseline.where(
        (cancelled >= MIN_CANCELLED) & (base_orders >= MIN_BASELINE_ORDERS) & is_spike
    )


def cancellation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to cancellation, to help decide how long to keep rerunning a window."""
    return build_weekly_cohorts(Tables(spark, data_dir).orders)


def sku_cancellation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose weekly cancellation rate spikes, an early sign of stuck lines."""
    tables = Tables(spark, data_dir)
    return find_spikes(tables.orders, tables.items)
