"""Measure how long cancelled orders stay on each site's report, to check that manual stops work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    posexplode,
    product,
    when,
)

from shipstop.operators.csv_records import get_valid_records
from shipstop.operators.joins import lookup
from shipstop.operators.ordering import min_following, build_ordered_groups
from shipstop.plans.lines import get_cancelled_orders
from shipstop.sources.responses import PULL_KEY, get_complete_pulls, parse_page_records
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

_CASE_KEY = ["site_id", "order_no"]


def build_clearance_cases(responses: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ``days`` and ``is_cleared`` for each cancelled order number listed by each site.

    A case starts at the first complete pull that lists the order after its cancellation. It ends
    at the first later pull that does not, or is censored at the site's last pull. Each occurrence
    also emits a row for the next pull, which detects absences without joining cases to all pulls.
    """
    pulls = build_ordered_groups(
        materialize(get_complete_pulls(responses)), ["site_id"], ["pulled_at"]
    )
    timeline = pulls.with_running(next_pull=min_following(col("pulled_at"))).rows()
    listed_orders = get_valid_records(parse_page_records(responses, timeline)).select(
        *PULL_KEY, "next_pull", col("sales_order_no").alias("order_no")
    )
    cancellation_times = (
        get_cancelled_orders(orders)
        .groupBy("order_no")
        .agg(F.min("updated_at").alias("since"))
    )
    observations = (
        lookup(listed_orders.distinct(), cancellation_times, ["order_no"], "inner")
        .where("pulled_at >= since")
        .select(
            *_CASE_KEY, posexplode(array("pulled_at", "next_pull")).alias("step", "at")
        )
        .groupBy(*_CASE_KEY, "at")
        .agg((F.min("step") > 0).alias("is_absent"))
    )
    cleared_at = F.min(when(col("is_absent"), col("at")))
    start_date = F.min("at").cast("date")
    end_date = coalesce(cleared_at, F.max("at")).cast("date")
    return observations.groupBy(_CASE_KEY).agg(
        datediff(end_date, start_date).alias("days"),
        cleared_at.isNotNull().alias("is_cleared"),
    )


def compute_survival_curves(cases: DataFrame) -> DataFrame:
    """Compute each site's Kaplan-Meier curve. Windows run over one row per duration, not per case."""
    counts = cases.groupBy("site_id", "days").agg(
        count_if("is_cleared").alias("cleared"),
        count_if(~col("is_cleared")).alias("censored"),
    )
    site_window = Window.partitionBy("site_id")
    at_risk = F.sum(col("cleared") + col("censored")).over(
        site_window.orderBy(desc("days"))
    )
    survival_probability = product(1 - col("cleared") / col("at_risk")).over(
        site_window.orderBy("days")
    )
    curves = counts.select(
        "site_id", "days", at_risk.alias("at_risk"), "cleared", "censored"
    )
    return curves.withColumn("still_listed", survival_probability)


def cancellation_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's share of cancelled orders still listed, by days since first observed."""
    tables = Tables(spark, data_dir)
    return compute_survival_curves(
        build_clearance_cases(tables.responses, tables.orders)
    )
