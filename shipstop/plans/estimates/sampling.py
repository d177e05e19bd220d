"""Stratified sampling of reported orders for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.operators.joins import semi_join
from shipstop.operators.ordering import (
    build_ordered_groups,
    sum_preceding,
    sum_over_group,
)
from shipstop.plans.lines import (
    JOIN_KEY,
    get_cancelled_orders,
    get_due_lines,
    shop_lines,
)
from shipstop.sources.tables import Tables
from shipstop.storage import materialize


def sample_by_store(orders: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / one_in)`` of each store's ``n`` orders.

    Orders are ranked by a hash of their ID and ``seed``, so the sample is deterministic regardless
    of row order, partitioning or task retries.
    """
    hashed_orders = materialize(
        orders.withColumn("lot", xxhash64(lit(seed), "entity_id"))
    )
    ranked = build_ordered_groups(
        hashed_orders, ["store_id"], ["lot", "entity_id"]
    ).with_running(ahead=sum_preceding(lit(1)), group_size=sum_over_group(lit(1)))
    sampled = ranked.where(col("ahead") * one_in < col("group_size")).rows()
    return sampled.select(*orders.columns, "group_size")


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of the reported orders, stratified by store."""
    tables = Tables(spark, data_dir)
    shop_items = shop_lines(get_cancelled_orders(tables.orders, window), tables.items)
    products = shop_items.select("entity_id", "store_id", *JOIN_KEY).distinct()
    orders = (
        semi_join(products, get_due_lines(tables.report, window), JOIN_KEY)
        .drop("sku")
        .distinct()
    )
    return sample_by_store(orders, one_in, seed)
