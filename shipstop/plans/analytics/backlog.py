"""Warehouse backlog analytics by product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from shipstop.functions.columns import or_zero
from shipstop.functions.dates import date_literal
from shipstop.functions.statuses import (
    CANCELLED_STATUSES,
    PAID_STATUS,
    has_status,
    is_cancelled,
)
from shipstop.operators.joins import flag_matches, lookup
from shipstop.operators.ordering import number_rows_by_group
from shipstop.operators.salting import find_hot_keys
from shipstop.plans.lines import (
    JOIN_KEY,
    get_cancelled_orders,
    get_dated_lines,
    line_keys,
    with_order_no,
    typed_lines,
)
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

DEFAULT_REPORT_DAY = date(2021, 7, 16)


def count_lines_by_age(report: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Count lines in each days-overdue bucket, grouped by SKU and order cancellation flag."""
    days_overdue = date_diff(date_literal(as_of), "requested_date")
    age_buckets = {
        "not_overdue": days_overdue <= 0,
        "overdue_1_7": days_overdue.between(1, 7),
        "overdue_8_30": days_overdue.between(8, 30),
        "overdue_31_plus": days_overdue >= 31,
        "undated": days_overdue.isNull(),
    }
    key_counts = (
        typed_lines(report)
        .dropna(subset="sku")
        .groupBy(JOIN_KEY)
        .agg(
            *[
                count_if(in_bucket).alias(name)
                for name, in_bucket in age_buckets.items()
            ]
        )
    )
    return (
        flag_matches(
            key_counts, get_cancelled_orders(orders), ["order_no"], "cancelled"
        )
        .groupBy("sku", "cancelled")
        .agg(*[F.sum(name).alias(name) for name in age_buckets])
    )


def reallocate_cancelled_lines(report: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each SKU's n-th cancelled line to its n-th paid line, ordered by due time."""
    order_flags = (
        with_order_no(orders)
        .where(has_status(col("status"), [*CANCELLED_STATUSES, PAID_STATUS]))
        .groupBy("order_no")
        .agg(F.max(is_cancelled()).alias("freed"))
    )
    lines = (
        get_dated_lines(report)
        .dropna(subset="sku")
        .select("sku", "requested_ts", "order_no")
    )
    hot_keys = find_hot_keys(report, ["order_no"], line_keys)
    eligible_lines = materialize(
        lookup(lines, order_flags, ["order_no"], "inner", hot_keys)
    )
    ranked = number_rows_by_group(
        eligible_lines, ["sku", "freed"], ["requested_ts", "order_no"], "line_no"
    )
    cancelled_lines = ranked.where("freed").select(
        "sku", "line_no", col("order_no").alias("from_order_no")
    )
    paid_lines = ranked.where(~col("freed")).select(
        "sku",
        "line_no",
        col("order_no").alias("to_order_no"),
        col("requested_ts").alias("to_requested_ts"),
    )
    return cancelled_lines.join(paid_lines, ["sku", "line_no"])


def resolve_product_names(items: DataFrame, report: DataFrame) -> DataFrame:
    """Return one row per shop SKU with its most frequent name in the warehouse report."""
    name = nullif(trim("item_name"), lit(""))
    name_counts = report.groupBy(
        col("item_code").alias("sku"), name.alias("name")
    ).count()
    sort_key = when(col("name").isNotNull(), struct(-col("count"), "name"))
    warehouse_names = name_counts.groupBy("sku").agg(
        F.sum("count").alias("open_rows"),
        F.min(sort_key)["name"].alias("item_name"),
        count("name").alias("name_variants"),
    )
    products = (
        items.dropna(subset="sku").groupBy("sku").agg(count("*").alias("item_rows"))
    )
    return products.join(warehouse_names, "sku", "left").withColumns(
        {"open_rows": or_zero("open_rows"), "name_variants": or_zero("name_variants")}
    )


def backlog_ageing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DAY
) -> DataFrame:
    """Report ageing of the full backlog by product, separating cancelled orders from the rest."""
    tables = Tables(spark, data_dir)
    return count_lines_by_age(tables.report, tables.orders, as_of)


def stock_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate lines from cancelled orders to the paid orders that are due first."""
    tables = Tables(spark, data_dir)
    return reallocate_cancelled_lines(tables.report, tables.orders)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each product's most frequent warehouse name, since shop items only have codes."""
    tables = Tables(spark, data_dir)
    return resolve_product_names(tables.items, tables.report)
