"""Validation and integrity checks for the warehouse report and the shop tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, when

from shipstop.functions.columns import evaluate_once, join_true_condition_names
from shipstop.functions.dates import parse_due_time
from shipstop.functions.keys import is_blank
from shipstop.operators.joins import flag_matches, union_by_name
from shipstop.schemas import REPORT_FIELDS
from shipstop.session import run_concurrently
from shipstop.sinks.destination import Destination
from shipstop.sources.tables import Tables


def validate_report(report: DataFrame) -> DataFrame:
    """Add the parsed due time and a ``reasons`` column listing failed rules (empty if valid)."""
    order_no = col("sales_order_no")
    item_code = col("item_code")
    raw_due_time = col("requested_delivery_date")
    rules = {
        "missing_order_no": is_blank(order_no),
        "missing_code": is_blank(item_code),
        "padded_key": _is_padded(order_no) | _is_padded(item_code),
        "missing_time": is_blank(raw_due_time),
        "bad_time": ~is_blank(raw_due_time) & col("requested_ts").isNull(),
    }
    parsed = report.withColumn(
        "requested_ts", evaluate_once(parse_due_time(raw_due_time))
    )
    return parsed.withColumn("reasons", join_true_condition_names(rules))


def find_shop_problems(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order ID and failed integrity check, with the affected row count."""
    order_no_counts = (
        orders.where(col("increment_id") != "").groupBy("increment_id").count()
    )
    orders = flag_matches(
        orders, order_no_counts.where("count > 1"), ["increment_id"], "is_shared"
    )
    flagged = union_by_name(
        [
            orders.select(
                col("entity_id").alias("order_id"),
                lit(True).alias("is_order"),
                is_blank(col("increment_id")).alias("missing_number"),
                col("is_shared").alias("shared_number"),
                col("created_at").isNull().alias("missing_created_at"),
                col("status").isNull().alias("missing_status"),
            ),
            items.select(
                "order_id",
                lit(False).alias("is_order"),
                is_blank(col("sku")).alias("missing_sku"),
                expr("qty_ordered IS NULL OR qty_ordered < 1").alias("bad_quantity"),
                expr("qty_ordered != floor(qty_ordered)").alias("fractional_quantity"),
            ),
        ]
    )
    order_count = count_if("is_order")
    item_count = count_if(~col("is_order"))
    counts = flagged.groupBy("order_id").agg(
        when(item_count == 0, order_count).alias("no_items"),
        when(order_count == 0, item_count).alias("orphan_items"),
        *[
            count_if(flag).alias(flag)
            for flag in flagged.drop("order_id", "is_order").columns
        ],
    )
    problems = counts.unpivot("order_id", None, "problem", "row_count")
    return problems.where("row_count > 0").select("problem", "order_id", "row_count")


def report_validation(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write valid report rows to a table, quarantine the rest and return the quarantined rows."""
    validated = validate_report(Tables(spark, data_dir).report)
    output = Destination(spark, destination)
    is_valid = col("reasons") == ""
    valid_rows = validated.where(is_valid).select(
        "sales_order_no", "requested_ts", "item_name", "item_code"
    )
    invalid_rows = validated.where(~is_valid).select(*REPORT_FIELDS, "reasons")
    _, (quarantined,) = run_concurrently(
        spark,
        lambda: output.store(valid_rows, "usable_lines"),
        lambda: output.quarantine("report_validation", broken_rules=invalid_rows),
    )
    return quarantined


def shop_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order and item issues that would drop, duplicate or corrupt reconciled lines."""
    tables = Tables(spark, data_dir)
    return find_shop_problems(tables.orders, tables.items)


def _is_padded(text: Column) -> Column:
    return text.startswith(" ") | text.endswith(" ")
