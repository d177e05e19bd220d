"""Drift detection between the shop's live database and its copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.columns import is_true, join_true_condition_names
from shipstop.functions.statuses import is_cancelled
from shipstop.sources.tables import Tables

COMPARED_COLUMNS = ("increment_id", "created_at", "status", "updated_at")


def compare_orders(
    orders: DataFrame, order_copy: DataFrame, window: DateWindow
) -> DataFrame:
    """Return missing or mismatched orders, flagging whether a run would select each version."""

    def is_selected(order: Column) -> Column:
        return is_true(
            is_cancelled(order["status"]) & window.holds_day(order["created_at"])
        )

    joined = orders.select("entity_id", struct(*COMPARED_COLUMNS).alias("live")).join(
        order_copy.select("entity_id", struct(*COMPARED_COLUMNS).alias("copy")),
        "entity_id",
        "full",
    )
    live, copy = col("live"), col("copy")
    drift = (
        when(copy.isNull(), "only_live")
        .when(live.isNull(), "only_copy")
        .otherwise("differs")
    )
    changed_columns = join_true_condition_names(
        {name: ~live[name].eqNullSafe(copy[name]) for name in COMPARED_COLUMNS}
    )
    return joined.where(~live.eqNullSafe(copy)).select(
        "entity_id",
        drift.alias("drift"),
        when(drift == "differs", changed_columns).alias("changed_columns"),
        is_selected(live).alias("selected_live"),
        is_selected(copy).alias("selected_copy"),
    )


def copy_drift(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare orders in the live database and its copy, showing where a run would differ."""
    tables = Tables(spark, data_dir)
    return compare_orders(tables.orders, tables.order_copy, window)
