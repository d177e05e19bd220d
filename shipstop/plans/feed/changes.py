"""Change feed processing that handles late, duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, struct

from shipstop.functions.dates import seconds_between
from shipstop.operators.ordering import (
    OrderedGroups,
    max_preceding,
    min_following,
    build_ordered_groups,
    sum_preceding,
)
from shipstop.sinks.destination import Destination
from shipstop.sources.tables import Tables

# Sort key that orders changes as they occurred in the shop.
CHANGE_ORDER = ["changed_at", "change_id"]

LATE_AFTER_SECONDS = 3600


def is_delete() -> Column:
    """Return a predicate that matches delete events."""
    return col("change_type") == "delete"


def get_latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest change, with ``CHANGE_ORDER`` and ``columns``. Supports streams."""
    latest = F.max(struct(*CHANGE_ORDER, *columns)).alias("latest")
    return changes.groupBy("entity_id").agg(latest).select("entity_id", "latest.*")


def with_previous_change(changes: DataFrame, *columns: str) -> OrderedGroups:
    """Add a ``previous`` struct holding the same order's preceding change, if any.

    A redelivered change sorts directly after the original and never differs from ``previous``, so
    the input does not need to be deduplicated first.
    """
    ordered_changes = build_ordered_groups(changes, ["entity_id"], CHANGE_ORDER)
    return ordered_changes.with_running(
        previous=max_preceding(struct(*CHANGE_ORDER, *columns))
    )


def find_state_changes(changes: DataFrame) -> OrderedGroups:
    """Return changes that alter an order's ``state``, a struct of ``deleted`` and ``status``."""
    state = struct(is_delete().alias("deleted"), "status").alias("state")
    states = with_previous_change(
        changes.select("entity_id", *CHANGE_ORDER, state), "state"
    )
    return states.where(~col("state").eqNullSafe(col("previous.state")))


def count_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions and distinct orders for each pair of consecutive statuses."""
    transitions = find_state_changes(changes).where(
        expr("NOT state.deleted AND NOT previous.state.deleted")
    )
    return (
        transitions.rows()
        .groupBy(
            col("previous.state.status").alias("from_status"),
            col("state.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("entity_id").alias("order_count"),
        )
    )


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order status history. A status change or delete closes a version."""
    not_deleted = ~col("state.deleted")
    periods = find_state_changes(changes).with_running(
        earlier_periods=sum_preceding(not_deleted.cast("int")),
        valid_to=min_following(col("changed_at")),
    )
    return (
        periods.where(not_deleted)
        .rows()
        .select(
            "entity_id",
            (col("earlier_periods") + 1).cast("int").alias("version_no"),
            "state.status",
            col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def compute_daily_lateness(changes: DataFrame) -> DataFrame:
    """Summarise changes, redeliveries, delays and out-of-order events by arrival date."""
    deliveries = changes.select("entity_id", *CHANGE_ORDER, "received_at")
    received_at = col("received_at")
    change_key = struct(*CHANGE_ORDER)
    ordered_deliveries = build_ordered_groups(
        deliveries, ["entity_id"], CHANGE_ORDER
    ).with_running(
        next_change=min_following(change_key),
        first_later_arrival=min_following(received_at),
    )
    # Duplicates of a change are adjacent, so deduplicate by counting only the last copy.
    is_last_copy = ~change_key.eqNullSafe(col("next_change"))
    delay = seconds_between(col("changed_at"), received_at)
    return (
        ordered_deliveries.rows()
        .groupBy(received_at.cast("date").alias("received_day"))
        .agg(
            count_if(is_last_copy).alias("changes"),
            count_if(~is_last_copy).alias("redeliveries"),
            count_if(is_last_copy & (delay > LATE_AFTER_SECONDS)).alias("late_changes"),
            F.max(delay).alias("max_delay_s"),
            count_if(is_last_copy & (col("first_later_arrival") < received_at)).alias(
                "overtaken"
            ),
        )
    )


def order_status_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a history table of each order's statuses and their validity periods."""
    history = build_status_history(Tables(spark, data_dir).changes)
    return Destination(spark, destination).store(history, "order_status_history")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions to show how many orders are cancelled after payment."""
    return count_transitions(Tables(spark, data_dir).changes)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late, duplicate and out-of-order arrivals to decide when a window is safe to run."""
    return compute_daily_lateness(Tables(spark, data_dir).changes)
