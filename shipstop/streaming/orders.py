"""Streaming jobs that consume the change feed of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shipstop.functions.columns import is_true
from shipstop.functions.dates import hour_start
from shipstop.functions.statuses import (
    CANCELLED_STATUSES,
    ACTIVE_STATUSES,
    has_status,
    is_cancelled,
)
from shipstop.operators.joins import semi_join, union_by_name
from shipstop.operators.sizing import prune_history
from shipstop.plans.feed.changes import (
    is_delete,
    get_latest_changes,
    with_previous_change,
)
from shipstop.sinks.destination import Destination
from shipstop.sinks.incremental import AppendTable, KeyedTable
from shipstop.sources.tables import Tables
from shipstop.streaming.runner import process_available_batches

_CHANGE_SCHEMA = "change_id bigint, changed_at timestamp_ntz"
_ORDER_STATE_SCHEMA = (
    f"entity_id bigint, {_CHANGE_SCHEMA}, increment_id string, status string"
)
_HOURLY_SCHEMA = "hour_start timestamp_ntz, changes bigint, canceled_changes bigint, closed_changes bigint"
_REOPENINGS_SCHEMA = (
    "change_id bigint, entity_id bigint, increment_id string, "
    "cancelled_at timestamp_ntz, reopened_at timestamp_ntz"
)


def record_new_changes(
    history: AppendTable, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate ``batch`` against ``history``, then append and return the new changes.

    Unlike a streaming ``dropDuplicates``, this deduplicates map-side before the shuffle.
    """
    seen_changes = prune_history(
        history.read(batch_id, touching=batch), batch, "change_id"
    )
    deduplicated = batch.select(history.columns).distinct()
    return history.append(
        deduplicated.join(seen_changes, "change_id", "left_anti"), batch_id
    )


def count_by_hour(changes: DataFrame) -> DataFrame:
    """Count already deduplicated changes per hour, in total and for each cancelled status."""
    return changes.groupBy(hour_start(col("changed_at")).alias("hour_start")).agg(
        count("*").alias("changes"),
        *[
            count_if(col("status") == status).alias(f"{status}_changes")
            for status in CANCELLED_STATUSES
        ],
    )


def find_reopenings(changes: DataFrame) -> DataFrame:
    """Return the changes that move an order directly from a cancelled status to an active one."""
    is_reopening = has_status(col("status"), ACTIVE_STATUSES) & is_cancelled(
        "previous.status"
    )
    reopenings = with_previous_change(changes, "status").where(is_reopening).rows()
    return reopenings.select(
        "change_id",
        "entity_id",
        "increment_id",
        col("previous.changed_at").alias("cancelled_at"),
        col("changed_at").alias("reopened_at"),
    )


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each order's current status from the change feed.

    The state of an order is its latest change. Deletes are retained as tombstones so that an older,
    late-arriving change cannot restore a deleted order.
    """
    output = Destination(spark, destination)
    state_table = KeyedTable(
        spark,
        output.path("order_state"),
        f"{_ORDER_STATE_SCHEMA}, change_type string",
        ["entity_id"],
    )
    changes = Tables(spark, data_dir).stream("order_changes", files_per_batch)
    latest = get_latest_changes(changes, "increment_id", "status", "change_type")
    process_available_batches(
        latest, state_table.upsert, output.path("checkpoints", "order_state")
    )
    current_orders = state_table.read().where(~is_delete()).drop("change_type")
    return current_orders.withColumn("cancelled", is_true(is_cancelled()))


def stream_hourly_cancellations(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count changes and cancellations per event-time hour, updating past hours for late data."""
    output = Destination(spark, destination)
    history = AppendTable(
        spark,
        output.path("hourly_seen_changes"),
        f"{_CHANGE_SCHEMA}, status string",
        "change_id",
    )
    hourly = KeyedTable(
        spark, output.path("hourly_cancellations"), _HOURLY_SCHEMA, ["hour_start"]
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        new_counts = count_by_hour(record_new_changes(history, batch, batch_id))
        previous_counts = hourly.read(before=batch_id).join(
            new_counts, "hour_start", "left_semi"
        )
        sums = [
            F.sum(name).alias(name) for name in new_counts.drop("hour_start").columns
        ]
        hourly.upsert(
            union_by_name([previous_counts, new_counts])
            .groupBy("hour_start")
            .agg(*sums),
            batch_id,
        )

    feed = (
        Tables(spark, data_dir)
        .stream("order_changes", files_per_batch)
        .select(history.columns)
    )
    process_available_batches(
        feed, update_counts, output.path("checkpoints", "hourly_cancellations")
    )
    return hourly.read()


def stream_reopened_orders(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect cancelled orders that are reopened, so a shipment stop or refund can be withdrawn.

    A late change can add or invalidate a reopening, so each batch recomputes the reopenings of the
    affected orders from their full change history. Only the buckets for those orders are read.
    """
    output = Destination(spark, destination)
    history = AppendTable(
        spark, output.path("reopened_seen_changes"), _ORDER_STATE_SCHEMA, "entity_id"
    )
    reopened = KeyedTable(
        spark,
        output.path("reopened_orders"),
        _REOPENINGS_SCHEMA,
        ["entity_id"],
        bucket_by="entity_id",
    )

    def update_reopenings(batch: DataFrame, batch_id: int) -> None:
        new_changes = record_new_changes(history, batch, batch_id)

        def read_affected_rows(table: AppendTable | KeyedTable) -> DataFrame:
            return semi_join(
                table.read(batch_id, touching=new_changes), new_changes, ["entity_id"]
            )

        changes = union_by_name([new_changes, read_affected_rows(history)])
        reopened.upsert(
            find_reopenings(changes), batch_id, clear=read_affected_rows(reopened)
        )

    feed = (
        Tables(spark, data_dir)
        .stream("order_changes", files_per_batch)
        .select(history.columns)
    )
    process_available_batches(
        feed, update_reopenings, output.path("checkpoints", "reopened_orders")
    )
    return reopened.read()
