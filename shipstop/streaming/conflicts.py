"""Streaming jobs that detect order lines whose shipment should be stopped."""

from __future__ import annotations

from contextvars import copy_context
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, unix_date

from shipstop import schemas
from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.dates import add_days
from shipstop.functions.statuses import is_cancelled
from shipstop.operators.joins import salted_join, union_by_name
from shipstop.operators.sizing import span
from shipstop.plans.feed.changes import is_delete
from shipstop.plans.lines import (
    JOIN_KEY,
    get_cancelled_orders,
    get_dated_lines,
    get_due_lines,
    with_order_no,
    shop_lines,
    unreadable_times,
)
from shipstop.session import run_concurrently
from shipstop.sinks.destination import Destination
from shipstop.sinks.incremental import AppendTable
from shipstop.sources.tables import Tables
from shipstop.storage import materialize
from shipstop.streaming.orders import record_new_changes
from shipstop.streaming.runner import process_available_batches

# A cancellation matches lines due from DAYS_BEFORE days before it through DAYS_AFTER days after it.
DAYS_BEFORE, DAYS_AFTER = 7, 30

_LINES_SCHEMA = "order_no string, sku string, requested_ts timestamp_ntz"
_CHANGE_SCHEMA = "change_id bigint, changed_at timestamp_ntz"


def match_alerts(cancellations: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each cancellation to the lines of its order that are due within its alert window.

    This is a binned range join with bins as wide as the alert window. Each cancellation is compared
    only with lines in the two bins it overlaps, regardless of how much history its order number has.
    """
    changed_at = col("changed_at")
    requested_ts = col("requested_ts")
    window_start = add_days(changed_at, -DAYS_BEFORE)
    window_end = add_days(changed_at, DAYS_AFTER)

    def to_bin(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / (DAYS_BEFORE + DAYS_AFTER))

    join_keys = ["order_no", "period"]
    join_sides = (
        cancellations.withColumn(
            "period", explode(array(to_bin(window_start), to_bin(window_end)))
        ),
        lines.withColumn("period", to_bin(requested_ts)),
    )
    return (
        salted_join(*join_sides, join_keys)
        .where(requested_ts.between(window_start, window_end))
        .drop("period")
    )


class AlertJoin:
    """An incremental join of cancellations and lines, with both histories persisted as tables.

    Spark's built-in stream-stream join would keep all rows of an order in one state partition. Here
    each micro-batch runs a regular batch join, which salts hot keys to handle skew.
    """

    def __init__(self, spark: SparkSession, output: Destination) -> None:
        self._lines = AppendTable(
            spark, output.path("alerts_seen_lines"), _LINES_SCHEMA
        )
        self._cancellations = AppendTable(
            spark,
            output.path("alerts_seen_cancellations"),
            f"{_CHANGE_SCHEMA}, order_no string",
            bucket_by="change_id",
        )
        self.alerts = AppendTable(
            spark, output.path("alerts"), f"{_CHANGE_SCHEMA}, {_LINES_SCHEMA}"
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        is_change = col("change_id").isNotNull()
        cancellations, lines = run_concurrently(
            batch.sparkSession,
            lambda: record_new_changes(
                self._cancellations, batch.where(is_change), batch_id
            ),
            lambda: self._lines.append(batch.where(~is_change), batch_id),
        )
        alerts = [match_alerts(cancellations, lines)]
        if batch_id:
            alerts.append(
                match_alerts(
                    cancellations, self._earlier_lines(cancellations, batch_id)
                )
            )
            alerts.append(
                match_alerts(self._earlier_cancellations(lines, batch_id), lines)
            )
        self.alerts.append(union_by_name(alerts), batch_id)

    def _earlier_lines(self, cancellations: DataFrame, batch_id: int) -> DataFrame:
        min_ts, max_ts = span(cancellations, "changed_at")
        bounds = add_days(min_ts, -DAYS_BEFORE), add_days(max_ts, DAYS_AFTER)
        return self._lines.read(before=batch_id).where(
            col("requested_ts").between(*bounds)
        )

    def _earlier_cancellations(self, lines: DataFrame, batch_id: int) -> DataFrame:
        min_ts, max_ts = span(lines, "requested_ts")
        bounds = add_days(min_ts, -DAYS_AFTER), add_days(max_ts, DAYS_BEFORE)
        return self._cancellations.read(before=batch_id).where(
            col("changed_at").between(*bounds)
        )


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Reconcile incoming warehouse lines against the shop and append to the conflicts table.

    The shop side of the join is materialized once per run, and only if new lines have arrived.
    """
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    conflicts = AppendTable(spark, output.path("conflicts"), schemas.CONFLICTS_SCHEMA)
    quarantine = AppendTable(
        spark,
        output.path("quarantine", "conflicts", "unreadable_times"),
        schemas.TABLE_SCHEMAS["open_report"],
    )
    run_context = copy_context()

    @cache
    def load_shop_lines() -> DataFrame:
        lines = shop_lines(get_cancelled_orders(tables.orders, window), tables.items)
        return run_context.run(
            materialize, lines.select(*JOIN_KEY, "item_qty_refunded")
        )

    def reconcile_batch(report: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: quarantine.append(unreadable_times(report), batch_id),
            lambda: conflicts.append(
                salted_join(get_due_lines(report, window), load_shop_lines(), JOIN_KEY),
                batch_id,
            ),
        )

    report_stream = tables.stream("open_report", files_per_batch)
    process_available_batches(
        report_stream, reconcile_batch, output.path("checkpoints", "conflicts")
    )
    return conflicts.read()


def stream_cancellation_alerts(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit a stop-shipment alert when a cancellation matches an open line, whichever arrives first."""
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    changes = tables.stream("order_changes", files_per_batch)
    cancellations = with_order_no(changes.where(is_cancelled() & ~is_delete()))
    lines = get_dated_lines(tables.stream("open_report", files_per_batch))
    events = union_by_name(
        [
            cancellations.select("change_id", "changed_at", "order_no"),
            lines.select(*JOIN_KEY, "requested_ts"),
        ]
    )
    alert_join = AlertJoin(spark, output)
    process_available_batches(
        events.dropna(subset="order_no"),
        alert_join,
        output.path("checkpoints", "alerts"),
    )
    return alert_join.alerts.read()
