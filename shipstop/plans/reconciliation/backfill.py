"""Backfill multiple date windows in a single pass over the inputs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, least, regexp_extract

from shipstop import schemas
from shipstop.date_window import OUTPUT_NAME_PATTERN, DateWindow, format_output_name
from shipstop.functions.dates import day_ceiling
from shipstop.operators.intervals import WINDOW_COLUMNS, join_windows
from shipstop.plans.lines import (
    CONFLICT_COLUMNS,
    SelectionRules,
    conflicts,
    unreadable_times,
)
from shipstop.plans.reconciliation.job import run_reconciliation
from shipstop.plans.reconciliation.requests import (
    invalid_requests,
    get_requested_windows,
)
from shipstop.session import run_concurrently
from shipstop.sinks.destination import Destination, RunSummary
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

# Maximum number of windows per batch. Larger backfills take multiple passes.
WINDOWS_PER_PASS = 1_000

# Target rows per output partition. Each task may produce a few rows for every window, so
# partitions are coalesced to avoid small files.
ROWS_PER_PART = 50_000

SECOND_QUARTER = (
    DateWindow.parse("2021-04-01", "2021-04-30"),
    DateWindow.parse("2021-05-01", "2021-05-31"),
    DateWindow.parse("2021-06-01", "2021-06-30"),
)
ONLY_CANCELED = SelectionRules(statuses=("canceled",))


def find_conflicts_by_window(
    report: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    windows: Sequence[DateWindow],
) -> DataFrame:
    """Return the conflicts for each window, with its index in ``windows`` as ``window_no``.

    Warehouse and shop data are joined once over the full date range. Each conflict is then
    assigned to every window containing both its due time and its order creation date. The windows
    are broadcast, so pass at most ``WINDOWS_PER_PASS``.
    """
    starts = [window.start for window in windows]
    ends = [window.end for window in windows]
    full_range = DateWindow(min(starts), max(ends))
    conflict_rows = conflicts(report, orders, items, full_range, keep=("created_at",))
    bounds = pa.table(
        [range(len(windows)), starts, ends], ["window_no", *WINDOW_COLUMNS]
    )
    created_date = col("created_at").cast("date")
    return join_windows(
        conflict_rows,
        least("requested_date", created_date),
        greatest(day_ceiling(col("requested_ts")), created_date),
        broadcast(report.sparkSession.createDataFrame(bounds)),
    ).select(*CONFLICT_COLUMNS, "window_no")


def publish_windows(
    tables: Tables, windows: Sequence[DateWindow], destination: Destination
) -> list[RunSummary]:
    """Publish each window exactly as a standalone run would, without rereading the inputs."""
    conflict_rows = find_conflicts_by_window(
        tables.report, tables.orders, tables.items, windows
    )
    staged = materialize(conflict_rows, "window_no")
    row_counts = dict(staged.groupBy("window_no").count().collect())

    def publish_window(window_no: int) -> RunSummary:
        if window_no not in row_counts:
            return destination.publish_empty(
                CONFLICT_COLUMNS, windows[window_no].csv_name
            )
        rows = staged.where(col("window_no") == window_no).select(CONFLICT_COLUMNS)
        num_partitions = row_counts[window_no] // ROWS_PER_PART + 1
        return destination.publish(
            rows.coalesce(num_partitions), windows[window_no].csv_name
        )

    writes = [partial(publish_window, window_no) for window_no in range(len(windows))]
    return run_concurrently(staged.sparkSession, *writes)


def run_backfill(
    tables: Tables, destination: Destination, resume: bool = False
) -> list[RunSummary]:
    """Publish every requested window and return the summaries written by this run.

    With ``resume``, windows that already have a summary are skipped and the rest overwrite any
    partial output from an interrupted run. If all windows are complete, nothing is written.
    """
    windows = (
        DateWindow(*row)
        for row in get_requested_windows(tables.requests).toLocalIterator()
    )
    if resume:
        windows = (
            window for window in windows if not destination.summary(window.csv_name)
        )
    batch = list(islice(windows, WINDOWS_PER_PASS))
    if batch or not resume:
        destination.quarantine(
            "backfill",
            invalid_requests=invalid_requests(tables.requests),
            unreadable_times=unreadable_times(tables.report),
        )

    published: list[RunSummary] = []
    while batch:
        published += publish_windows(tables, batch, destination)
        batch = list(islice(windows, WINDOWS_PER_PASS))
    return published


def read_windows(destination: Destination) -> DataFrame:
    """Read the records of every completed window, with ``csv_name`` as the first column."""
    names = [
        name
        for name, _ in destination.finished()
        if re.fullmatch(OUTPUT_NAME_PATTERN, name)
    ]
    return destination.read(schemas.CONFLICTS_SCHEMA, names)


def parse_window_from_name() -> list[Column]:
    """Extract the window start and end dates from the ``csv_name`` column."""
    return [
        regexp_extract("csv_name", OUTPUT_NAME_PATTERN, group).cast("date").alias(name)
        for group, name in enumerate(WINDOW_COLUMNS, start=1)
    ]


def read_published_conflicts(destination: Destination) -> DataFrame:
    """Return the ``read_windows`` rows with ``csv_name`` replaced by the start and end dates."""
    return read_windows(destination).select(
        *parse_window_from_name(), *CONFLICT_COLUMNS
    )


def reconcile_backfill(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Publish a result and a summary for every requested window, and return the summaries."""
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    run_backfill(tables, output, resume)
    csv_name = format_output_name(*map(col, WINDOW_COLUMNS))
    windows = get_requested_windows(tables.requests).withColumn("csv_name", csv_name)
    summaries = windows.join(output.read_summaries(), "csv_name")
    return summaries.select(*WINDOW_COLUMNS, "csv_name", "output_length")


def republish_window(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = SECOND_QUARTER[1],
    destination: str | None = None,
    rules: SelectionRules = ONLY_CANCELED,
    published: Sequence[DateWindow] = SECOND_QUARTER,
) -> DataFrame:
    """Rerun one window with different rules, overwriting only its output and summary.

    Any ``published`` windows missing from the destination are first published with the default
    rules. Returns every record in the destination, with its ``csv_name``.
    """
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    if missing := [
        candidate for candidate in published if not output.summary(candidate.csv_name)
    ]:
        publish_windows(tables, missing, output)
    run_reconciliation(
        tables.report, tables.orders, tables.items, window, output, rules
    )
    return read_windows(output)
