"""Steps that build, count and publish the reconciliation result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipstop import schemas
from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.functions.columns import or_zero
from shipstop.operators.ordering import number_rows
from shipstop.plans.diagnostics.keys import key_balance
from shipstop.plans.lines import conflicts, match_lines, with_order_no, typed_lines
from shipstop.plans.reconciliation.backfill import read_windows
from shipstop.plans.reconciliation.job import INDEX_ORDER, run_reconciliation
from shipstop.sinks.csv_files import write_csv
from shipstop.sinks.destination import Destination
from shipstop.sources.csv_files import read_report_files
from shipstop.sources.tables import Tables

REVERSED_WINDOW = DateWindow(DEFAULT_WINDOW.end, DEFAULT_WINDOW.start)


def all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join warehouse lines to order items on the join key, without date or status filters."""
    tables = Tables(spark, data_dir)
    orders = with_order_no(tables.orders)
    return match_lines(typed_lines(tables.report), orders, tables.items, "status")


def conflict_count(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the records a run would publish without building them."""
    key_counts = key_balance(spark, data_dir, window)
    return key_counts.agg(or_zero(F.sum("result_rows")).alias("output_length"))


def indexed_conflicts(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return a window's conflicts with a contiguous 0-based index, without publishing them."""
    tables = Tables(spark, data_dir)
    conflicts_df = conflicts(tables.report, tables.orders, tables.items, window)
    return number_rows(conflicts_df, INDEX_ORDER, "index")


def export_report(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the report to CSV with its original header and read it back."""
    export_dir = Destination(spark, destination).path("open_report.csv")
    write_csv(Tables(spark, data_dir).report.toDF(*schemas.REPORT_TITLES), export_dir)
    return read_report_files(spark, export_dir)


def published_records(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
) -> DataFrame:
    """Publish a window and return all records in the destination, tagged by output name."""
    return read_windows(_publish(spark, data_dir, window, destination))


def published_summary(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
) -> DataFrame:
    """Publish a window and return its stored summary."""
    return _publish(spark, data_dir, window, destination).read_summaries(
        [window.csv_name]
    )


def empty_result(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish an empty window to show the header and summary that consumers receive."""
    output = _publish(spark, data_dir, REVERSED_WINDOW, destination)
    return output.reopen(schemas.CONFLICTS_SCHEMA, REVERSED_WINDOW.csv_name)


def _publish(
    spark: SparkSession, data_dir: str, window: DateWindow, destination: str | None
) -> Destination:
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    run_reconciliation(tables.report, tables.orders, tables.items, window, output)
    return output
