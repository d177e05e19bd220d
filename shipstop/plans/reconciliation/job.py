"""Reconcile a single date window and publish the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shipstop import schemas
from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.operators.csv_records import get_malformed_records, get_valid_records
from shipstop.operators.ordering import number_rows
from shipstop.plans.lines import (
    DEFAULT_RULES,
    JOIN_KEY,
    SelectionRules,
    get_cancelled_orders,
    conflicts,
    get_due_lines,
    join_items,
    unreadable_times,
)
from shipstop.plans.reports.warehouse import fetch_records
from shipstop.session import run_concurrently
from shipstop.sinks.destination import Destination, RunSummary
from shipstop.sources.csv_files import read_report_files
from shipstop.sources.paged_report import PageFetcher
from shipstop.sources.responses import (
    PULL_KEY,
    get_latest_complete_pulls,
    parse_page_records,
)
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

# The report service's name for the report of unshipped lines.
OPEN_LINES_REPORT = "Outstanding sales orders"

# Header of the seven-column layout, for consumers that expect the report's original column names.
INDEXED_HEADER = (
    "index",
    "order_no",
    "Requested delivery date",
    "Item_Name",
    "sku",
    "Requested date",
    "item_qty_refunded",
)
INDEX_ORDER = ("order_no", "requested_ts", "item_name", "sku", "item_qty_refunded")


class UnreadableTimeError(ValueError):
    """Raised in strict mode when a non-null due time cannot be parsed."""


def validate_and_find_conflicts(
    report: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    window: DateWindow,
    destination: Destination,
    rules: SelectionRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Validate the full report and return the conflicts for a window.

    Report rows with a missing or unparseable due time are quarantined. If ``strict`` is set, any
    such row with a non-null value raises ``UnreadableTimeError``.
    """
    result, (quarantined,) = run_concurrently(
        report.sparkSession,
        lambda: conflicts(report, orders, items, window, rules),
        lambda: destination.quarantine(
            window.csv_name, unreadable_times=unreadable_times(report)
        ),
    )
    if strict and (
        example := quarantined.select("requested_delivery_date").dropna().first()
    ):
        raise UnreadableTimeError(
            f"unreadable due times such as {example[0]!r}; see {destination.path('quarantine')}"
        )
    return result


def run_reconciliation(
    report: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    window: DateWindow,
    destination: Destination,
    rules: SelectionRules = DEFAULT_RULES,
    strict: bool = False,
) -> RunSummary:
    """Publish a window's conflicts as CSV with a JSON summary, using inputs from any source.

    If report validation fails, the run stops without modifying the published result.
    """
    result = validate_and_find_conflicts(
        report, orders, items, window, destination, rules, strict
    )
    return destination.publish(result, window.csv_name)


def reconcile(
    spark: SparkSession,
    data_dir: str,
    start: str | date = DEFAULT_WINDOW.start,
    end: str | date = DEFAULT_WINDOW.end,
    destination: str | None = None,
    rules: SelectionRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Publish the open warehouse lines whose order is cancelled or closed.

    The dates are validated before anything is written. Returns the published records.
    """
    window = DateWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    run_reconciliation(
        tables.report, tables.orders, tables.items, window, output, rules, strict
    )
    return output.reopen(schemas.CONFLICTS_SCHEMA, window.csv_name)


def reconcile_files(
    spark: SparkSession,
    data_dir: str,
    report_dir: str,
    start: str | date,
    end: str | date,
    destination: str | None = None,
) -> DataFrame:
    """Reconcile a report exported as CSV files, and return the stored summary for a scheduler.

    An invalid date argument fails the run before anything is written. An invalid header fails it
    before anything is published.
    """
    window = DateWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    report = read_report_files(spark, report_dir)
    summary = run_reconciliation(report, tables.orders, tables.items, window, output)
    return output.read_summaries([summary.csv_name])


def reconcile_from_service(
    spark: SparkSession,
    data_dir: str,
    start: str | date,
    end: str | date,
    fetch_page: PageFetcher,
    destination: str | None = None,
    page_counts: DataFrame | None = None,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch a window's lines from the report service, reconcile them with the shop and publish.

    ``page_counts`` has a ``page_count`` for each site; if omitted, one page is fetched. The dates
    are validated before fetching, and every page is stored before anything is published. Malformed
    records and unparseable due times are quarantined. Returns the published records, each with the
    ``output_length`` from the stored summary.
    """
    window = DateWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    if page_counts is None:
        page_counts = spark.range(1, 2).toDF("page_count")
    end_ts = f"{window.end} {'23:59:59' if rules.whole_end_day else '00:00:00'}"
    bounds = f"TIMESTAMP_NTZ '{window.start}' AND TIMESTAMP_NTZ '{end_ts}'"
    due_filter = f"`{schemas.DUE_TITLE}` BETWEEN {bounds}"
    records = fetch_records(
        page_counts, OPEN_LINES_REPORT, fetch_page, schemas.REPORT_TITLES, due_filter
    )

    lineage_columns = [*page_counts.drop("page_count").columns, "page_num"]
    output.quarantine(
        window.csv_name,
        malformed_records=get_malformed_records(records, *lineage_columns),
    )
    report = get_valid_records(records).withColumnsRenamed(schemas.REPORT_COLUMNS)
    report = report.select(*schemas.REPORT_FIELDS)
    run_reconciliation(report, tables.orders, tables.items, window, output, rules)
    output_length = lit(output.summary(window.csv_name).output_length).cast("bigint")
    return output.reopen(schemas.CONFLICTS_SCHEMA, window.csv_name).withColumn(
        "output_length", output_length
    )


def reconcile_responses(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
) -> DataFrame:
    """Reconcile the report service's raw responses per site and publish the result.

    Uses each site's latest complete pull, since a pull with missing pages would omit lines. Sites
    without a complete pull are quarantined, as are malformed records. The result adds ``site_id``
    to the ``reconcile`` schema, so it is written to the destination's ``by_site`` directory.
    """
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination).section("by_site")
    pulls = materialize(get_latest_complete_pulls(tables.responses).select(PULL_KEY))
    records = materialize(parse_page_records(tables.responses, pulls))
    report = get_valid_records(records).select("site_id", *schemas.REPORT_FIELDS)
    result, _ = run_concurrently(
        spark,
        lambda: validate_and_find_conflicts(
            report, tables.orders, tables.items, window, output
        ),
        lambda: output.quarantine(
            window.csv_name,
            sites_without_complete_pull=pulls.where(col("pulled_at").isNull()).select(
                "site_id"
            ),
            malformed_records=get_malformed_records(records, "site_id", "response_id"),
        ),
    )
    output.publish(result, window.csv_name)
    return output.reopen(f"site_id bigint, {schemas.CONFLICTS_SCHEMA}", window.csv_name)


def reconcile_indexed_export(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
) -> DataFrame:
    """Publish the conflicts in the seven-column layout, with a consecutive zero-based index first.

    Writes to the destination's ``indexed`` directory, separate from the six-column results.
    """
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination).section("indexed")
    conflict_rows = materialize(
        conflicts(tables.report, tables.orders, tables.items, window)
    )
    indexed = number_rows(conflict_rows, INDEX_ORDER, "index")
    output.publish(indexed.toDF(*INDEXED_HEADER), window.csv_name)
    return indexed


def open_lines(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the parsed warehouse lines due in the window, quarantining unparseable due times."""
    report = Tables(spark, data_dir).report
    output = Destination(spark, destination)
    output.quarantine("open_lines", unreadable_times=unreadable_times(report))
    return get_due_lines(report, window, rules)


def cancelled_lines(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the shop lines of cancelled or closed orders created in the window.

    An order without items is kept as one row with a null SKU and quantity.
    """
    tables = Tables(spark, data_dir)
    orders = get_cancelled_orders(tables.orders, window, rules)
    return (
        join_items(orders, tables.items).left().select(*JOIN_KEY, "item_qty_refunded")
    )
