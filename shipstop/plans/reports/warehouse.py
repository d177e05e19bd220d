"""Filter, sort, paginate and project the warehouse report using its original column headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shipstop.functions.columns import evaluate_once, named
from shipstop.functions.csv_text import first_record, record_equals
from shipstop.functions.dates import parse_due_time
from shipstop.operators.csv_records import (
    get_malformed_records,
    parse_records,
    explode_raw_records,
    get_valid_records,
)
from shipstop.operators.ordering import Order, desc, number_rows, to_sort_keys
from shipstop.operators.paging import LAST_PAGE, take_pages
from shipstop.schemas import (
    DUE_TITLE,
    LINE_RENAMES,
    REPORT_COLUMNS,
    REPORT_HEADERS,
    REPORT_TITLES,
)
from shipstop.sinks.destination import Destination
from shipstop.sources.csv_files import scan_report_files
from shipstop.sources.paged_report import PageFetcher, fetch_pages
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

KEY_AND_DUE_COLUMNS = ("Sales order no.", "Requested delivery date", "Item code")
DEFAULT_PREDICATE = """
    `Requested delivery date` BETWEEN TIMESTAMP_NTZ '2021-05-01' AND TIMESTAMP_NTZ '2021-07-31'
    AND `Item code` BETWEEN 'CL-' AND 'HM-5'
"""
SORT_BY_PRODUCT = (
    "Item code",
    desc("Requested delivery date"),
    "Sales order no.",
    "Item_Name",
)
SORT_BY_DUE_DESC = (
    desc("Requested delivery date"),
    "Sales order no.",
    "Item code",
    "Item_Name",
)


def with_report_titles(report: DataFrame) -> DataFrame:
    """Rename the raw table's columns to the report headers and parse the due timestamp."""
    field_to_title = {field: title for title, field in REPORT_COLUMNS.items()}
    return _parse_time_columns(report.withColumnsRenamed(field_to_title), [DUE_TITLE])


def query_report(
    report: DataFrame,
    columns: Sequence[str] | None = None,
    predicate: Column | str | None = None,
    sort: Order = (),
    page_num: int = 1,
    page_size: int = 0,
) -> DataFrame:
    """Filter, sort, paginate and project a report, in that order. Each step is optional.

    Column names are treated literally, including spaces and dots. ``predicate`` is a Column or a
    Spark SQL expression. A ``page_size`` of 0 puts all rows on page 1.
    """
    df = report if predicate is None else report.where(predicate)
    if (page_num, page_size) != (1, 0):
        df = take_pages(df, sort, [page_num], page_size).orderBy("row_in_page")
    elif sort:
        df = df.orderBy(*[key.column() for key in to_sort_keys(sort)])
    return df.select(*map(named, columns or report.columns))


def fetch_records(
    report_pulls: DataFrame,
    report_name: str,
    fetcher: PageFetcher,
    columns: Sequence[str],
    predicate: str | None,
    layout: Sequence[str] = REPORT_TITLES,
    connections: int | None = None,
    **options: object,
) -> DataFrame:
    """Fetch every page once and materialize the parsed records, including malformed ones.

    ``report_pulls`` has a ``page_count`` for each site or other scope; see ``fetch_pages``. The
    fetcher also receives ``report_name``, ``columns``, ``predicate`` and any ``options``, such as
    sort order and page size. The service may ignore the projection, so a page is parsed with
    ``columns`` if its header matches them exactly, and with ``layout`` otherwise.
    """
    request = {
        "report_name": report_name,
        "columns": tuple(columns),
        "predicate": predicate,
    }
    pages = fetch_pages(report_pulls, fetcher, {**request, **options}, connections)
    alias_maps = [dict(zip(REPORT_TITLES, header)) for header in REPORT_HEADERS]
    headers = [
        [aliases.get(title, title) for title in columns] for aliases in alias_maps
    ]
    header_matches = record_equals(first_record(col("detail")), *headers)
    page_layout = when(col("_as_asked"), lit(list(columns))).otherwise(
        lit(list(layout))
    )
    records = explode_raw_records(
        pages.withColumn("_as_asked", header_matches), "detail"
    )
    return materialize(parse_records(records, layout, page_layout).drop("_as_asked"))


def read_report(
    report_pulls: DataFrame,
    report_name: str,
    fetcher: PageFetcher,
    columns: Sequence[str] | None = None,
    predicate: str | None = None,
    layout: Sequence[str] = REPORT_TITLES,
    time_columns: Sequence[str] = (DUE_TITLE,),
    destination: str | None = None,
    **options: object,
) -> DataFrame:
    """Read a named report from the report service, fetching pages in parallel.

    The projection and predicate are pushed down (see ``fetch_records``) and always reapplied in
    Spark, so columns referenced by the predicate are requested even if they are not selected.
    Records that do not match their page's layout are quarantined in ``destination``.
    """
    columns = list(columns or layout)
    lineage_cols = [*report_pulls.drop("page_count").columns, "page_num"]
    predicate_cols = [
        title for title in layout if title.lower() in (predicate or "").lower()
    ]
    fetch_cols = list(dict.fromkeys(columns + predicate_cols))
    records = fetch_records(
        report_pulls, report_name, fetcher, fetch_cols, predicate, layout, **options
    )
    output = Destination(report_pulls.sparkSession, destination)
    output.quarantine(
        "fetched_report",
        malformed_records=get_malformed_records(records, *lineage_cols),
    )
    parsed_df = _parse_time_columns(get_valid_records(records), time_columns)
    return query_report(parsed_df, lineage_cols + columns, predicate)


def load_report_files(
    spark: SparkSession, folder: str, destination: Destination
) -> DataFrame:
    """Load a directory of saved reports, tagging each row with its source ``file``.

    Files with an unexpected header and malformed records are recorded in quarantine tables.
    """
    scan = scan_report_files(spark, folder)
    destination.quarantine(
        "report_files",
        rejected_files=scan.rejected_files,
        malformed_records=scan.malformed_records,
    )
    return scan.rows


def report_filter(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = KEY_AND_DUE_COLUMNS,
    predicate: Column | str | None = DEFAULT_PREDICATE,
) -> DataFrame:
    """Filter the report by ``predicate`` and select ``columns``."""
    report = with_report_titles(Tables(spark, data_dir).report)
    return query_report(report, columns, predicate).withColumnsRenamed(LINE_RENAMES)


def report_sort(
    spark: SparkSession, data_dir: str, sort: Order = SORT_BY_PRODUCT
) -> DataFrame:
    """Assign 1-based row numbers to the full report in ``sort`` order."""
    report = with_report_titles(Tables(spark, data_dir).report)
    numbered_df = number_rows(report, sort, "row_no", start=1).withColumnsRenamed(
        LINE_RENAMES
    )
    return numbered_df.select("row_no", "sku", "requested_ts", "order_no", "item_name")


def report_page(
    spark: SparkSession,
    data_dir: str,
    sort: Order = SORT_BY_DUE_DESC,
    pages: Sequence[int] = (1, 4, LAST_PAGE),
    page_size: int = 100,
) -> DataFrame:
    """Return the requested pages of the sorted report. A page size of 0 means all rows."""
    report = with_report_titles(Tables(spark, data_dir).report)
    df = take_pages(report, sort, pages, page_size).withColumnsRenamed(LINE_RENAMES)
    row_in_page = col("row_in_page").cast("int")
    return df.select(
        "page_num", row_in_page, "requested_ts", "order_no", "sku", "item_name"
    )


def _parse_time_columns(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    for column in columns:
        report = report.withColumn(column, evaluate_once(parse_due_time(named(column))))
    return report
