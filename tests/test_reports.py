"""Tests for warehouse report queries, paginated fetching and parameterized statements."""

import pytest
from pyspark.errors import PythonException

from shipstop.functions.columns import named
from shipstop.jobs import report_filter
from shipstop.operators.ordering import desc
from shipstop.plans.reports.warehouse import (
    query_report,
    read_report,
    with_report_titles,
)
from shipstop.sources.tables import Tables
from tests.datasets import at
from tests.support import assert_rows, make_df, rows

NUMBER = "Sales order no."
MARCH_CLOSED = {"start": "2021-3-1", "end": "2021-3-31", "status": "closed"}


@pytest.fixture
def report(spark, edge_dir):
    return with_report_titles(Tables(spark, edge_dir).report)


@pytest.fixture
def readings(spark):
    return make_df(
        spark, "site bigint, page_count int", [(1, 3), (2, 1), (3, 0), (4, None)]
    )


def test_query_report_filters_sorts_paginates_and_projects(report):
    def get_order_numbers(**pagination):
        page = query_report(
            report, [NUMBER], named("Item code") != "A", [desc(NUMBER)], **pagination
        )
        return [order_no for (order_no,) in rows(page)]

    assert get_order_numbers() == ["1013", "1012", "001010"]
    assert get_order_numbers(page_num=1, page_size=2) == ["1013", "1012"]
    assert get_order_numbers(page_num=2, page_size=2) == ["001010"]
    assert get_order_numbers(page_num=3, page_size=2) == []


def test_report_filter_without_predicate_returns_all_rows(spark, edge_dir, report):
    result = report_filter(spark, edge_dir, ["Item code", NUMBER], predicate=None)
    assert (result.columns, result.count()) == (["sku", "order_no"], report.count())


def test_read_report_fetches_every_page_with_request_parameters(readings):
    columns = (NUMBER, "Requested delivery date")
    predicate = "`Item code` = 'A'"

    def fetch(site, page_num, **request):
        expected_columns = (*columns, "Item code")
        if request != {
            "report_name": "Open",
            "columns": expected_columns,
            "predicate": predicate,
        }:
            raise ValueError(request)
        return f"header\n{site}-{page_num},'1/3/2021 0:0:0',Mug,A\nother,,Jug,B\ncut,short\n"

    result = read_report(readings, "Open", fetch, columns, predicate)
    pages = [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert_rows(
        result,
        [(site, page, f"{site}-{page}", at("2021-03-01")) for site, page in pages],
    )


def test_read_report_accepts_pages_with_only_requested_columns(
    spark, readings, tmp_path
):
    def fetch(page_num, columns, **_):
        if page_num == 2:
            return "header\n2,,Mug,A\n"
        values = {NUMBER: str(page_num), "Item_Name": "Mug", "Item code": "A"}
        header = ",".join(columns).replace("_", " ")
        return f"\ufeff{header}\r\n{','.join(map(values.get, columns))}\r\ncut short"

    result = read_report(
        readings.where("site = 1"),
        "Open",
        fetch,
        ["Item_Name", NUMBER],
        "`Item code` = 'A'",
        destination=str(tmp_path),
    )
    assert_rows(result, [(1, page, "Mug", str(page)) for page in (1, 2, 3)])
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine/fetched_report/malformed_records")
    )
    assert_rows(quarantine_df, [(1, page, 2, "cut short") for page in (1, 3)])


def test_read_report_forwards_options_and_limits_partitions_to_connections(readings):
    def fetch(sort, page_size, **_):
        return f"header\n{sort}/{page_size},,,\n"

    result = read_report(
        readings, "Open", fetch, [NUMBER], connections=2, sort="code", page_size=9
    )
    assert result.rdd.getNumPartitions() == 2
    assert rows(result.select(named(NUMBER))) == [("code/9",)] * 4


def test_read_report_supports_custom_layout(readings):
    result = read_report(
        readings.where("site = 2"),
        "Stock",
        lambda **_: "Bin,On hand\nA1,4\n",
        layout=["Bin", "On hand"],
        time_columns=[],
    )
    assert rows(result) == [(2, 1, "A1", "4")]


@pytest.mark.parametrize("failure", ["raises", "returns nothing"])
def test_read_report_raises_when_page_fetch_fails(readings, failure):
    def fetch(page_num, **_):
        if page_num == 3 and failure == "raises":
            raise TimeoutError("no answer for page 3")
        return None if page_num == 3 else "header\n"

    with pytest.raises(PythonException, match="for page"):
        read_report(readings, "Open", fetch).collect()
