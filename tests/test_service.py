"""End-to-end reconciliation tests against a stub report service with synthetic records."""

import pytest
from pyspark.errors import PythonException

from shipstop.plans.reconciliation.job import reconcile_from_service
from shipstop.schemas import REPORT_TITLES
from shipstop.sinks.destination import Destination
from tests.datasets import MARCH, at
from tests.support import assert_rows, make_df, rows

DUE = at("2021-03-05 09:07:00")
REQUEST = {
    "report_name": "Outstanding sales orders",
    "columns": REPORT_TITLES,
    "predicate": "`Requested delivery date` BETWEEN TIMESTAMP_NTZ '2021-03-01'"
    " AND TIMESTAMP_NTZ '2021-03-31 00:00:00'",
}


@pytest.mark.parametrize("service_filters", [True, False])
def test_fetched_lines_are_reconciled_and_published(
    spark, edge_dir, tmp_path, service_filters
):
    def fetch(page_num, **request):
        if request != REQUEST:
            raise ValueError(request)
        nonmatching = ["1002,'1/4/2021 0:0:0',Too late,A", "1003,soon,Unreadable,A"]
        records = [
            "1001,'5/3/2021 9:7:0',Mug,A",
            "cut,short",
            *([] if service_filters else nonmatching),
        ]
        return "\n".join([",".join(request["columns"]), *records])

    result = reconcile_from_service(
        spark, edge_dir, "2021-3-1", "2021-3-31", fetch, str(tmp_path)
    )
    assert rows(result) == [("1001", DUE, "Mug", "A", DUE.date(), 1, 1)]
    assert Destination(spark, str(tmp_path)).finished() == [(MARCH.csv_name, 1)]

    def read_quarantine(reason):
        return spark.read.parquet(
            str(tmp_path / "quarantine" / MARCH.csv_name / reason)
        )

    assert_rows(read_quarantine("malformed_records"), [(1, 2, "cut,short")])
    expected_unparseable = (
        [] if service_filters else [("1003", "soon", "Unreadable", "A")]
    )
    assert_rows(read_quarantine("unreadable_times"), expected_unparseable)


def test_invalid_date_or_missing_page_publishes_nothing(spark, edge_dir, tmp_path):
    def fetch(page_num, **_):
        return "header\n1001,'5/3/2021 9:7:0',Mug,A" if page_num == 1 else None

    def run_job(end_date):
        readings = make_df(spark, "page_count int", [(2,)])
        reconcile_from_service(
            spark, edge_dir, "2021-3-1", end_date, fetch, str(tmp_path), readings
        )

    with pytest.raises(ValueError, match="2021-3-32"):
        run_job("2021-3-32")
    with pytest.raises(PythonException, match="for page"):
        run_job("2021-3-31")
    assert list(tmp_path.iterdir()) == []
