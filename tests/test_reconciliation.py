"""Tests for the reconciliation rules and the outputs a run writes to its destination."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shipstop import jobs, schemas, storage
from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.plans.lines import CONFLICT_COLUMNS, SelectionRules, conflicts
from shipstop.plans.reconciliation.job import UnreadableTimeError, reconcile_files
from shipstop.sinks.csv_files import write_csv
from shipstop.sinks.destination import Destination
from shipstop.sources.tables import Tables
from tests.datasets import (
    SPECIAL_CHARS_NAME,
    MARCH,
    add_file,
    at,
    edge_case_tables,
    write_tables,
)
from tests.support import assert_rows, rows

MARCH_NAME = "Open + Refunded 2021-03-01 - 2021-03-31.csv"
MARCH_CONFLICTS = [
    (number, at(due), name, sku, at(due).date(), quantity)
    for number, due, name, sku, quantity in [
        ("001010", "2021-03-10 12:00:00", "Leading zeros", "007", 4),
        ("1001", "2021-03-05 09:07:00", "Plain match", "A", 1),
        ("1002", "2021-03-01 00:00:00", "Start bound", "A", 2),
        ("1003", "2021-03-31 00:00:00", "End bound", "A", 3),
        ("1009", "2021-03-10 12:00:00", "Duplicate key", "A", 1),
        ("1009", "2021-03-10 12:00:00", "Duplicate key", "A", 1),
        ("1009", "2021-03-10 12:00:00", "Duplicate key", "A", 2),
        ("1009", "2021-03-10 12:00:00", "Duplicate key", "A", 2),
        ("1013", "2021-03-05 09:07:00", SPECIAL_CHARS_NAME, "NA", 2),
    ]
]


def find(spark, data_dir, window, rules=SelectionRules()):
    tables = Tables(spark, data_dir)
    return conflicts(tables.report, tables.orders, tables.items, window, rules)


def headers(directory) -> set[str]:
    return {file.read_text().splitlines()[0] for file in directory.glob("*.csv")}


def test_reconcile_publishes_conflicts_summary_and_quarantine(
    spark, edge_dir, tmp_path
):
    result = jobs.reconcile(spark, edge_dir, "2021-3-1", "2021-03-31", str(tmp_path))

    assert_rows(result, MARCH_CONFLICTS)
    assert headers(tmp_path / MARCH_NAME) == {",".join(CONFLICT_COLUMNS)}
    (summary_file,) = (tmp_path / "summaries").glob("*.json")
    assert json.loads(summary_file.read_text()) == {
        "csv_name": MARCH_NAME,
        "output_length": 9,
    }
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine" / MARCH_NAME / "unreadable_times")
    )
    assert rows(quarantine_df) == [("1015", None, "Null date", "A")]


@pytest.mark.parametrize(
    ("rules", "added"),
    [
        (SelectionRules(whole_end_day=True), "1004"),
        (SelectionRules(lenient_status=True), "1014"),
        (SelectionRules(created_from=date(2021, 2, 28)), "1006"),
    ],
)
def test_each_relaxed_rule_adds_expected_conflict(spark, edge_dir, rules, added):
    order_numbers = find(spark, edge_dir, MARCH, rules).select("order_no")
    assert_rows(
        order_numbers, [conflict[:1] for conflict in MARCH_CONFLICTS] + [(added,)]
    )


@given(
    st.dates(date(2021, 1, 1), date(2021, 4, 1)),
    st.integers(60, 150),
    st.integers(0, 60),
)
def test_widening_window_never_removes_conflicts(
    spark, messy_dir, start, days, margin_days
):
    end = start + timedelta(days)
    margin = timedelta(margin_days)
    narrow_counts = Counter(rows(find(spark, messy_dir, DateWindow(start, end))))
    assert narrow_counts <= Counter(
        rows(find(spark, messy_dir, DateWindow(start - margin, end + margin)))
    )


def test_integer_order_numbers_join_as_unpadded_strings(spark, edge_dir):
    tables = Tables(spark, edge_dir)

    def reconcile_with_key_type(data_type):
        orders = tables.orders.withColumn(
            "increment_id", col("increment_id").cast(data_type)
        )
        return conflicts(tables.report, orders, tables.items, MARCH)

    assert_rows(reconcile_with_key_type("bigint"), MARCH_CONFLICTS[1:])
    with pytest.raises(TypeError, match="increment_id"):
        reconcile_with_key_type("double")


def test_reversed_window_publishes_header_only_csv(spark, edge_dir, tmp_path):
    window = DateWindow(MARCH.end, MARCH.start)
    result = jobs.reconcile(spark, edge_dir, window.start, window.end, str(tmp_path))

    assert (result.columns, result.count()) == (CONFLICT_COLUMNS, 0)
    assert headers(tmp_path / window.csv_name) == {",".join(CONFLICT_COLUMNS)}
    assert Destination(spark, str(tmp_path)).finished() == [(window.csv_name, 0)]


def test_invalid_date_fails_before_any_write(spark, edge_dir, tmp_path):
    with pytest.raises(ValueError, match="2021-02-30"):
        jobs.reconcile(spark, edge_dir, "2021-02-01", "2021-02-30", str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_strict_mode_allows_null_but_rejects_unparseable_timestamps(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", edge_case_tables())
    output_dir = str(tmp_path / "out")
    jobs.reconcile(spark, data_dir, MARCH.start, MARCH.end, output_dir, strict=True)

    add_file(
        tmp_path / "in", "open_report", [("1001", "'31/02/2021 00:00:00'", "Mug", "A")]
    )
    with pytest.raises(UnreadableTimeError, match="31/02/2021"):
        jobs.reconcile(spark, data_dir, MARCH.start, MARCH.end, output_dir, strict=True)
    assert_rows(
        Destination(spark, output_dir).reopen(schemas.CONFLICTS_SCHEMA, MARCH_NAME),
        MARCH_CONFLICTS,
    )


def test_reconcile_files_returns_stored_summary(spark, edge_dir, tmp_path):
    report = Tables(spark, edge_dir).report
    report_dir = str(tmp_path / "report")

    write_csv(report.toDF(*reversed(schemas.REPORT_TITLES)), report_dir)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reconcile_files(
            spark, edge_dir, report_dir, MARCH.start, MARCH.end, str(tmp_path / "out")
        )
    assert Destination(spark, str(tmp_path / "out")).finished() == []

    write_csv(report.toDF(*schemas.REPORT_TITLES), report_dir)
    summary = reconcile_files(
        spark, edge_dir, report_dir, MARCH.start, MARCH.end, str(tmp_path / "out")
    )
    assert rows(summary) == [(MARCH_NAME, 9)]


def test_reconciles_only_latest_complete_pull_per_site(spark, tmp_path):
    def make_page(*order_numbers):
        return "header\n" + "".join(
            f"{n},'10/03/2021 12:00:00',Mug,A\n" for n in order_numbers
        )

    first_ts = at("2021-04-01")
    second_ts = at("2021-04-08")
    third_ts = at("2021-04-15")
    # Synthetic responses: a retry, a malformed page, an incomplete pull and an always-failing site.
    responses = [
        (1, 1, first_ts, 1, 50, 1, 0, 1, make_page(1001)),
        (2, 1, second_ts, 1, 50, 1, 0, 1, make_page(1002)),
        (
            3,
            1,
            second_ts,
            1,
            50,
            1,
            0,
            3,
            make_page(1003) + "1004,soon,Mug,A\ncut,short",
        ),
        (4, 1, second_ts, 1, 50, 1, -1, None, make_page(1005)),
        (5, 1, third_ts, 1, 50, 2, 0, 2, make_page(1005)),
        (6, 2, third_ts, 1, 50, 1, None, None, None),
    ]
    data_dir = write_tables(
        tmp_path / "in", {**edge_case_tables(), "report_responses": responses}
    )
    result = jobs.reconcile_responses(spark, data_dir, MARCH, str(tmp_path / "out"))

    def read_quarantine(reason):
        path = tmp_path / "out" / "by_site" / "quarantine" / MARCH_NAME / reason
        return rows(spark.read.parquet(str(path)))

    assert rows(result.select("site_id", "order_no")) == [(1, "1003")]
    assert read_quarantine("sites_without_complete_pull") == [(2,)]
    assert read_quarantine("malformed_records") == [(1, 3, 3, "cut,short")]
    assert read_quarantine("unreadable_times") == [(1, "1004", "soon", "Mug", "A")]


def test_delta_run_returns_only_changes_since_previous_run(spark, edge_dir, tmp_path):
    def run_delta(rules):
        result = jobs.reconcile_delta(spark, edge_dir, MARCH, str(tmp_path), rules)
        return result.select("order_no", "rows_before", "rows_after")

    initial_changes = [
        (conflict[0], 0, n) for conflict, n in Counter(MARCH_CONFLICTS).items()
    ]
    assert_rows(
        run_delta(SelectionRules(whole_end_day=True)),
        [*initial_changes, ("1004", 0, 1)],
    )
    assert_rows(
        run_delta(SelectionRules(lenient_status=True)), [("1004", 1, 0), ("1014", 0, 1)]
    )
    assert_rows(run_delta(SelectionRules(lenient_status=True)), [])
    assert Destination(spark, str(tmp_path)).summary(MARCH_NAME).output_length == 10


@pytest.mark.parametrize("stopped_at", ["Changes to Open", "Open"])
def test_interrupted_delta_run_loses_no_changes(
    spark, edge_dir, tmp_path, monkeypatch, stopped_at
):
    jobs.reconcile_delta(
        spark, edge_dir, MARCH, str(tmp_path), SelectionRules(whole_end_day=True)
    )
    original_write_text = storage.write_text

    def fail_on_summary_write(session, file, text):
        if f"/summaries/{stopped_at}" in file:
            raise InterruptedError("stopped")
        original_write_text(session, file, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", fail_on_summary_write)
        jobs.reconcile_delta(spark, edge_dir, MARCH, str(tmp_path))
    changes = jobs.reconcile_delta(spark, edge_dir, MARCH, str(tmp_path))
    assert_rows(
        changes.select("order_no", "rows_before", "rows_after"), [("1004", 1, 0)]
    )


def test_indexed_export_uses_report_headers(spark, edge_dir, tmp_path):
    for _ in range(2):
        result = jobs.reconcile_indexed_export(spark, edge_dir, MARCH, str(tmp_path))

    assert_rows(
        result, [(index, *conflict) for index, conflict in enumerate(MARCH_CONFLICTS)]
    )
    assert headers(tmp_path / "indexed" / MARCH_NAME) == {
        "index,order_no,Requested delivery date,Item_Name,sku,Requested date,item_qty_refunded"
    }


def test_every_report_row_is_valid_or_quarantined(spark, messy_dir, tmp_path):
    for _ in range(2):
        quarantine_df = jobs.report_validation(spark, messy_dir, str(tmp_path))

    valid_df = spark.read.parquet(str(tmp_path / "usable_lines"))
    assert valid_df.where("requested_ts IS NULL").isEmpty()
    assert (
        valid_df.count() + quarantine_df.count()
        == Tables(spark, messy_dir).report.count()
    )


def test_diagnostics_match_reconciliation_result(spark, messy_dir):
    expected = rows(find(spark, messy_dir, DEFAULT_WINDOW))
    widened_df = jobs.reconcile_widened(spark, messy_dir)
    unflagged_df = widened_df.where(
        "NOT (needs_end_day OR needs_lookback OR needs_lenient_status)"
    )

    assert_rows(unflagged_df.select(CONFLICT_COLUMNS), expected)
    assert rows(jobs.key_balance(spark, messy_dir).agg(F.sum("result_rows"))) == [
        (len(expected),)
    ]
