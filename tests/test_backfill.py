"""Test backfilling multiple date windows and resuming interrupted runs."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from shipstop import jobs, schemas
from shipstop.date_window import DateWindow
from shipstop.plans.lines import SelectionRules, conflicts
from shipstop.plans.reconciliation import backfill
from shipstop.plans.reconciliation.register import build_published_register
from shipstop.sinks.csv_files import write_csv
from shipstop.sinks.destination import Destination
from shipstop.sources.tables import Tables
from tests.datasets import MARCH, at, edge_case_tables, write_tables
from tests.support import assert_rows, file_states, make_df, rows

EARLY_MARCH = DateWindow.parse("2021-02-28", "2021-03-06")
WINDOWS = [MARCH, EARLY_MARCH, DateWindow(MARCH.end, MARCH.start)]


@pytest.fixture
def tables(spark, tmp_path):
    date_ranges = [(str(window.start), str(window.end)) for window in WINDOWS]
    date_ranges += [("2021-3-1", "2021-3-31"), ("today", None)]
    requests = [
        (run_id, *dates, at("2021-04-01")) for run_id, dates in enumerate(date_ranges)
    ]
    data_dir = write_tables(
        tmp_path / "in", {**edge_case_tables(), "run_requests": requests}
    )
    return Tables(spark, data_dir)


@pytest.fixture
def destination(spark, tmp_path):
    return Destination(spark, str(tmp_path / "out"))


def reconcile_each_window(tables, windows) -> list[tuple]:
    return [
        (window.start, window.end, *conflict)
        for window in windows
        for conflict in rows(
            conflicts(tables.report, tables.orders, tables.items, window)
        )
    ]


@pytest.mark.parametrize("per_pass", [2, 1000])
def test_backfill_matches_per_window_runs(
    spark, tables, destination, monkeypatch, per_pass
):
    monkeypatch.setattr(backfill, "WINDOWS_PER_PASS", per_pass)
    summaries = backfill.run_backfill(tables, destination)

    assert sorted(summaries) == sorted(
        (w.csv_name, len(reconcile_each_window(tables, [w]))) for w in WINDOWS
    )
    assert_rows(
        backfill.read_published_conflicts(destination),
        reconcile_each_window(tables, WINDOWS),
    )
    invalid_df = spark.read.parquet(
        destination.path("quarantine", "backfill", "invalid_requests")
    )
    assert rows(invalid_df.select("run_id", "start_date")) == [(4, "today")]


def test_empty_window_writes_header_without_spark_write_job(spark, tables, destination):
    def read_part_files(name):
        return [
            part.read_bytes()
            for part in Path(destination.path(name)).glob("part-*.csv")
        ]

    destination.publish(
        make_df(spark, schemas.CONFLICTS_SCHEMA, []), "written by a job.csv"
    )
    destination.publish = Mock(wraps=destination.publish)
    *_, empty_summary = backfill.publish_windows(tables, WINDOWS, destination)

    assert destination.publish.call_count == 2
    assert destination.summary(empty_summary.csv_name).output_length == 0
    assert (
        read_part_files(empty_summary.csv_name)
        == read_part_files("written by a job.csv")
        != []
    )


def test_resume_processes_only_incomplete_windows(tables, destination):
    backfill.publish_windows(tables, [MARCH], destination)
    # Simulate an interrupted run that wrote records for EARLY_MARCH but no summary.
    stale_df = destination.reopen(schemas.CONFLICTS_SCHEMA, MARCH.csv_name)
    write_csv(stale_df, destination.path(EARLY_MARCH.csv_name))
    completed_files = file_states(destination.path(MARCH.csv_name))
    assert_rows(
        backfill.read_published_conflicts(destination),
        reconcile_each_window(tables, [MARCH]),
    )

    assert len(backfill.run_backfill(tables, destination, resume=True)) == 2
    assert file_states(destination.path(MARCH.csv_name)) == completed_files
    assert_rows(
        backfill.read_published_conflicts(destination),
        reconcile_each_window(tables, WINDOWS),
    )

    all_files = file_states(destination.uri)
    assert backfill.run_backfill(tables, destination, resume=True) == []
    assert file_states(destination.uri) == all_files


def test_republish_overwrites_only_target_window(spark, edge_dir, tables, destination):
    backfill.publish_windows(tables, WINDOWS, destination)
    other_files = file_states(destination.path(EARLY_MARCH.csv_name))

    rules = SelectionRules(statuses=("canceled",))
    result_df = jobs.republish_window(
        spark, edge_dir, MARCH, destination.uri, rules, WINDOWS
    )

    assert rows(
        result_df.where(result_df.csv_name == MARCH.csv_name).select("order_no")
    ) == [("1001",)]
    assert destination.summary(MARCH.csv_name).output_length == 1
    assert file_states(destination.path(EARLY_MARCH.csv_name)) == other_files


def test_output_layouts_share_destination_without_collisions(
    spark, edge_dir, destination
):
    jobs.reconcile_indexed_export(spark, edge_dir, MARCH, destination.uri)
    jobs.reconcile_responses(spark, edge_dir, MARCH, destination.uri)
    assert destination.summary(MARCH.csv_name) is None

    result_df = jobs.republish_window(
        spark, edge_dir, MARCH, destination.uri, SelectionRules(), []
    )
    export_summary = destination.section("indexed").summary(MARCH.csv_name)
    assert result_df.count() == export_summary.output_length > 0


def test_register_excludes_incomplete_outputs_and_row_count_mismatches(
    spark, destination
):
    def publish(day, *order_numbers):
        records = [(order_no, None, None, "A", None, 1) for order_no in order_numbers]
        name = DateWindow.parse(f"2021-3-{day}", MARCH.end).csv_name
        return destination.publish(
            make_df(spark, schemas.CONFLICTS_SCHEMA, records), name
        ).csv_name

    publish(2, "1", "1", "2", "")
    publish(1, "1")
    publish(5)
    tampered_name = publish(3, "2", "3")
    incomplete_name = EARLY_MARCH.csv_name
    for name in (tampered_name, incomplete_name):
        write_csv(
            destination.reopen(schemas.CONFLICTS_SCHEMA, MARCH.csv_name),
            destination.path(name),
        )

    for _ in range(2):
        register_df = build_published_register(spark, destination.uri).drop("first_end")
        assert_rows(
            register_df,
            [("1", "A", 2, 3, 1, MARCH.start), ("2", "A", 1, 1, 0, date(2021, 3, 2))],
        )
    excluded_df = spark.read.parquet(
        destination.path("quarantine", "register", "outputs_left_out")
    )
    assert_rows(excluded_df, [(tampered_name, 2, 1), (incomplete_name, None, None)])
