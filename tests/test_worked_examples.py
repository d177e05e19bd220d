"""Job tests with hand-computed results. All inputs are synthetic, some deliberately malformed."""

from datetime import date

import pytest

from shipstop import jobs
from shipstop.plans.reconciliation.variants import WORKLIST_NAME
from shipstop.sinks.destination import Destination
from tests.datasets import MARCH, at, edge_case_tables, write_tables
from tests.support import assert_rows


def june(day):
    return at(f"2021-06-{day:02}")


def make_change(change_id, entity_id, status, operation="update"):
    return (
        change_id,
        operation,
        june(change_id),
        june(change_id),
        entity_id,
        None,
        None,
        status,
    )


def order(entity_id, status, updated_day):
    return entity_id, str(entity_id), june(1), status, june(updated_day), 1, None


def make_response(response_id, site_id, day, *records, page_count=1, result_code=0):
    payload = "\n".join(["header", *records])
    return response_id, site_id, june(day), 1, 0, page_count, result_code, 0, payload


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, *args, **tables):
        return job(spark, write_tables(tmp_path_factory.mktemp("in"), tables), *args)

    return run_job


def test_window_is_stale_if_conflicting_order_changed_after_last_run(run):
    result = run(
        jobs.stale_windows,
        run_requests=[
            (1, "2021-6-1", "2021-6-5", june(6)),
            (2, "2021-06-01", "2021-06-05", june(9)),
            (3, "2021-6-1", "2021-6-6", june(9)),
            (4, "2021-6-2", "2021-6-6", june(3)),
        ],
        open_report=[
            (str(1 + offset), f"'5/6/2021 0:0:{offset}'", None, "A")
            for offset in (0, 0, 1)
        ],
        sales_order=[order(1, "closed", 8), order(2, "canceled", 10)],
        sales_order_item=[(1, "A", None)] * 3 + [(2, "A", None)],
    )
    assert_rows(
        result,
        [
            (date(2021, 6, 1), date(2021, 6, 5), 6, june(9), june(8), False),
            (date(2021, 6, 1), date(2021, 6, 6), 7, june(9), june(10), True),
            (date(2021, 6, 2), date(2021, 6, 6), 0, june(3), None, False),
        ],
    )


def test_site_scorecard_uses_latest_complete_pull(run):
    result = run(
        jobs.site_scorecard,
        report_responses=[
            make_response(1, 7, 5, "1,,,A", "1,,,B", "2,,,A", "3,,,A"),
            make_response(2, 7, 9, "2,,,A", page_count=2),
            make_response(3, 8, 5),
        ],
        sales_order=[
            order(1, "closed", 3),
            order(2, "closed", 6),
            order(3, "pending", 1),
        ],
    )
    assert_rows(
        result, [(7, june(5), 4, 2, 1, 2 * 86_400), (8, june(5), 0, 0, 0, None)]
    )


def test_cancellation_clearance_counts_cleared_and_censored_cases(run):
    result = run(
        jobs.cancellation_clearance,
        report_responses=[
            make_response(1, 7, 1, "1,,,", "2,,,", "3,,,", "4,,,"),
            make_response(2, 7, 2, page_count=2),
            make_response(3, 7, 3, "2,,,", "3,,,", "4,,,"),
            make_response(4, 7, 5, "1,,,", "3,,,", "4,,,"),
        ],
        sales_order=[
            *(order(i, "closed", 1) for i in (1, 2, 3)),
            order(4, "closed", 3),
        ],
    )
    assert_rows(result, [(7, 2, 4, 1, 1, 0.75), (7, 4, 2, 1, 1, 0.375)])


def test_detects_transitions_gaps_and_missed_cancellations_in_change_feed(run):
    feed = [
        make_change(2, 1, "pending", "insert"),
        *[make_change(3, 1, "canceled")] * 2,
        make_change(4, 2, "pending"),
        make_change(7, 2, "canceled"),
        make_change(8, 2, None, "delete"),
        make_change(10, 2, "closed", "insert"),
    ]
    assert_rows(
        run(jobs.status_transitions, order_changes=feed),
        [("pending", "canceled", 2, 2)],
    )
    assert_rows(
        run(jobs.feed_gaps, order_changes=feed),
        [(5, 6, 2, june(4), june(7)), (9, 9, 1, june(8), june(10))],
    )
    missed_df = run(
        jobs.missed_cancellations,
        order_changes=feed,
        sales_order=[
            order(1, "canceled", 3),
            order(3, "closed", 5),
            order(4, "closed", 1),
        ],
        open_report=[("3", None, None, "A")] * 2,
    )
    assert_rows(missed_df, [(3, "3", "closed", june(5), 2)])


@pytest.mark.parametrize(
    ("job", "folder"),
    [(jobs.open_lines, "open_lines"), (jobs.stream_reconcile, "conflicts")],
)
def test_unparseable_timestamps_are_quarantined(spark, edge_dir, tmp_path, job, folder):
    job(spark, edge_dir, destination=str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine" / folder / "unreadable_times")
    )
    assert_rows(quarantine_df.drop("batch"), [("1015", None, "Null date", "A")])


def test_malformed_records_and_failed_responses_are_quarantined(spark, run, tmp_path):
    responses = [
        make_response(1, 7, 1, "1,,,A", "cut,short"),
        make_response(2, 7, 2, result_code=-1),
    ]
    for job in (jobs.payload_rows, jobs.stream_response_ingest):
        assert run(job, str(tmp_path), report_responses=responses).count() == 1

    def read_quarantine(subdir):
        return spark.read.parquet(str(tmp_path / "quarantine" / subdir)).drop("batch")

    assert_rows(
        read_quarantine("payload_rows/malformed_records"), [(1, 2, "cut,short")]
    )
    assert_rows(
        read_quarantine("report_lines/malformed_records"), [(1, 2, "cut,short")]
    )
    assert_rows(read_quarantine("report_lines/failed_replies"), responses[1:])


def test_rerun_overwrites_status_history(spark, run, tmp_path):
    feed = [make_change(1, 1, "pending"), make_change(2, 1, "closed")]
    for changes in (feed[:1], feed):
        run(jobs.order_status_history, str(tmp_path), order_changes=changes)
    history_df = spark.read.parquet(str(tmp_path / "order_status_history"))
    periods = history_df.select("status", "valid_from", "valid_to")
    assert_rows(periods, [("pending", june(1), june(2)), ("closed", june(2), None)])


def test_rerun_overwrites_worklist(spark, run, tmp_path):
    tables = edge_case_tables()
    for report in (tables["open_report"], tables.pop("open_report")[:1]):
        worklist = run(
            jobs.refund_worklist, MARCH, str(tmp_path), open_report=report, **tables
        )
    assert_rows(
        worklist, [(1, "1001", "canceled", "A", at("2021-03-05 09:07:00"), 1, False)]
    )
    assert Destination(spark, str(tmp_path)).finished() == [(WORKLIST_NAME, 1)]
