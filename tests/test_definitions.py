"""Test that every job with an exact result matches its SQL definition."""

import re
from functools import partial
from pathlib import Path

import pytest

import shipstop
from shipstop import jobs
from shipstop.definitions import load_job_sql
from shipstop.session import run_concurrently
from tests.support import assert_matches_sql, physical_plan

SQL_DEFINED_JOBS = {file.stem for file in Path(shipstop.__file__).parent.rglob("*.sql")}
EXACT_JOBS = [name for name in jobs.__all__ if name in SQL_DEFINED_JOBS]
ORDERING_JOBS = [
    "cancellation_cohorts",
    "feed_gaps",
    "feed_lateness",
    "open_line_history",
    "order_status_history",
    "pull_diff",
    "reconcile_as_of",
    "reconcile_indexed_export",
    "reconcile_one_to_one",
    "report_sort",
    "status_transitions",
    "stock_reallocation",
    "stream_reopened_orders",
]
SALTING_JOBS = [
    "cancelled_lines",
    "open_line_outcomes",
    "payload_rows",
    "reconcile",
    "refund_worklist",
    "schedule_blind_spots",
    "stock_reallocation",
    "stream_cancellation_alerts",
    "stream_reconcile",
]
MEASURING_JOBS = [
    "cancelled_lines",
    "payload_rows",
    "reconcile",
    "stream_response_ingest",
]


def assert_matches_definition(spark, job_name, *data_dirs):
    def check_dataset(data_dir):
        result_df = getattr(jobs, job_name)(spark, data_dir)
        assert_matches_sql(result_df, data_dir, load_job_sql(job_name))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )

    run_concurrently(
        spark, *[partial(check_dataset, directory) for directory in data_dirs]
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(spark, sample_dir, messy_dir, empty_dir, name):
    assert_matches_definition(spark, name, sample_dir, messy_dir, empty_dir)


@pytest.mark.parametrize("name", ORDERING_JOBS)
def test_result_is_unchanged_when_groups_are_split(
    spark, messy_dir, force_slices, name
):
    assert_matches_definition(spark, name, messy_dir)


@pytest.mark.parametrize("name", MEASURING_JOBS)
def test_result_is_unchanged_when_tables_are_profiled(
    spark, messy_dir, empty_dir, force_measuring, name
):
    assert_matches_definition(spark, name, messy_dir, empty_dir)


def test_every_sql_definition_has_a_job():
    assert SQL_DEFINED_JOBS - set(jobs.__all__) == {"shared_views"}
