"""Tests that streams produce the expected result regardless of arrival order or interruptions."""

from random import Random

import pytest
from pyspark.errors import AnalysisException

from shipstop import jobs
from tests.datasets import add_file, at, messy_tables, write_tables
from tests.support import rows

STREAMS = [name for name in jobs.__all__ if name.startswith("stream_")]
FEEDS = ("open_report", "report_responses", "order_changes")

# The last table each stream writes in a micro-batch.
FINAL_TABLES = {
    "stream_cancellation_alerts": "alerts",
    "stream_hourly_cancellations": "hourly_cancellations",
    "stream_order_state": "order_state",
    "stream_pull_completion": "pull_progress",
    "stream_reconcile": "conflicts",
    "stream_reopened_orders": "reopened_orders",
    "stream_response_ingest": "report_lines",
}


class FeedSimulator:
    """Delivers the messy feeds in shuffled chunks to simulate late rows and delayed duplicates."""

    def __init__(self, input_dir, num_chunks):
        tables = messy_tables(seed=2)
        self._folder, self._pieces = input_dir, num_chunks
        self._feeds = {name: tables.pop(name) for name in FEEDS}
        for feed in self._feeds.values():
            Random(0).shuffle(feed)
        self.data_dir = write_tables(input_dir, {**tables, **self._piece(0)})

    def deliver(self, *chunk_indices):
        for chunk_index in chunk_indices:
            for name, records in self._piece(chunk_index).items():
                add_file(self._folder, name, records)

    def _piece(self, chunk_index):
        return {
            name: feed[chunk_index :: self._pieces]
            for name, feed in self._feeds.items()
        }


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="order_changes"):
        jobs.stream_order_state(spark, str(tmp_path))


def test_late_change_retracts_reopened_order(spark, tmp_path):
    def make_change(day, status):
        changed_at = at(f"2021-06-{day:02}")
        return day, "update", changed_at, changed_at, 1, "1001", None, status

    def run_stream():
        return rows(jobs.stream_reopened_orders(spark, data_dir, str(tmp_path / "out")))

    feed = [make_change(1, "canceled"), make_change(3, "processing")]
    data_dir = write_tables(tmp_path / "in", {"order_changes": feed})
    assert run_stream() == [(3, 1, "1001", at("2021-06-01"), at("2021-06-03"))]
    add_file(tmp_path / "in", "order_changes", [make_change(2, "complete")])
    assert run_stream() == []
