"""Tests for incremental updates to persisted tables."""

import pytest

from shipstop import jobs, storage
from shipstop.definitions import load_job_sql
from shipstop.plans.feed import compaction, merges
from shipstop.sinks.incremental import KeyedTable
from shipstop.sinks.snapshots import SnapshotTable
from tests.datasets import add_file, at, edge_case_tables, messy_tables, write_tables
from tests.support import assert_matches_sql, assert_rows, rows

MERGE_KEY = ["entity_id"]


def stop(*_):
    raise InterruptedError("stopped")


def test_upsert_is_incremental_and_idempotent(spark, messy_dir, tmp_path):
    tables = messy_tables(seed=1)
    output = str(tmp_path / "out")
    feed = tables["order_changes"]
    for batch_id, batch in enumerate([feed[0::3], feed[1::3], feed[2::3], feed[0::3]]):
        data_dir = write_tables(
            tmp_path / str(batch_id), {**tables, "order_changes": batch}
        )
        merged = jobs.order_upsert(spark, data_dir, output)
    assert_matches_sql(merged, messy_dir, load_job_sql("order_upsert"))


def test_upsert_is_atomic_and_writes_only_changed_orders(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "in", edge_case_tables())
    output = tmp_path / "out"
    before = jobs.order_upsert(spark, data_dir, str(output))
    now = at("2021-04-01")
    add_file(
        tmp_path / "in", "order_changes", [(1, "delete", now, now, 7, None, None, None)]
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", stop)
        jobs.order_upsert(spark, data_dir, str(output))
    stored = KeyedTable(
        spark, str(output / "orders"), "entity_id bigint, deleted boolean", MERGE_KEY
    )
    assert_rows(
        stored.read().where("NOT deleted").select(MERGE_KEY),
        rows(before.select(MERGE_KEY)),
    )

    after = jobs.order_upsert(spark, data_dir, str(output))
    assert_rows(after, rows(before.where("entity_id != 7")))
    assert spark.read.parquet(str(output / "orders" / "batch=2")).count() == 1


def test_refresh_interrupted_before_watermark_write_recovers_without_loss_or_duplicates(
    spark, messy_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merges, "write_text", stop)
        jobs.copy_refresh(spark, messy_dir, str(tmp_path))

    restarted = jobs.copy_refresh(spark, messy_dir, str(tmp_path))
    assert_matches_sql(restarted, messy_dir, load_job_sql("copy_refresh"))


def test_refresh_resumes_from_stored_watermark(spark, tmp_path):
    def make_order(entity_id, day):
        return entity_id, "1", None, "closed", at(f"2021-07-{day:02}"), None, None

    tables = {
        "sales_order_copy": [make_order(1, 1)[:5], make_order(2, 2)[:5]],
        "sales_order": [make_order(1, 1), make_order(2, 3), make_order(3, 4)],
    }
    data_dir = write_tables(tmp_path / "in", tables)

    def refresh():
        refreshed = jobs.copy_refresh(spark, data_dir, str(tmp_path / "out"))
        return refreshed.select("entity_id", "outcome")

    assert_rows(refresh(), [(1, "kept"), (2, "replaced"), (3, "inserted")])
    add_file(tmp_path / "in", "sales_order", [make_order(4, 4)])
    assert_rows(refresh(), [(1, "kept"), (2, "kept"), (3, "replaced"), (4, "inserted")])


def test_cleared_case_remains_in_ledger_and_reopens_as_new(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", edge_case_tables())

    def append_change(change_id, entity_id, status):
        now = at(f"2021-04-{change_id:02}")
        order_no = str(1000 + entity_id)
        row = (change_id, "update", now, now, entity_id, order_no, None, status)
        add_file(tmp_path / "in", "order_changes", [row])

    def merge_and_get_states():
        ledger = jobs.conflict_ledger_merge(spark, data_dir, str(tmp_path / "out"))
        return dict(
            rows(
                ledger.where("entity_id IN (1, 2, 7)").select("entity_id", "case_state")
            )
        )

    append_change(1, 1, "processing")
    append_change(2, 7, "canceled")
    assert merge_and_get_states() == {1: "cleared", 2: "standing", 7: "new"}
    assert merge_and_get_states() == {1: "cleared", 2: "standing", 7: "new"}
    append_change(3, 1, "closed")
    assert merge_and_get_states() == {1: "new", 2: "standing", 7: "standing"}


def test_ledger_reflects_report_changes_when_feed_is_unchanged(spark, tmp_path):
    tables = edge_case_tables()

    def merge_and_get_states(run, *order_nos):
        report = [line for line in tables["open_report"] if line[0] in order_nos]
        data_dir = write_tables(tmp_path / run, {**tables, "open_report": report})
        ledger = jobs.conflict_ledger_merge(spark, data_dir, str(tmp_path / "out"))
        return dict(rows(ledger.select("entity_id", "case_state")))

    assert merge_and_get_states("first", "1001", "1002") == {
        1: "standing",
        2: "standing",
    }
    for run in ("changed", "retried"):
        assert merge_and_get_states(run, "1002", "1003") == {
            1: "cleared",
            2: "standing",
            3: "new",
        }


def test_log_compaction_is_incremental_and_idempotent(spark, messy_dir, tmp_path):
    feed = messy_tables(seed=1)["order_changes"]
    output = tmp_path / "out"
    for batch_id, batch in enumerate([feed[0::2], feed[1::2], []]):
        data_dir = write_tables(tmp_path / str(batch_id), {"order_changes": batch})
        log = jobs.change_log_compaction(spark, data_dir, destination=str(output))
    assert_matches_sql(log, messy_dir, load_job_sql("change_log_compaction"))
    retained_snapshots = sorted(
        folder.name for folder in (output / "change_log").iterdir()
    )
    assert retained_snapshots == [f"snapshot-{version:06}" for version in (2, 4, 6)]


def test_interrupted_compaction_preserves_log_and_retry_retains_tombstone(
    spark, tmp_path, monkeypatch
):
    def make_change(day, operation):
        return (
            day,
            operation,
            at(f"2021-06-0{day}"),
            at("2021-06-09"),
            1,
            None,
            None,
            None,
        )

    feed = [
        make_change(2, "delete"),
        make_change(1, "insert"),
        make_change(3, "insert"),
        make_change(3, "insert"),
    ]
    data_dir = write_tables(tmp_path / "in", {"order_changes": feed})
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "compact_changes", stop)
        jobs.change_log_compaction(spark, data_dir, "2021-06-03", output)
    assert_rows(SnapshotTable(spark, f"{output}/change_log").require().rows, feed)
    assert_rows(
        jobs.change_log_compaction(spark, data_dir, "2021-06-03", output), feed[::2]
    )
