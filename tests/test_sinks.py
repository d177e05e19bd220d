"""Tests for sink idempotency and atomicity across reruns and interrupted runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from shipstop import storage
from shipstop.session import run_concurrently
from shipstop.sinks import csv_files, incremental
from shipstop.sinks.destination import Destination
from shipstop.sinks.snapshots import SnapshotTable
from tests.support import assert_rows, file_states, make_df, rows


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    value = when(col("id") < 5, col("id")).otherwise(raise_error("stopped"))
    return spark.range(6, numPartitions=2).select(value.alias("id"))


def test_failed_first_run_leaves_no_output(spark, tmp_path, failing_rows):
    destination = Destination(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        destination.publish(failing_rows, "Numbers.csv")

    assert destination.finished() == []
    assert destination.read("id bigint").isEmpty()
    with pytest.raises(LookupError):
        destination.reopen("id bigint", "Numbers.csv")


def test_write_failure_on_rerun_leaves_existing_files_unchanged(
    spark, tmp_path, failing_rows
):
    destination = Destination(spark, str(tmp_path))
    destination.publish(spark.range(3), "Numbers.csv")
    states_before = [
        file_states(tmp_path / name) for name in ("Numbers.csv", "summaries")
    ]
    with pytest.raises(Exception, match="stopped"):
        destination.publish(failing_rows, "Numbers.csv")
    assert [
        file_states(tmp_path / name) for name in ("Numbers.csv", "summaries")
    ] == states_before


@pytest.mark.parametrize(
    ("step", "target"),
    [
        ("write_text", "editions"),
        ("rename", "editions"),
        ("rename", "Numbers.csv"),
        ("write_text", "summaries"),
    ],
)
def test_interrupted_overwrite_preserves_previous_result(
    spark, tmp_path, monkeypatch, step, target
):
    destination = Destination(spark, str(tmp_path))
    original_step = getattr(storage, step)
    destination.publish(spark.range(3), "Numbers.csv")

    def fail_on_target(session, path, dest_or_text):
        if (dest_or_text if step == "rename" else path).startswith(
            destination.path(target)
        ):
            raise InterruptedError("stopped")
        original_step(session, path, dest_or_text)

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, step, fail_on_target)
            destination.publish(spark.range(7, 9), "Numbers.csv")
        assert destination.finished() == [("Numbers.csv", 3)]
        assert_rows(
            destination.read("id bigint"), [("Numbers.csv", i) for i in range(3)]
        )

    destination.publish(spark.range(5, 6), "Numbers.csv")
    assert destination.finished() == [("Numbers.csv", 1)]
    assert destination.folder_of("Numbers.csv") == str(tmp_path / "Numbers.csv")
    assert rows(destination.reopen("id bigint", "Numbers.csv")) == [(5,)]


def test_output_names_and_paths_support_special_characters(spark, tmp_path):
    destination = Destination(spark, str(tmp_path / "team [a] {1}"))
    name = "50% + more*.csv"
    destination.publish(spark.range(1), name)
    assert rows(destination.read("id bigint")) == [(name, 0)]
    assert rows(destination.read_summaries()) == [(name, 1)]


@pytest.mark.parametrize("length", [0, 100])
def test_single_file_mode_writes_one_file_and_enforces_limit(
    spark, tmp_path, monkeypatch, length
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 100)
    destination = Destination(spark, str(tmp_path), True)
    df = spark.range(0, length, 1, 4)
    destination.publish(df, "Numbers.csv")
    with pytest.raises(csv_files.SingleFileLimitError, match="101 records"):
        destination.publish(spark.range(101), "Numbers.csv")

    assert len(list((tmp_path / "Numbers.csv").glob("*.csv"))) == 1
    assert_rows(destination.reopen("id bigint", "Numbers.csv"), rows(df))


@pytest.mark.parametrize("name", ["", ".", "..", "../other.csv"])
def test_publish_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Destination(spark, str(tmp_path / "out")).publish(spark.range(1), name)


def test_failed_commit_keeps_previous_snapshot_current(spark, tmp_path, failing_rows):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.current() is None
    table.commit(spark.range(2), mark=F.max("id"))
    with pytest.raises(Exception, match="stopped"):
        table.commit(failing_rows, mark=F.max("id"))

    assert_rows(table.require().rows, [(0,), (1,)])
    assert table.require().notes["mark"] == 1
    table.commit(spark.range(5, 6), mark=F.max("id"))
    assert (rows(table.require().rows), table.require().notes["mark"]) == ([(5,)], 5)


def test_batch_is_appended_exactly_once(spark, tmp_path, failing_rows):
    table = incremental.AppendTable(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        table.append(spark.range(2), batch_id=0)
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_rows, batch_id=1)
    assert_rows(table.read(), [(0,), (1,)])

    table.append(spark.range(2, 3), batch_id=1)
    assert_rows(table.read(), [(0,), (1,), (2,)])
    assert_rows(table.read(before=1), [(0,), (1,)])


@pytest.mark.parametrize("compact_every", [2, 50])
def test_keyed_table_upserts_and_deletes_keys(
    spark, tmp_path, monkeypatch, compact_every
):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", compact_every)
    schema = "key string, n bigint"
    table = incremental.KeyedTable(spark, str(tmp_path), schema, ["key"])
    batches = [
        ([("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)], ""),
        ([("a", 6)], "ab"),
        ([("e", 7)], "c"),
        ([("b", 8)], ""),
    ]
    expected = []
    for batch_id, (upserts, deletes) in enumerate(batches):
        deletes_df = make_df(spark, "key string", list(zip(deletes)))
        assert_rows(
            table.upsert(make_df(spark, schema, upserts), batch_id, deletes_df), upserts
        )
        expected = [
            row for row in expected if row[0] not in {*dict(upserts), *deletes}
        ] + upserts
        assert_rows(table.read(), expected)


def test_old_batches_are_read_from_compacted_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", 2)
    table = incremental.AppendTable(
        spark, str(tmp_path / "log"), "id bigint", bucket_by="id"
    )
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)

    assert len(table.read().inputFiles()) == 2
    for before in range(6):
        assert_rows(table.read(before), [(i,) for i in range(before)])


def test_read_prunes_buckets_between_distant_ids(spark, tmp_path):
    stride = incremental.IDS_PER_RUN
    history_df = spark.range(0, 10 * stride, stride)
    keys_df = make_df(spark, "id bigint", [(1,), (9 * stride,)])
    append_table = incremental.AppendTable(
        spark, str(tmp_path / "log"), "id bigint", "id"
    )
    keyed_table = incremental.KeyedTable(
        spark, str(tmp_path / "keyed"), "id bigint", ["id"], "id"
    )
    append_table.append(history_df, 0)
    keyed_table.upsert(history_df, 0)

    for table in (append_table, keyed_table):
        result = table.read(touching=keys_df)
        assert {Path(file).parent.name for file in result.inputFiles()} == {
            "bucket=0",
            "bucket=9",
        }
        assert_rows(result, [(0,), (9 * stride,)])


def test_bucketed_read_raises_on_unbucketed_history(spark, tmp_path):
    incremental.AppendTable(spark, str(tmp_path), "id bigint").append(spark.range(1), 0)
    bucketed_table = incremental.AppendTable(
        spark, str(tmp_path), "id bigint", bucket_by="id"
    )
    with pytest.raises(ValueError, match="without buckets"):
        bucketed_table.read(touching=spark.range(1))


def test_scratch_space_deletes_only_files_materialized_in_scope(spark):
    def materialize_file():
        return storage.materialize(spark.range(1)).inputFiles()[0]

    outer_file = materialize_file()
    with storage.scratch_space(spark):
        scratch_files = [materialize_file(), *run_concurrently(spark, materialize_file)]
    assert [storage.exists(spark, file) for file in (outer_file, *scratch_files)] == [
        True,
        False,
        False,
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
