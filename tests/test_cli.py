"""Test the command-line interface."""

import json

import pytest

from shipstop import jobs
from shipstop.cli import main
from tests.support import rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command on a data directory and parses its JSON output."""

    def run_command(data_dir, *args):
        main([*args, "--tables", data_dir, "--destination", str(tmp_path)])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_reconcile_prints_summary(run, edge_dir):
    csv_name = "Open + Refunded 2021-03-01 - 2021-03-31.csv"
    output = run(edge_dir, "reconcile", "2021-3-1", "2021-3-31", "--whole-end-day")
    assert output == [{"csv_name": csv_name, "output_length": 10}]


def test_invalid_arguments_exit_before_writing_output(run, edge_dir, tmp_path):
    for args in [
        ("reconcile", "2021-02-30", "2021-03-31"),
        ("reconcile", "2021-03-01", "2021-03-31", "--database", "nowhere"),
        ("run", "shop_integrity", "--window", "2021-03-01", "2021-03-31"),
        ("run", "top_conflict_skus", "--set", "colour=red"),
        ("run", "top_conflict_skus", "--set", "places=few"),
    ]:
        with pytest.raises(SystemExit):
            run(edge_dir, *args)
    assert list(tmp_path.iterdir()) == []


def test_resumed_backfill_prints_only_new_outputs(run, messy_dir):
    assert len(run(messy_dir, "backfill")) == 7
    assert run(messy_dir, "backfill", "--resume") == []


def test_run_accepts_window_option(spark, run, edge_dir):
    (output,) = run(
        edge_dir, "run", "conflict_count", "--window", "2021-03-01", "2021-03-31"
    )
    assert rows(spark.read.parquet(output["result"])) == [(9,)]


def test_set_option_overrides_job_parameters(spark, run, edge_dir):
    (output,) = run(edge_dir, "run", "backlog_ageing", "--set", "as_of=2021-3-12")
    ageing_df = spark.read.parquet(output["result"]).where("sku = '007'")
    assert rows(ageing_df.select("overdue_1_7", "overdue_31_plus")) == [(1, 0)]


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == jobs.__all__
