"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql.functions import lit

from shipstop.operators import ordering, salting
from shipstop.session import build_session
from tests.datasets import edge_case_tables, messy_tables, write_tables

pytest.register_assert_rewrite("tests.support")

# Each example is a whole table and runs a Spark job, so limit the examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving; results must not depend on the zone."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs do not benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def configure(spark):
    """Override the session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def force_slices(configure, monkeypatch):
    """Force operators to split small inputs into many slices, as they would at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "_in_hot_group", lambda *_: lit(True))


@pytest.fixture
def force_salting(configure, monkeypatch):
    """Treat every repeated key as a hot key, and every table as too large to broadcast."""
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(salting, "PIECE_ROWS", 1)
    monkeypatch.setattr(salting, "MEASURED_SHARE", 1.0)


@pytest.fixture
def force_measuring(configure):
    """Disable auto-broadcast by file size, so a table must be measured before it is broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset at the medium scale factor."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to the sample dataset at the largest scale factor, for accuracy tests."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), messy_tables(seed=1))


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edge"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
