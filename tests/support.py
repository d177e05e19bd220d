"""Test helpers for building DataFrames, comparing results and inspecting query plans."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shipstop.schemas import TABLE_SCHEMAS
from tests.datasets import arrow_table


def make_df(spark: SparkSession, schema: str, values) -> DataFrame:
    """Create a DataFrame from tuples with the given schema."""
    return spark.createDataFrame(arrow_table(schema, values), schema)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, including duplicates, in any order."""
    actual_counts = Counter(rows(df))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:5], missing[:5]) == ([], [])


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``query``."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_rows(df, rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan of ``df`` without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def file_states(directory: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under ``directory``."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {file: (file.stat().st_size, file.stat().st_mtime_ns) for file in files}
