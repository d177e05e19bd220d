"""CSV writers whose output other tools can read back losslessly."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shipstop.storage import join_path, materialize_and_count, write_text

LINE_END = "\n"

# Cap the file size because CSV files with multiline records are not splittable.
RECORDS_PER_FILE = 2_000_000


class SingleFileLimitError(ValueError):
    """Raised when single-file output would exceed the per-file record limit."""


def to_single_partition(df: DataFrame) -> DataFrame:
    """Materialize ``df``, check that it fits in one file, and coalesce it to one partition."""
    materialized_df, count = materialize_and_count(df)
    if count > RECORDS_PER_FILE:
        raise SingleFileLimitError(
            f"{count} records do not fit one file of {RECORDS_PER_FILE}"
        )
    return materialized_df.coalesce(1)


def write_csv(df: DataFrame, folder: str) -> int:
    """Overwrite ``folder`` with RFC 4180 CSV files and return the row count.

    Quotes, commas, line feeds, surrounding whitespace and Unicode are preserved. Null is written
    as an empty field and the empty string as ``""``. A header is written even if ``df`` is empty.
    Rows are counted during the write, without a second pass.
    """
    observation = Observation()
    df.observe(observation, F.count(lit(1)).alias("rows")).write.options(
        maxRecordsPerFile=RECORDS_PER_FILE, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    ).csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep=LINE_END,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def write_header(spark: SparkSession, columns: Sequence[str], folder: str) -> int:
    """Write a header-only CSV in ``write_csv`` format to a new ``folder``, without a Spark job."""
    header = io.StringIO()
    csv.writer(header, lineterminator=LINE_END).writerow(columns)
    write_text(spark, join_path(folder, "part-00000.csv"), header.getvalue())
    write_text(spark, join_path(folder, "_SUCCESS"), "")
    return 0
