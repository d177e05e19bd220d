"""CSV readers: strict for exports and permissive for saved report responses."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from shipstop.functions.csv_text import record_equals
from shipstop.operators.csv_records import (
    get_malformed_records,
    parse_records,
    records_from_lines,
    get_valid_records,
)
from shipstop.operators.joins import anti_join
from shipstop.schemas import (
    REPORT_COLUMNS,
    REPORT_FIELDS,
    REPORT_HEADERS,
    REPORT_TITLES,
)
from shipstop.storage import literal_path, materialize


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None,
    *,
    line_end: str | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read RFC 4180 files with a header, failing on malformed records or a header/schema mismatch.

    Without a schema, types are inferred, which takes an extra pass and strips leading zeros from
    keys. Only empty fields are read as null; with ``keep_empty_text``, only unquoted empty fields.
    The line separator is auto-detected unless ``line_end`` is set. Records may span lines, so each
    file is read by a single task; supply multiple files for parallelism.
    """
    paths = [paths] if isinstance(paths, str) else paths
    return spark.read.csv(
        [literal_path(path) for path in paths],
        schema=schema,
        inferSchema=schema is None,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        lineSep=line_end,
        mode="FAILFAST",
        # Spark reads empty strings as null unless nullValue is set to a different sentinel.
        nullValue=uuid.uuid4().hex if keep_empty_text else None,
    )


def read_report_files(
    spark: SparkSession, folder: str, header: Sequence[str] = REPORT_TITLES
) -> DataFrame:
    """Read a warehouse report export of any size as the raw report table."""
    schema = StructType([StructField(title, StringType()) for title in header])
    return read_csv(spark, folder, schema).toDF(*REPORT_COLUMNS.values())


class ReportScan(NamedTuple):
    """Valid rows, rejected files and malformed records, each tagged with the source ``file``."""

    rows: DataFrame
    rejected_files: DataFrame
    malformed_records: DataFrame


def scan_report_files(spark: SparkSession, folder: str) -> ReportScan:
    """Read saved report service responses, separating out invalid data instead of failing.

    Records are parsed the same way as in the response table. Files are read once, line by line,
    and large files are split across tasks. The reader strips any byte-order mark.
    """
    lines = spark.read.text(literal_path(folder), lineSep="\n").select(
        col("_metadata.file_name").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").alias("line"),
    )
    raw = materialize(records_from_lines(materialize(lines)))
    is_header = col("record_no") == 0
    bad_headers = raw.where(is_header & ~record_equals(col("record"), *REPORT_HEADERS))
    records = parse_records(
        anti_join(raw.where(~is_header), bad_headers, ["file"]), REPORT_FIELDS
    )
    return ReportScan(
        rows=get_valid_records(records).drop("record_no"),
        rejected_files=bad_headers.select("file", col("record").alias("header")),
        malformed_records=get_malformed_records(records, "file"),
    )
