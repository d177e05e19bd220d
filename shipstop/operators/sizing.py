"""Statistics on the smaller side of a join, used to reduce scans and shuffles of the larger side.

Key ranges are returned as literals, so filters on them are pushed down to the source: Parquet
skips files and row groups outside the range, and a database can use its index.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length
from pyspark.sql.types import IntegralType

from shipstop.functions.columns import named, or_zero

_log = logging.getLogger(__name__)

# Maximum measured in-memory size of a broadcast table.
BROADCAST_BYTES = 128 * 2**20

# Target number of rows per task when hashing or sorting a large table.
TASK_ROWS = 500_000

_ROW_BYTES, _FIELD_BYTES = 32, 8


class TableStats(NamedTuple):
    """Size and key range statistics returned by ``compute_table_stats``."""

    least: Column
    greatest: Column
    rows: int
    size: int
    # Width of the inclusive key range (max - min + 1); 0 for non-integer keys.
    width: int


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark would auto-broadcast ``df``. Uses file sizes, so no data is read."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _broadcast_threshold(df.sparkSession)


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Check whether ``size`` bytes can be broadcast. False if the session disables broadcasts."""
    return size <= BROADCAST_BYTES and _broadcast_threshold(spark) >= 0


def estimate_broadcast_size(rows: int, fields: int) -> int:
    """Estimate the in-memory size of a broadcast in bytes, excluding string data."""
    return rows * (_ROW_BYTES + fields * _FIELD_BYTES)


def num_partitions_for_rows(rows: int) -> int:
    """Return the number of partitions needed to hold at most ``TASK_ROWS`` rows each."""
    return math.ceil(rows / TASK_ROWS)


def repartition_by_row_count(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` if processing up to ``rows`` rows needs more than one task.

    AQE sizes partitions by compressed bytes, which can mean millions of narrow rows per task, and
    never exceeds the session's shuffle partition count. Here the count scales with the rows.
    """
    if (num_partitions := num_partitions_for_rows(rows)) <= 1:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def compute_table_stats(df: DataFrame, key: str) -> TableStats:
    """Compute ``TableStats`` for a flat table in one pass. The bounds are null if it has no keys.

    Spark's own estimate ignores filters, so it treats one week of cancelled orders as being as
    large as the full orders table.
    """
    key_type = df.schema[key].dataType
    string_sizes = [
        F.sum(octet_length(named(name)))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    min_key, max_key, row_count, *string_bytes = df.agg(
        F.min(key).cast("string"),
        F.max(key).cast("string"),
        count("*"),
        *map(or_zero, string_sizes),
    ).first()
    size = estimate_broadcast_size(row_count, len(df.columns)) + sum(string_bytes)
    _log.info(
        "measured %d rows, %d bytes, %s from %s to %s",
        row_count,
        size,
        key,
        min_key,
        max_key,
    )
    return TableStats(
        least=lit(min_key).cast(key_type),
        greatest=lit(max_key).cast(key_type),
        rows=row_count,
        size=size,
        width=(
            int(max_key) - int(min_key) + 1
            if min_key and isinstance(key_type, IntegralType)
            else 0
        ),
    )


def span(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the min and max of ``column`` as literals, or null literals if it has no values."""
    stats = compute_table_stats(rows.select(column), column)
    return stats.least, stats.greatest


def prune_history(history: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter a stored ``history`` table to the range of ``column`` values found in ``rows``."""
    if not history.inputFiles():
        return history.limit(0)
    return history.where(col(column).between(*span(rows, column)))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
