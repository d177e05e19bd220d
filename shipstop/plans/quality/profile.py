"""Exact column statistics for the reconciliation inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when
from pyspark.sql.types import StringType

from shipstop.functions.columns import named, or_zero
from shipstop.operators.joins import union_with_labels
from shipstop.schemas import REPORT_FIELDS
from shipstop.sources.tables import Tables

PROFILED_COLUMNS = {
    "open_report": REPORT_FIELDS,
    "sales_order": ("entity_id", "increment_id", "created_at", "status"),
    "sales_order_item": ("order_id", "sku", "qty_ordered"),
}


def profile_column(df: DataFrame, column_name: str) -> DataFrame:
    """Return one row of column statistics. Duplicates are pre-aggregated before the shuffle."""
    value_counts = df.groupBy(named(column_name).alias("value")).count()
    is_null = col("value").isNull()
    frequency = col("count")
    is_string = isinstance(df.schema[column_name].dataType, StringType)
    return value_counts.agg(
        or_zero(F.sum(frequency)).alias("row_count"),
        or_zero(F.sum(when(is_null, frequency))).alias("null_count"),
        count("value").alias("distinct_count"),
        or_zero(F.max(when(~is_null, frequency))).alias("top_count"),
        (F.max(length("value")) if is_string else lit(None).cast("int")).alias(
            "max_length"
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics for each column of ``df``."""
    return union_with_labels(
        {name: profile_column(df, name) for name in df.columns}, "column_name"
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every input column for nulls, distinct values, skew and length."""
    tables = Tables(spark, data_dir)
    profiles = {
        table: profile_columns(tables.read(table).select(*columns))
        for table, columns in PROFILED_COLUMNS.items()
    }
    return union_with_labels(profiles, "table_name")
