"""Bounded-size quantile summaries per group, and weighted percentiles computed from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from shipstop.operators.ordering import (
    build_ordered_groups,
    sum_preceding,
    sum_over_group,
)
from shipstop.storage import materialize

# A summary's rank error is at most the group size divided by this value.
MAX_SUMMARY_POINTS = 400


def build_quantile_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Reduce each group to at most ``MAX_SUMMARY_POINTS`` of its values, evenly spaced by rank.

    ``weight_col`` is the number of rows each value represents. The summary is exact for groups of
    up to ``MAX_SUMMARY_POINTS`` rows. Each group is summarised independently.
    """
    value_counts = materialize(
        df.groupBy(*group_cols, value_col).agg(count("*").alias(weight_col))
    )
    bucket = floor(col("_below") / col("_total") * MAX_SUMMARY_POINTS).alias("_point")
    by_bucket = _with_cumulative_weights(
        value_counts, group_cols, value_col, weight_col
    ).groupBy(*group_cols, bucket)
    # Keep the max, since only the last value in a bucket can have a large weight.
    return by_bucket.agg(
        F.max(value_col).alias(value_col), F.sum(weight_col).alias(weight_col)
    ).drop("_point")


def weighted_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's total weight and the smallest value that reaches each quantile of it."""
    ranked = _with_cumulative_weights(df, group_cols, value_col, weight_col)
    cume_dist = (col("_below") + col(weight_col)) / col("_total")
    percentiles = [
        F.min(when(cume_dist >= q, col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*group_cols).agg(
        F.sum(weight_col).alias(weight_col), *percentiles
    )


def _with_cumulative_weights(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    aggs = {
        "_below": sum_preceding(col(weight_col)),
        "_total": sum_over_group(col(weight_col)),
    }
    return build_ordered_groups(df, group_cols, [value_col]).with_running(**aggs).rows()
