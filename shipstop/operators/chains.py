"""Resolve parent-pointer chains using pointer doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shipstop.operators.joins import lookup, union_by_name
from shipstop.storage import materialize_and_count


def follow_chains(edges: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Follow every path to its terminal node, summing ``sum_columns`` along the way.

    ``edges`` has one row per ``node`` with its first hop: the node ``reached``, and an ``ending``
    that is null if the path continues from there. Every node that a path continues from must have
    a row. The result has one row per input row, with ``ending`` still null for paths that never
    terminate.

    Each iteration appends the reached node's path, so a chain of n nodes takes log2(n) iterations,
    and finished paths are not materialized again. If any active path can terminate, the one closest
    to its end does so in the next iteration, so an iteration that finishes none leaves only cycles.
    """
    is_active = col("ending").isNull()
    paths, active_count = materialize_and_count(edges, is_active)
    finished: list[DataFrame] = []
    previous_active_count = None
    while active_count and active_count != previous_active_count:
        previous_active_count = active_count
        extended = _extend_walks(
            paths.where(is_active), union_by_name([*finished, paths]), sum_columns
        )
        finished.append(paths.where(~is_active))
        paths, active_count = materialize_and_count(extended, is_active)
    return union_by_name([*finished, paths])


def _extend_walks(
    active_paths: DataFrame, all_paths: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    continuations = all_paths.select(
        col("node").alias("reached"),
        struct("reached", "ending", *sum_columns).alias("onward"),
    )
    return lookup(active_paths, continuations, ["reached"], "inner").select(
        "node",
        "onward.reached",
        "onward.ending",
        *[(col(name) + col("onward")[name]).alias(name) for name in sum_columns],
    )
