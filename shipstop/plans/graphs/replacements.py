"""Trace replacement orders back through the earlier versions they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shipstop.operators.chains import follow_chains
from shipstop.operators.joins import flag_matches, lookup
from shipstop.plans.lines import line_keys, with_order_no
from shipstop.sources.tables import Tables


def trace_replacements(orders: DataFrame, report: DataFrame) -> DataFrame:
    """Return the root, depth and number of still-open ancestors of each order with a parent ID."""
    children = orders.select(
        col("entity_id").alias("node"), col("relation_parent_id").alias("parent")
    ).dropna()
    parents = with_order_no(orders).select(
        col("entity_id").alias("parent"),
        "order_no",
        col("relation_parent_id").isNull().alias("is_original"),
    )
    edges = lookup(children, parents, ["parent"])
    has_parent = col("is_original").isNotNull()
    first_hops = flag_matches(edges, line_keys(report), ["order_no"], "is_open").select(
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("reached"),
        when(~has_parent, "dangling")
        .when(col("is_original"), "original")
        .alias("ending"),
        has_parent.cast("bigint").alias("depth"),
        col("is_open").cast("bigint").alias("open_ancestors"),
    )
    has_root = col("ending").isNotNull()
    return follow_chains(first_hops, ["depth", "open_ancestors"]).select(
        col("node").alias("entity_id"),
        when(has_root, col("reached")).alias("root_id"),
        when(has_root, col("depth")).cast("int").alias("depth"),
        coalesce("ending", lit("cycle")).alias("ending"),
        when(has_root, col("open_ancestors")).alias("open_ancestors"),
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replacement order to its original, counting ancestors that may still ship."""
    tables = Tables(spark, data_dir)
    return trace_replacements(tables.orders, tables.report)
