"""Matches missed because of formatting differences or typos in warehouse join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, xxhash64

from shipstop.functions.keys import clean_key
from shipstop.operators.edit_distance import fuzzy_join
from shipstop.operators.joins import union_with_labels
from shipstop.plans.lines import JOIN_KEY, get_cancelled_orders, line_keys, shop_lines
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

_CLEAN_KEY = ["clean_order_no", "clean_sku"]


def match_cleaned_keys(report: DataFrame, shop_items: DataFrame) -> DataFrame:
    """Pair warehouse and shop keys that match only after normalization.

    Nearly every key has a single raw variant and is filtered out before the join. Keys are
    deduplicated first, so the window holds one row per variant regardless of its frequency.
    """
    cleaned_columns = [clean_key(col(name)) for name in JOIN_KEY]
    variant_count = count("*").over(Window.partitionBy(xxhash64(*cleaned_columns)))
    keys = (
        _distinct_keys(report, shop_items)
        .withColumn("spellings", variant_count)
        .where("spellings > 1")
    )
    keys = materialize(keys.withColumns(dict(zip(_CLEAN_KEY, cleaned_columns))))
    keys = keys.where("clean_order_no != '' AND clean_sku != ''")
    warehouse_keys = keys.where(col("open_rows") > 0).select(
        *_CLEAN_KEY,
        col("order_no").alias("sales_order_no"),
        col("sku").alias("item_code"),
        "open_rows",
        col("in_shop").alias("has_exact_match"),
    )
    shop_keys = keys.where("in_shop").select(
        *_CLEAN_KEY, col("order_no").alias("increment_id"), "sku"
    )
    matches = warehouse_keys.join(shop_keys, _CLEAN_KEY)
    return matches.where("sales_order_no != increment_id OR item_code != sku").select(
        "sales_order_no",
        "item_code",
        "increment_id",
        "sku",
        "open_rows",
        "has_exact_match",
    )


def suggest_skus(
    report: DataFrame, shop_items: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched warehouse key, find the same order's closest SKU by edit distance."""
    keys = materialize(_distinct_keys(report, shop_items))
    candidates = fuzzy_join(
        keys.where(~col("in_shop")).select("order_no", col("sku").alias("probe")),
        keys.where("in_shop").select("order_no", col("sku").alias("target")),
        ["order_no"],
        max_distance,
    )
    by_distance = candidates.groupBy(
        "order_no", col("probe").alias("item_code"), "distance"
    ).agg(F.min("target").alias("suggested_sku"), count("*").alias("tied"))
    best_matches = by_distance.groupBy("order_no", "item_code").agg(
        min_by(struct("suggested_sku", "distance", "tied"), "distance").alias("closest")
    )
    return best_matches.select("order_no", "item_code", "closest.*")


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover matches missed due to whitespace, case, dropped zeros or decimal formatting."""
    tables = Tables(spark, data_dir)
    shop_items = shop_lines(get_cancelled_orders(tables.orders), tables.items)
    return match_cleaned_keys(tables.report, shop_items)


def sku_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended SKU for warehouse codes that a cancelled order does not contain."""
    tables = Tables(spark, data_dir)
    return suggest_skus(
        tables.report, shop_lines(get_cancelled_orders(tables.orders), tables.items)
    )


def _distinct_keys(report: DataFrame, shop_items: DataFrame) -> DataFrame:
    """Return distinct non-null keys from both sides, with ``open_rows`` and an ``in_shop`` flag."""
    return (
        union_with_labels(
            {False: line_keys(report), True: shop_items.select(JOIN_KEY)}, "in_shop"
        )
        .dropna(subset=JOIN_KEY)
        .groupBy(JOIN_KEY)
        .agg(
            count_if(~col("in_shop")).alias("open_rows"),
            F.max("in_shop").alias("in_shop"),
        )
    )
