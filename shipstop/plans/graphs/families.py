"""Group warehouse item codes that refer to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from shipstop.operators.components import connected_components
from shipstop.operators.joins import lookup
from shipstop.sources.tables import Tables
from shipstop.storage import materialize


def group_code_families(report: DataFrame) -> DataFrame:
    """Assign each code to a family: the connected component of codes linked by shared item names.

    Codes that share a name are linked to the smallest of them rather than pairwise, so a name with
    n codes adds only n edges.
    """
    codes = report.select(col("item_code").alias("sku"), "item_name").where(
        col("sku") != ""
    )
    code_name_pairs = materialize(codes.distinct())
    codes_by_name = code_name_pairs.where(col("item_name") != "").groupBy("item_name")
    hubs = codes_by_name.agg(F.min("sku").alias("hub"))
    edges = lookup(code_name_pairs, hubs, ["item_name"], "inner").select("sku", "hub")
    members = connected_components(edges).toDF("sku", "family_sku")

    family_sizes = members.groupBy("family_sku").agg(
        (count("*") + 1).alias("family_size")
    )
    families = (
        code_name_pairs.select("sku")
        .distinct()
        .join(members, "sku", "left")
        .withColumn("family_sku", coalesce("family_sku", "sku"))
    )
    return lookup(families, family_sizes, ["family_sku"]).fillna({"family_size": 1})


def item_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's codes across code changes, renames and misspellings."""
    return group_code_families(Tables(spark, data_dir).report)
