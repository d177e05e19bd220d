"""Extract the host link graph and propagate trust and distrust scores over it.

Trust is PageRank personalised to good seeds (Gyongyi et al., "Combating Web Spam with TrustRank",
2004). Distrust is computed the same way from bad seeds on the reversed graph, since a host is
responsible for its outlinks but not its inlinks (Krishnan and Raj, "Anti-Trust Rank", 2006).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    lit,
    regexp_extract_all,
    when,
)

from shipstop.llm.corpus import stage
from shipstop.operators.joins import lookup, union_by_name

SCORE_COLUMNS = ("trust", "distrust")

# Captures the host of a hyperlink's href, skipping links marked nofollow, ugc or sponsored.
_LINKED_HOST = (
    r"""(?i)<a(?=\s)(?![^<>]*\srel\s*=\s*["']?[^"'<>]*\b(?:nofollow|ugc|sponsored)\b)"""
    r"""[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def extract_linked_hosts(html: Column) -> Column:
    """Return the distinct hosts of a page's followable absolute links, without normalization."""
    return array_distinct(regexp_extract_all(html, lit(_LINKED_HOST)))


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    ``links`` has ``source`` and ``target`` columns; duplicates, nulls and self-loops are ignored.
    ``seeds`` has ``host`` and ``score``, the name of the score to propagate. Every seed starts with
    unit mass, so thresholds are independent of graph size. Each host retains ``1 - damping`` of its
    incoming mass and splits the rest evenly across its edges, until the residual mass per seed is
    at most ``tolerance``. A score therefore depends only on the hosts it propagated through. Each
    iteration is materialized, and a hub's incoming mass is pre-aggregated before the shuffle.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    distinct_links = stage(
        links.where("source != target").select("source", "target").distinct()
    )
    edges = distinct_links.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (score, host, onward)"
    )
    degrees = edges.groupBy("score", "host").agg(count("*").alias("degree"))
    edges = stage(lookup(edges, degrees, ["score", "host"], "inner"))

    frontiers = [
        stage(seeds.select("score", "host").distinct().withColumn("mass", lit(1.0)))
    ]
    max_iterations = math.ceil(math.log(tolerance, damping))
    while len(frontiers) <= max_iterations and not frontiers[-1].isEmpty():
        messages = edges.join(frontiers[-1], ["score", "host"])
        by_destination = messages.groupBy("score", col("onward").alias("host"))
        contribution = damping * col("mass") / col("degree")
        frontiers.append(stage(by_destination.agg(F.sum(contribution).alias("mass"))))

    def sum_retained_mass(score: str) -> Column:
        mass = when(col("score") == score, col("mass")).otherwise(0.0)
        return F.round((1 - damping) * F.sum(mass), 12).alias(score)

    return (
        union_by_name(frontiers)
        .groupBy("host")
        .agg(*map(sum_retained_mass, SCORE_COLUMNS))
    )
