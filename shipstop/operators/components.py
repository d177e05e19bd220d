"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never exceeds that of the input, and the number of iterations grows with the logarithm
of a component's size, not with its diameter. Neighbourhoods are only aggregated to their minimum,
so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shipstop.operators.joins import lookup
from shipstop.storage import materialize_and_count


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of non-null node ids. Roots have no row of their own.
    """
    src, dst = input_edges.columns
    edges = input_edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges, changed_count = materialize_and_count(edges.distinct())
    while changed_count:
        edges, changed_count = materialize_and_count(
            _small_star(_large_star(edges)), col("moved")
        )
    return edges.select("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour.

    Edges point from the larger node to the smaller, so the minimum is in the ``root`` column.
    """
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("root") == col("least")
    relinked = lookup(edges, _min_neighbours(edges), ["node"], "inner").select(
        when(is_min_neighbour, col("node")).otherwise(col("root")).alias("node"),
        col("least").alias("root"),
        (col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return relinked.groupBy("node", "root").agg(F.max("moved").alias("moved"))
