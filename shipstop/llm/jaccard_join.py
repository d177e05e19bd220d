"""Cluster near-duplicate documents using an exact Jaccard join with adaptive prefix filtering.

If two identically ordered sets share ``o`` shingles, their prefixes of ``size - o + m`` shingles
share at least ``m``. Candidate pairs are generated from the prefixes for ``m = 1`` and verified
only if their extended prefixes have ``m`` matches. A longer prefix costs more to compare but prunes
more pairs, so ``m`` is chosen per document; see Wang, Li and Feng, "Can We Beat the Prefix
Filtering?" (2012).

Only cluster membership is needed, so documents already in the same cluster are never compared.
Identical sets are deduplicated to one representative before the join. The remaining sets first
probe one leader per shingle, which clusters a group of near-duplicates in linear time; then every
pair that still spans two clusters is probed.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shipstop.llm.corpus import broadcast_if_small, frees_scratch, filter_by_ids, stage
from shipstop.llm.shingle_sets import build_shingle_sets
from shipstop.operators.components import connected_components
from shipstop.operators.joins import lookup

# Approximate number of probes per tile when salting the join on a shingle.
TILE_PROBES = 1_000_000
# Try additional leaders while the average number of probes per posting exceeds this threshold.
PROBES_PER_POSTING = 16


@frees_scratch
def similarity_classes(
    documents: DataFrame, width: int = 5, percent: int = 75, most_matches: int = 6
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and its cluster's ``component_id``.

    Each document is split on ASCII whitespace, lowercased (A-Z only) and converted to a set of
    ``width``-word shingles; a shorter text is a single shingle. Two documents are linked when their
    Jaccard similarity is at least ``percent`` / 100, and each connected component is labelled with
    its minimum id. ``most_matches`` caps the required prefix matches and never affects the result.

    A null or blank text has an empty set and forms a singleton cluster. Rows with a null id and
    extra columns are ignored. Rows sharing an id count as one document and should be duplicates.
    """
    sizes, overlapping_sets = build_shingle_sets(documents, width, percent)
    duplicates = broadcast_if_small(_find_exact_duplicates(overlapping_sets))
    sets = overlapping_sets.join(duplicates, "doc_id", "left_anti")
    clusters = _cluster_similar_sets(
        stage(_build_prefixes(sets, percent, most_matches)), sets, percent
    )
    doc_nodes = sizes.join(duplicates, "doc_id", "left").withColumn(
        "node", coalesce("representative", "doc_id")
    )
    return lookup(doc_nodes, clusters, ["node"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "node").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per ``similarity_classes`` cluster: the lowest id, with all its columns."""
    clusters = similarity_classes(documents, width, percent)
    root_ids = clusters.where(col("doc_id") == col("component_id")).select("doc_id")
    root_counts = stage(documents.groupBy("doc_id").count().join(root_ids, "doc_id"))
    unique_rows = filter_by_ids(documents, root_counts.where(col("count") == 1))
    duplicate_rows = filter_by_ids(documents, root_counts.where(col("count") > 1))
    return unique_rows.union(duplicate_rows.dropDuplicates(["doc_id"]))


def required_matches(percent: int, most_matches: int) -> Column:
    """Return the number of prefix matches that minimizes a set's estimated cost.

    A prefix gets one inverted index hit for each occurrence of its shingles in another set. Each
    hit on the shortest prefix costs a prefix comparison. A candidate needs ``m`` hits, which bounds
    how many remain to incur a full set comparison.
    """
    min_overlap = _ceil_div(col("size") * percent, 100)

    def prefix_length(matches: Column | int) -> Column:
        return (F.size("shingles") - min_overlap + matches).cast("int")

    def count_hits(matches: Column | int) -> Column:
        prefix = F.slice("frequencies", 1, prefix_length(matches))
        return aggregate(
            prefix, lit(0.0), lambda total, frequency: total + frequency - 1
        )

    def estimate_cost(matches: Column) -> Column:
        selectivity = least(lit(1.0), count_hits(matches) / matches / count_hits(1))
        return struct(
            prefix_length(matches) + selectivity * col("size"), matches.alias("matches")
        )

    match_counts = sequence(lit(1), least(lit(most_matches), min_overlap))
    return array_min(transform(match_counts, estimate_cost))["matches"]


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def _min_overlap(left_size: Column, right_size: Column, percent: int) -> Column:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    return _ceil_div((left_size + right_size) * percent, 100 + percent)


def _find_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to its ``representative``, the lowest id with the same set."""
    fingerprints = sets.select("doc_id", "fingerprint").dropna()
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative")
    )
    members = lookup(fingerprints, representatives, ["fingerprint"], "inner").drop(
        "fingerprint"
    )
    return members.where(col("doc_id") != col("representative"))


def _build_prefixes(sets: DataFrame, percent: int, most_matches: int) -> DataFrame:
    """Compute each set's required ``matches`` and the ``prefix`` of its ``shared`` shingles.

    A prefix is long enough for the set's own matches against any smaller set, and for the maximum
    matches that a larger set can require. ``oddness`` measures average shingle rarity, so it is
    lowest for the most central set in a group of near-duplicates.
    """
    size, shared = col("size"), F.size("shingles")
    probe_length = shared - _ceil_div(size * percent, 100) + col("matches")
    index_length = shared - _min_overlap(size, size, percent) + most_matches
    rarity = aggregate(
        "frequencies", lit(0.0), lambda total, frequency: total + 1 / frequency
    )
    return sets.withColumn("matches", required_matches(percent, most_matches)).select(
        "doc_id",
        "size",
        "matches",
        shared.alias("shared"),
        F.slice("shingles", 1, greatest(probe_length, index_length).cast("int")).alias(
            "prefix"
        ),
        ((size - shared + rarity) / size).alias("oddness"),
    )


def _build_postings(prefixes: DataFrame, percent: int) -> DataFrame:
    """Explode the shortest prefixes by shingle; ``follow`` counts the set's remaining shingles."""
    length = (col("shared") - _ceil_div(col("size") * percent, 100) + 1).cast("int")
    shingles = posexplode_outer(F.slice("prefix", 1, length)).alias("place", "shingle")
    return prefixes.select("*", shingles).selectExpr(
        "shingle",
        "doc_id",
        "size",
        "oddness",
        "shared - place - 1 AS follow",
        "doc_id AS class",
    )


def _cluster_similar_sets(
    prefixes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a lower id."""
    clusters = prefixes.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
    postings = _build_postings(prefixes, percent)
    prev_probe_count = math.inf

    def merge_clusters(probes: DataFrame) -> DataFrame:
        edges = stage(
            _verify_pairs(
                _filter_candidate_pairs(probes, prefixes, percent), sets, percent
            )
        )
        return (
            clusters if edges.isEmpty() else connected_components(edges.union(clusters))
        )

    for iteration in count():
        sort_key = xxhash64("doc_id", lit(iteration)) if iteration else col("oddness")
        clusters = merge_clusters(_pair_with_first_posting(postings, sort_key))
        postings = stage(_get_multi_class_postings(postings, clusters))
        posting_count, probe_count = postings.agg(
            F.count("*"), F.sum("outsiders")
        ).first()
        if not posting_count:
            return clusters
        if (
            probe_count <= PROBES_PER_POSTING * posting_count
            or 2 * probe_count > prev_probe_count
        ):
            return merge_clusters(_across_classes(postings))
        prev_probe_count = probe_count


def _posting_struct() -> Column:
    return struct("size", "doc_id", "follow", "class")


def _pair_with_first_posting(postings: DataFrame, sort_key: Column) -> DataFrame:
    """Pair each posting (``one``) with its shingle's first posting by ``sort_key`` (``other``)."""
    first_posting = F.min(struct(sort_key, _posting_struct().alias("posting")))[
        "posting"
    ]
    leaders = postings.groupBy("shingle").agg(first_posting.alias("other"))
    all_postings = postings.select("shingle", _posting_struct().alias("one"))
    return lookup(all_postings, leaders, ["shingle"], "inner")


def _get_multi_class_postings(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return postings of shingles that span multiple clusters, with current cluster labels.

    Adds each shingle's ``largest`` cluster, its total number of ``postings``, and the number of
    postings outside the largest cluster (``outsiders``).
    """
    unlabelled = postings.select("shingle", "doc_id", "size", "oddness", "follow")
    labelled = unlabelled.join(clusters, col("doc_id") == col("node"), "left").select(
        *unlabelled.columns, coalesce("root", "doc_id").alias("class")
    )
    largest = F.max(struct("count", "class"))
    cluster_counts = labelled.groupBy("shingle", "class").count()
    shingle_stats = cluster_counts.groupBy("shingle").agg(
        largest["class"].alias("largest"),
        F.sum("count").alias("postings"),
        (F.sum("count") - largest["count"]).alias("outsiders"),
    )
    return lookup(
        labelled, shingle_stats.where(col("outsiders") > 0), ["shingle"], "inner"
    )


def _across_classes(postings: DataFrame) -> DataFrame:
    """Generate each cross-cluster pair once per shingle, salting the join into bounded tiles."""
    num_tiles = _ceil_div(col("postings") * col("outsiders"), TILE_PROBES)
    in_largest_cluster = col("class") == col("largest")
    minority_postings = postings.where(~in_largest_cluster).select(
        "shingle",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        _posting_struct().alias("one"),
    )
    all_postings = postings.select(
        "shingle",
        pmod(xxhash64("doc_id"), num_tiles).alias("tile"),
        _posting_struct().alias("other"),
        in_largest_cluster.alias("is_inside"),
    )
    is_canonical_pair = col("is_inside") | (col("one.class") < col("other.class"))
    return all_postings.join(minority_postings, ["shingle", "tile"]).where(
        is_canonical_pair
    )


def _join_pair_columns(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` for both documents in each pair, as the structs ``small`` and ``large``."""
    for side in ("small", "large"):
        side_df = table.select(
            col("doc_id").alias(f"{side}_id"), struct(*columns).alias(side)
        )
        pairs = pairs.join(side_df, f"{side}_id")
    return pairs


def _filter_candidate_pairs(
    probes: DataFrame, prefixes: DataFrame, percent: int
) -> DataFrame:
    """Keep the pairs whose extended prefixes have as many matches as the larger set requires."""
    # Posting structs compare by their leading fields: size, then id.
    small = least("one", "other")
    large = greatest("one", "other")
    min_overlap = _min_overlap(small["size"], large["size"], percent)
    candidates = probes.where(
        (col("one.class") != col("other.class"))
        & (least("one.follow", "other.follow") + 1 >= min_overlap)
    )
    ids = small["doc_id"].alias("small_id"), large["doc_id"].alias("large_id")
    pairs = candidates.select(*ids).distinct()

    overlap = _min_overlap(col("small.size"), col("large.size"), percent)
    matches = col("large.matches")
    extended_prefixes = [
        F.slice(
            f"{side}.prefix", 1, (col(f"{side}.shared") - overlap + matches).cast("int")
        )
        for side in ("small", "large")
    ]
    joined = _join_pair_columns(pairs, prefixes, "size", "matches", "shared", "prefix")
    return joined.where(F.size(array_intersect(*extended_prefixes)) >= matches).select(
        pairs.columns
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    overlap = F.size(array_intersect("small.shingles", "large.shingles"))
    is_similar = overlap >= _min_overlap(col("small.size"), col("large.size"), percent)
    return (
        _join_pair_columns(pairs, sets, "size", "shingles")
        .where(is_similar)
        .select(pairs.columns)
    )
