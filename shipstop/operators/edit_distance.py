"""An exact Levenshtein distance join that avoids all-pairs comparison in large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from shipstop.functions.columns import evaluate_once
from shipstop.operators.bloom import bloom_prefilter
from shipstop.operators.joins import anti_join, semi_join, union_by_name
from shipstop.storage import materialize, materialize_and_count

# A group with at most this many strings on its smaller side is compared directly. This takes
# linear time and is cheaper than generating signatures.
DIRECT_PARTNERS = 64

# A string of length n has about n^d deletion variants, so longer strings are split into segments.
MAX_SHORT_TEXT_LENGTH = 32


def fuzzy_join(
    probes: DataFrame, targets: DataFrame, group_cols: Sequence[str], max_distance: int
) -> DataFrame:
    """Join each ``probe`` to every ``target`` in its group within ``max_distance`` edits.

    Both inputs must be deduplicated, have no null group keys or strings, and share no column names
    except ``group_cols``. The result has the columns of both plus ``distance``, in code points.
    ``probes`` is read more than once.

    Large groups use signature blocking: strings are compared only if they share a signature, which
    strings within ``max_distance`` always do. Neither strategy misses a match.
    """
    group_cols = list(group_cols)
    targets = materialize(bloom_prefilter(targets, probes, group_cols))
    grouped = union_by_name([probes, targets]).groupBy(*group_cols)
    smaller_side_count = least(count("probe"), count("target")).alias("texts")
    large_groups, large_group_count = materialize_and_count(
        grouped.agg(smaller_side_count).where(col("texts") > DIRECT_PARTNERS)
    )
    if not large_group_count:
        return _filter_by_distance(probes.join(targets, group_cols), max_distance)

    direct_pairs = anti_join(probes, large_groups, group_cols).join(targets, group_cols)
    signature_matches = fuzzy_join_by_signature(
        semi_join(probes, large_groups, group_cols),
        semi_join(targets, large_groups, group_cols),
        group_cols,
        max_distance,
    )
    return union_by_name(
        [_filter_by_distance(direct_pairs, max_distance), signature_matches]
    )


def fuzzy_join_by_signature(
    probes: DataFrame, targets: DataFrame, group_cols: Sequence[str], max_distance: int
) -> DataFrame:
    """Like ``fuzzy_join``, for groups known to be large. ``group_cols`` may be empty."""
    probe_signatures, target_signatures = _add_signatures(probes, targets, max_distance)
    keys = [*group_cols, "signature"]
    pairs = probe_signatures.join(
        bloom_prefilter(target_signatures, probe_signatures, keys), keys
    )
    return _filter_by_distance(pairs.drop("signature"), max_distance).distinct()


def prefilter_targets(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return a superset of the targets within ``max_distance`` of a probe, without pairing them."""
    probe_signatures, target_signatures = _add_signatures(probes, targets, max_distance)
    candidates = bloom_prefilter(target_signatures, probe_signatures, ["signature"])
    return (
        semi_join(candidates, probe_signatures, ["signature"])
        .drop("signature")
        .distinct()
    )


def _add_signatures(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> tuple[DataFrame, ...]:
    probe_length = length("probe")
    target_length = length("target")
    short_probes = probes.where(probe_length <= MAX_SHORT_TEXT_LENGTH + max_distance)
    long_probes = probes.where(probe_length > MAX_SHORT_TEXT_LENGTH - max_distance)
    probe_signatures = union_by_name(
        [
            _deletion_variants(short_probes, "probe", max_distance),
            _pieces(long_probes, "probe", max_distance, slack=max_distance),
        ]
    )
    target_signatures = union_by_name(
        [
            _deletion_variants(
                targets.where(target_length <= MAX_SHORT_TEXT_LENGTH),
                "target",
                max_distance,
            ),
            _pieces(
                targets.where(target_length > MAX_SHORT_TEXT_LENGTH),
                "target",
                max_distance,
                slack=0,
            ),
        ]
    )
    return probe_signatures, target_signatures


def _filter_by_distance(pairs: DataFrame, max_distance: int) -> DataFrame:
    has_similar_length = F.abs(length("probe") - length("target")) <= max_distance
    distance = evaluate_once(levenshtein("probe", "target"))
    scored_pairs = pairs.where(has_similar_length).withColumn("distance", distance)
    return scored_pairs.where(col("distance") <= max_distance)


def _deletion_variants(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Hash every variant with up to d deletions. Strings within d edits always share a variant."""
    variants = df.withColumns({"variant": col(column), "cut": lit(1)})
    for _ in range(max_distance):
        # Delete from left to right; a position just past the end is a no-op.
        positions = explode(sequence("cut", length("variant") + 1))
        variants = variants.withColumn("cut", positions).withColumn(
            "variant", overlay("variant", lit(""), col("cut"), lit(1))
        )
    return variants.select(*df.columns, xxhash64("variant").alias("signature"))


def _pieces(df: DataFrame, column: str, max_distance: int, slack: int) -> DataFrame:
    """Hash d + 1 segments per string. After d edits, one is intact and shifted by at most d.

    Targets are segmented once. Probes are segmented for every length and offset within ``slack``.
    """

    def explode_within_slack(centre: Column) -> Column:
        return explode(sequence(centre - slack, centre + slack))

    def get_segment_start(index: Column) -> Column:
        return (index * col("length") / (max_distance + 1)).cast("int")

    segments = (
        df.withColumn("length", explode_within_slack(length(column)))
        .withColumn("piece", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("start", explode_within_slack(get_segment_start(col("piece"))))
        .where(col("start") >= 0)
    )
    segment_length = get_segment_start(col("piece") + 1) - get_segment_start(
        col("piece")
    )
    segment = substring(column, col("start") + 1, segment_length)
    return segments.select(
        *df.columns, xxhash64("length", "piece", segment).alias("signature")
    )
