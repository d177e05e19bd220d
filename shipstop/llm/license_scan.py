"""Detect license notices in documents using only built-in Spark functions.

Shingles are word bigrams. Templates are split into chunks of a few shingles, and documents into
sliding windows of twice that length with 50% overlap, so each chunk of a notice is fully contained
in some window. MinHash LSH generates candidate templates by joining window bands to chunk bands.
Candidates are then verified by the exact containment of the template's shingles in one text span.

Shingles that appear in no template cannot contribute to containment. Filtering them out before
windowing increases window-to-chunk similarity and leaves most windows with nothing to hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    lag,
    lead,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shipstop.llm.corpus import broadcast_if_small, stage
from shipstop.llm.license_notices import NOTICE_TEMPLATES, LicenseTemplate

# Maximum shingles per chunk. The minimum is half this size, and windows are twice this size.
CHUNK_SIZE = 4
ROWS_PER_BAND = 2
# Maximum span length as a multiple of the template length, to allow for inserted names.
MATCH_SPAN_FACTOR = 1.5

# To be detected, a notice must retain at least this many shingles of one chunk in one window.
_MIN_SHARED_SHINGLES = CHUNK_SIZE // 2
MIN_SIMILARITY = _MIN_SHARED_SHINGLES / (
    2 * CHUNK_SIZE + CHUNK_SIZE - _MIN_SHARED_SHINGLES
)

_MATCHES_TYPE = "array<struct<license: string, containment: double, end_word: int>>"


def required_bands(max_miss_rate: float) -> int:
    """Return the number of LSH bands needed to miss a chunk with probability <= ``max_miss_rate``.

    A band collides with probability ``similarity ** rows``. The worst case is a window that
    contains half of a chunk and is otherwise filled with shingles from other templates.
    """
    return math.ceil(
        math.log(max_miss_rate) / math.log1p(-(MIN_SIMILARITY**ROWS_PER_BAND))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICE_TEMPLATES,
    containment: float = 0.9,
    max_miss_rate: float = 0.01,
) -> DataFrame:
    """Return ``doc_id`` and its ``matches``, sorted by license, for each input row.

    Each match holds the ``license``, the ``containment`` of its best template and the exclusive
    ``end_word`` of the matched span. A template matches if one span contains at least the
    ``containment`` fraction of its distinct shingles, ignoring case and punctuation. Among
    overlapping matches in one family only the best is kept, with ties going to the longest
    template. ``max_miss_rate`` bounds the false negative probability for the least similar chunk;
    the probability is far lower for an intact notice.

    Rows with null or empty text or a null id have no matches. Rows that share an id are scanned
    together, and other columns are ignored. Each template must have at least three words.
    """
    template_shingles = _build_template_shingles(documents.sparkSession, templates)
    num_bands = required_bands(max_miss_rate)
    chunks = template_shingles.groupBy("template", "chunk").agg(
        collect_set("shingle").alias("shingles")
    )
    lsh_index = chunks.select("template", _explode_minhash_bands(num_bands)).distinct()
    shingle_lookup = broadcast_if_small(template_shingles.drop("chunk").distinct())

    doc_shingles = _explode_shingles(documents.select("doc_id", "text"))
    hits = stage(doc_shingles.join(shingle_lookup, "shingle", "left_semi"))
    window_id = (col("place") / CHUNK_SIZE).cast("int")
    windows = (
        hits.withColumn("window", explode(array(window_id - 1, window_id)))
        .groupBy("doc_id", "window")
        .agg(collect_set("shingle").alias("shingles"))
        .where(size("shingles") >= _MIN_SHARED_SHINGLES)
    )
    collisions = windows.select("doc_id", _explode_minhash_bands(num_bands)).join(
        broadcast_if_small(lsh_index), "band"
    )
    candidates = collisions.select("doc_id", "template").distinct()

    shared_shingles = hits.join(candidates, "doc_id").join(
        shingle_lookup, ["template", "shingle"]
    )
    verified = _find_best_spans(shared_shingles).where(
        col("containment") >= containment
    )
    result = documents.select("doc_id").join(
        _select_best_matches(verified), "doc_id", "left"
    )
    return result.withColumn(
        "matches", coalesce("matches", array().cast(_MATCHES_TYPE))
    )


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its first word's index as ``place``."""
    other_cols = [name for name in texts.columns if name != "text"]
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    # Using a generator stops Catalyst from re-tokenizing the text in each inferred filter.
    tokenized = texts.select(*other_cols, explode(array(words)).alias("words"))
    exploded = tokenized.select("*", posexplode("words").alias("place", "word"))
    shingle = xxhash64("word", get("words", col("place") + 1)).alias("shingle")
    return exploded.where(col("place") + 1 < size("words")).select(
        *other_cols, "place", shingle
    )


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each template shingle with its ``chunk``, template size and maximum span length."""
    rows = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    template_window = Window.partitionBy("template")
    length = count("*").over(template_window)
    template_shingles = _explode_shingles(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    ).select(
        "template",
        "license",
        "family",
        "shingle",
        floor(col("place") * ceil(length / CHUNK_SIZE) / length).alias("chunk"),
        size(collect_set("shingle").over(template_window)).alias("size"),
        ceil(length * MATCH_SPAN_FACTOR).cast("int").alias("reach"),
    )
    template_shingles = stage(
        template_shingles.where(col("size") >= _MIN_SHARED_SHINGLES)
    )
    if template_shingles.select("template").distinct().count() < len(templates):
        raise ValueError("a license template needs at least three words")
    return template_shingles


def _explode_minhash_bands(num_bands: int) -> Column:
    """Generate one row per band of the MinHash signature of ``shingles``."""

    def hash_band(band_id: Column) -> Column:
        def minhash(row: int) -> Column:
            return array_min(
                transform("shingles", lambda x: xxhash64(x, band_id, lit(row)))
            )

        return xxhash64(*map(minhash, range(ROWS_PER_BAND)))

    return explode_outer(transform(sequence(lit(1), lit(num_bands)), hash_band)).alias(
        "band"
    )


def _find_best_spans(shared_shingles: DataFrame) -> DataFrame:
    """Find each candidate's span of ``reach`` positions with the most distinct template shingles.

    As the span slides over the text, a shingle adds 1 on entry unless it is already present, and
    subtracts 1 on exit unless it has recurred. A running sum of the deltas scores all spans in
    one pass.
    """
    position = col("place")
    max_span = col("reach")
    shingle_window = Window.partitionBy("doc_id", "template", "shingle").orderBy(
        "place"
    )
    is_new = coalesce(
        position - lag("place").over(shingle_window) >= max_span, lit(True)
    )
    is_last = coalesce(
        lead("place").over(shingle_window) - position >= max_span, lit(True)
    )
    flagged = shared_shingles.withColumns(
        {"enters": is_new.cast("int"), "leaves": is_last.cast("int")}
    )
    deltas = flagged.selectExpr(
        "*", "stack(2, place, enters, place + reach, -leaves) AS (at, step)"
    )
    running_count = F.sum("step").over(
        Window.partitionBy("doc_id", "template").orderBy("at")
    )
    best_span = F.max(struct("inside", (-col("at")).alias("earliness")))
    return (
        deltas.withColumn("inside", running_count)
        .groupBy("doc_id", "template", "license", "family", "size")
        .agg(
            (best_span["inside"] / col("size")).alias("containment"),
            (2 - best_span["earliness"]).alias("end_word"),
        )
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Drop matches that overlap a better one in the same family, then keep the best per license."""
    start = expr("end_word - size AS start")
    match = struct("license", "containment", "size", "end_word", start, "family")
    # A document has at most one match per template.
    grouped = verified.groupBy("doc_id").agg(
        sort_array(collect_list(match)).alias("all")
    )

    def suppresses(other: Column, current: Column) -> Column:
        overlaps = (current["start"] < other["end_word"]) & (
            other["start"] < current["end_word"]
        )
        score, other_score = (
            array(m["containment"], m["size"]) for m in (current, other)
        )
        return (other["family"] == current["family"]) & overlaps & (other_score > score)

    def drop_dominated(
        matches: Column | str, dominates: Callable[[Column, Column], Column]
    ) -> Column:
        return F.filter(
            matches,
            lambda current: ~exists(matches, lambda other: dominates(other, current)),
        )

    filtered = grouped.select(
        "doc_id", drop_dominated("all", suppresses).alias("standing")
    )
    best = drop_dominated(
        "standing",
        lambda other, current: (other.license == current.license) & (other > current),
    )
    matches = transform(best, lambda m: m.dropFields("size", "start", "family"))
    return filtered.select("doc_id", matches.alias("matches"))
