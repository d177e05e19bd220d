"""Build each document's set of word shingles, ordered by corpus-wide frequency.

Shingles are 64-bit hashes. Most occur in only one document and cannot produce a match, so each set
stores only its size and its shared shingles. The document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from shipstop.llm.corpus import stage
from shipstop.llm.parcels import (
    PARCEL_SCHEMA,
    partition_into_parcels,
    iter_document_slices,
    shard_of_id,
    unpack,
)
from shipstop.llm.words import (
    TokenizedTexts,
    lookup_sorted,
    sizes_to_offsets,
    run_bounds,
    mix64,
)

# Target number of shingle occurrences that a task holds in memory at once.
SHARD_SHINGLES = 750_000
# Maximum number of hot shingles: a hot shingle accounts for at least 1/MOST_HOT of all occurrences.
MOST_HOT = 2**20

_MIN_SLICE_FREQUENCY = 3
_SLICE_STATS_SCHEMA = (
    "doc_id array<long>, size array<long>, shingle array<long>, count array<long>"
)
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int64()),
        "fingerprint": pa.binary(),
    }
)


class ShingleSets(NamedTuple):
    """The result of ``build_shingle_sets``."""

    # The shingle set ``size`` for every ``doc_id``.
    sizes: DataFrame
    # The same columns for documents that meet the overlap threshold, plus the shared ``shingles``
    # (rarest first), their ``frequencies``, and a set ``fingerprint`` if every shingle is shared.
    sharing: DataFrame


def build_shingle_sets(
    documents: DataFrame, width: int, min_shared_percent: int
) -> ShingleSets:
    """Count all shingles and build the sets that are at least ``min_shared_percent`` shared.

    Occurrences are partitioned by shingle and counted within each shard. To avoid skew, hot
    shingles are pre-aggregated per task and their occurrences are partitioned by document instead.
    """
    texts = documents.where(col("doc_id").isNotNull()).select("doc_id", "text")
    slice_stats = stage(
        texts.mapInArrow(partial(_compute_slice_stats, width), _SLICE_STATS_SCHEMA)
    )
    sizes = slice_stats.select(inline(arrays_zip("doc_id", "size")))
    total_occurrences = sizes.agg(F.sum("size")).first()[0] or 0
    sizes = sizes.groupBy("doc_id").agg(F.max("size").alias("size"))
    hot = _broadcast_hot_shingles(slice_stats, total_occurrences)
    shards = total_occurrences // SHARD_SHINGLES + 1

    def count_shingles(parcels):
        return pa.Table.from_batches([_count_shared_shingles(parcels, hot, shards)])

    occurrences = texts.mapInArrow(
        partial(_partition_occurrences, width, hot, shards), PARCEL_SCHEMA
    )
    shared_shingles = occurrences.groupBy("shard").applyInArrow(
        count_shingles, PARCEL_SCHEMA
    )
    sharded_sizes = sizes.withColumn(
        "shard", shard_of_id(col("doc_id"), shards).cast("int")
    )
    cogrouped = shared_shingles.groupBy("shard").cogroup(sharded_sizes.groupBy("shard"))
    sets = cogrouped.applyInArrow(
        lambda parcels, set_sizes: _assemble_sets(
            parcels, set_sizes, min_shared_percent
        ),
        from_arrow_schema(_SETS_SCHEMA),
    )
    return ShingleSets(sizes, stage(sets))


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles."""
    words = TokenizedTexts(texts, lower=True)
    starts, hashes = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for offset in range(width - 1):
        active = words.counts[short_rows] > offset
        short_hashes[active] = mix64(
            short_hashes[active]
            + words.hashes[words.first[short_rows[active]] + offset]
        )
    rows = np.append(words.text[starts], short_rows)
    hashes = np.append(hashes, short_hashes)

    dedup_keys = hashes + mix64(rows)
    order = np.argsort(dedup_keys)
    is_first = np.zeros(len(rows), bool)
    is_first[order[run_bounds(dedup_keys[order])[:-1]]] = True
    return rows[is_first], hashes[is_first].view(np.int64)


def _compute_slice_stats(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice with its set sizes and the counts of its frequent shingles."""
    for doc_ids, texts in iter_document_slices(batches):
        rows, shingles = _hash_shingles(texts, width)
        unique_shingles, counts = np.unique(shingles, return_counts=True)
        is_frequent = counts >= _MIN_SLICE_FREQUENCY
        sizes = np.bincount(rows, minlength=len(texts))
        columns = [
            [doc_ids],
            [sizes],
            [unique_shingles[is_frequent]],
            [counts[is_frequent]],
        ]
        yield pa.record_batch(columns, names=["doc_id", "size", "shingle", "count"])


def _broadcast_hot_shingles(
    slice_stats: DataFrame, total_occurrences: int
) -> Broadcast:
    """Broadcast the sorted hot shingles with a lower bound on each one's frequency."""
    slice_counts = slice_stats.select(inline(arrays_zip("shingle", "count")))
    counts = slice_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    hot = (
        counts.where(col("count") >= total_occurrences / MOST_HOT)
        .toArrow()
        .sort_by("shingle")
    )
    return slice_stats.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot.columns]
    )


def _partition_occurrences(
    width: int, hot: Broadcast, shards: int, batches: Iterable[pa.RecordBatch]
):
    for doc_ids, texts in iter_document_slices(batches):
        rows, shingles = _hash_shingles(texts, width)
        is_hot = lookup_sorted(*hot.value, shingles) > 0
        shard_ids = np.where(
            is_hot, shard_of_id(doc_ids, shards)[rows], shingles % shards
        )
        yield partition_into_parcels(shard_ids, shingles, doc_ids[rows])


def _count_shared_shingles(
    parcels: pa.Table, hot: Broadcast, shards: int
) -> pa.RecordBatch:
    """Return the shared shingles and their frequencies, partitioned by document."""
    shingles, doc_ids = unpack(parcels["parcel"], np.int64, np.int64)
    unique_shingles, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    hot_counts = lookup_sorted(*hot.value, unique_shingles)
    frequencies = np.where(hot_counts > 0, hot_counts, counts)[inverse]
    is_shared = frequencies > 1
    doc_ids = doc_ids[is_shared]
    return partition_into_parcels(
        shard_of_id(doc_ids, shards),
        shingles[is_shared],
        doc_ids,
        frequencies[is_shared],
    )


def _assemble_sets(
    parcels: pa.Table, set_sizes: pa.Table, min_shared_percent: int
) -> pa.Table:
    shingles, doc_ids, frequencies = unpack(
        parcels["parcel"], np.int64, np.int64, np.int64
    )
    order = np.lexsort((shingles, frequencies, doc_ids))
    # Deduplicate (doc_id, shingle) pairs, since duplicate input rows emit the same shingles.
    order = order[
        np.union1d(run_bounds(doc_ids[order]), run_bounds(shingles[order]))[:-1]
    ]
    ids, counts = np.unique(doc_ids[order], return_counts=True)
    set_sizes = set_sizes.sort_by("doc_id")
    sizes = np.maximum(
        lookup_sorted(
            set_sizes["doc_id"].to_numpy(), set_sizes["size"].to_numpy(), ids
        ),
        counts,
    )

    is_candidate = 100 * counts >= min_shared_percent * sizes
    order, offsets = order[np.repeat(is_candidate, counts)], sizes_to_offsets(
        counts[is_candidate]
    ).astype(np.int32)
    shingles, sizes = shingles[order], sizes[is_candidate]
    fingerprints = [
        xxh3_128_digest(shingles[start:end]) if end - start == size else None
        for start, end, size in zip(offsets, offsets[1:], sizes)
    ]
    list_columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (shingles, frequencies[order])
    ]
    return pa.table(
        [ids[is_candidate], sizes, *list_columns, fingerprints], schema=_SETS_SCHEMA
    )
