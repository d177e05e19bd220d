"""Batch tiny records into binary parcels to avoid Spark's per-row overhead during shuffles.

A parcel holds all records from one text slice for one shard. Its columns are split into byte
planes and compressed, so high-order bytes and runs of repeated values take almost no space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shipstop.llm.words import sizes_to_offsets, run_bounds, iter_text_slices

PARCEL_SCHEMA = "shard int, parcel binary"

_PARCEL_ARROW_SCHEMA = pa.schema({"shard": pa.int32(), "parcel": pa.binary()})
_VECTOR_CHUNK_SIZE = 2**13
# Modulus and multiplier of the Park-Miller random number generator.
_PRIME, _STRIDE = 2**31 - 1, 48271


def iter_document_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield a partition's ``doc_id`` and ``text`` values one slice at a time."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            yield batch["doc_id"][row_slice].to_numpy().astype(np.int64), texts


def shard_of_id(doc_id, num_shards: int):
    """Hash ids of any stride across shards, identically for NumPy arrays and Spark columns."""
    return (doc_id % _PRIME + _PRIME) * _STRIDE % _PRIME % num_shards


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns into one compressed parcel."""
    return zstandard.compress(_to_byte_planes(columns).tobytes(), 1)


def partition_into_parcels(
    shard_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one parcel per non-empty shard, preserving record order within each shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    planes = _to_byte_planes([column[order] for column in columns])
    bounds = run_bounds(shard_ids[order])
    compress = zstandard.ZstdCompressor(1).compress
    parcels = [
        compress(planes[:, start:end].tobytes())
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        [shard_ids[order[bounds[:-1]]].astype(np.int32), parcels],
        schema=_PARCEL_ARROW_SCHEMA,
    )


def unpack(parcels: Iterable[pa.Scalar], *dtypes: type) -> list[np.ndarray]:
    """Deserialize parcels into concatenated columns of the given dtypes."""
    bounds = sizes_to_offsets([np.dtype(dtype).itemsize for dtype in dtypes])
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [b"", *(decompress(parcel.as_py()) for parcel in parcels)]
    planes = np.hstack(
        [np.frombuffer(buffer, np.uint8).reshape(bounds[-1], -1) for buffer in buffers]
    )
    return [
        np.ascontiguousarray(planes[start:end].T).ravel().view(dtype)
        for start, end, dtype in zip(bounds, bounds[1:], dtypes)
    ]


def sum_vectors(
    df: DataFrame,
    vectorize: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the length-``size`` integer vectors that ``vectorize`` yields for each batch of ``df``.

    Each task computes a partial sum. The partial sums are shuffled and merged by chunk, so only
    the final total is collected to the driver.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            vector.astype(np.int64) for batch in batches for vector in vectorize(batch)
        )
        if np.any(total):
            indices = np.flatnonzero(total).astype(np.int32)
            yield partition_into_parcels(
                indices // _VECTOR_CHUNK_SIZE, indices, total[indices]
            )

    def sum_parcels(parcels: Iterable[pa.Scalar]) -> np.ndarray:
        total = np.zeros(size, np.int64)
        for parcel in parcels:
            indices, counts = unpack([parcel], np.int32, np.int64)
            total[indices] += counts
        return total

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum_parcels(parcel for batch in batches for parcel in batch["parcel"])
        indices = np.flatnonzero(total).astype(np.int32)
        yield partition_into_parcels(
            indices // _VECTOR_CHUNK_SIZE, indices, total[indices]
        )

    summed = (
        df.mapInArrow(sum_partition, PARCEL_SCHEMA)
        .repartition("shard")
        .mapInArrow(merge_partial_sums, PARCEL_SCHEMA)
    )
    return sum_parcels(summed.toArrow()["parcel"])


def _to_byte_planes(columns: Iterable[np.ndarray]) -> np.ndarray:
    planes = [
        np.ascontiguousarray(column)[:, None].view(np.uint8).T for column in columns
    ]
    return np.ascontiguousarray(np.vstack(planes))
