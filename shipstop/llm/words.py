"""Tokenize texts into flat word arrays within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Target amount of text that a task processes at once. A single longer text is never split.
SLICE_BYTES = 2 * 2**20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield slices of consecutive rows with their UTF-8 texts. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    byte_offsets = sizes_to_offsets(pc.binary_length(binary).to_numpy())
    num_slices = max(round(byte_offsets[-1] / SLICE_BYTES), 1)
    bounds = run_bounds(
        byte_offsets[:-1] * num_slices // (byte_offsets[-1] + 1)
    ).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield slice(start, end), binary[start:end].to_pylist()
    # Workers are reused across tasks, so release Arrow's pooled memory for NumPy and Python.
    pa.default_memory_pool().release_unused()


def text_udf(func: Callable[..., Sequence], schema_ddl: str):
    """Create an Arrow UDF that maps a text column and any other columns to a struct.

    ``schema_ddl`` defines the struct's fields. ``func`` receives one slice of the texts and of the
    other columns, and returns one column per field.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(return_type))

    def apply_to_slices(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = []
        for rows, values in iter_text_slices(texts):
            columns = func(values, *(column[rows] for column in extra_columns))
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or Catalyst re-evaluates it for each filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Text ``t`` spans word indices ``[first[t], first[t + 1])``. Word ``w`` belongs to text
    ``text[w]`` and has the value ``vocabulary[ids[w]]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: list[bytes], separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        data = b" ".join([b"", *texts, b""])
        data = data.lower() if lower else data
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

        buffers = [
            sizes_to_offsets(self._ends - self._starts),
            data.translate(None, separators),
        ]
        encoded_words = pa.Array.from_buffers(
            pa.large_binary(), len(self.text), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        self.ids = encoded_words.indices.to_numpy()
        self.vocabulary = encoded_words.dictionary

    def __len__(self) -> int:
        return len(self.text)

    def byte_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the byte offsets of words ``[start, end)`` within their text."""
        text_offset = self._text_starts[self.text[start]]
        return self._starts[start] - text_offset, self._ends[end - 1] - text_offset

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def stutter_hashes(self) -> np.ndarray:
        """Return word hashes that distinguish consecutive repeats from the first occurrence.

        Otherwise a language model would assign high likelihood to text that only repeats common
        words.
        """
        repeat_counts = np.zeros(len(self), np.uint64)
        repeat_counts[1:] = (self.ids[1:] == self.ids[:-1]) & (
            self.text[1:] == self.text[:-1]
        )
        repeat_counts[1:] += repeat_counts[1:] & repeat_counts[:-1]
        return mix64(self.hashes + repeat_counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a text."""
        num_windows = max(len(self) - width + 1, 0)
        window_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            window_hashes = mix64(
                window_hashes + self.hashes[offset : offset + num_windows]
            )
        starts = np.flatnonzero(
            self.text[:num_windows] == self.text[width - 1 : width - 1 + num_windows]
        )
        return starts, window_hashes[starts]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the value of each query key in the sorted ``keys``, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)
