"""A Bloom filter stored as a DataFrame, so no single process has to hold all of it.

This is a blocked Bloom filter: each key sets all its bits in one 64-bit word. Building it takes one
``bit_or`` aggregation, and probing it takes one equi-join on the word index.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from shipstop.functions.columns import evaluate_once
from shipstop.operators.joins import semi_join, lookup
from shipstop.operators.salting import key_hash
from shipstop.operators.sizing import fits_broadcast, estimate_broadcast_size
from shipstop.storage import materialize_and_count

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6

# Load factors tried so the filter fits in a broadcast. False positive rates: about 0.4, 4 and 25%.
_LOAD_FACTORS = (1, 2, 4)


class BloomFilter(NamedTuple):
    """A filter's non-zero words (``word`` and ``bits`` columns) and its total length in words."""

    words: DataFrame
    length: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter sized for the distinct ``keys`` of ``df``."""
        hashes = df.select(xxhash64(*keys).alias("hash")).distinct()
        hashes, num_keys = materialize_and_count(hashes)
        num_words = num_keys // KEYS_PER_WORD + 1
        return cls(_words(hashes, num_words), num_words)

    def passing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all rows of ``df`` whose key is in the filter, plus any false positives."""
        hash_col = xxhash64(*keys)
        probes = df.withColumn("word", pmod(hash_col, lit(self.length)))
        missing_bits = _bit_mask(hash_col).bitwiseAND(bitwise_not("bits"))
        return (
            lookup(probes, self.words, ["word"], "inner")
            .where(missing_bits == 0)
            .select(df.columns)
        )


def bloom_prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` to keys in ``other`` ahead of an exact join, allowing false positives.

    A Bloom filter of the keys is broadcast, so ``df`` is filtered without a shuffle. Falls back to
    ``semi_join`` if no filter is small enough to broadcast. Null keys never match. ``other`` is
    read more than once.
    """
    hash_col = key_hash(df, keys)
    hashes = other.dropna(subset=list(keys)).select(hash_col.alias("hash"))
    num_keys = hashes.agg(approx_count_distinct("hash")).first()[0]
    sizes = (
        num_keys // (KEYS_PER_WORD * load_factor) + 1 for load_factor in _LOAD_FACTORS
    )
    broadcastable_sizes = (
        size
        for size in sizes
        if fits_broadcast(df.sparkSession, estimate_broadcast_size(size, 2))
    )
    if (num_words := next(broadcastable_sizes, None)) is None:
        return semi_join(df, other, keys)

    words = broadcast(_words(hashes, num_words).toDF("_word", "_bits"))
    missing_bits = _bit_mask(col("_hash")).bitwiseAND(bitwise_not("_bits"))
    might_contain = (pmod("_hash", lit(num_words)) == col("_word")) & (
        missing_bits == 0
    )
    probes = df.dropna(subset=list(keys)).withColumn("_hash", evaluate_once(hash_col))
    return probes.join(words, might_contain, "left_semi").drop("_hash")


def _words(hashes: DataFrame, num_words: int) -> DataFrame:
    by_word = hashes.groupBy(pmod("hash", lit(num_words)).alias("word"))
    return by_word.agg(bit_or(_bit_mask(col("hash"))).alias("bits"))


def _bit_mask(hash_col: Column) -> Column:
    """Build a key's bit mask, taking each bit position from six bits of a second hash."""
    positions = [
        shiftrightunsigned(xxhash64(hash_col), 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
