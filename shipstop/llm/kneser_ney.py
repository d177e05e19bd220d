"""An interpolated modified Kneser-Ney trigram model with counts sharded across the cluster.

Smoothing follows Chen and Goodman (1998), with three discounts per order. Words are hashed into a
fixed vocabulary, so the per-word statistics have a bounded size and are broadcast. Bigram and
trigram tables grow with the corpus and are sharded by their last two words. This bounds skew: even
a hot word pair cannot have more distinct trigrams than the vocabulary size.

Probabilities are stored as ``backoff(u, v) * (excess(u, v, w) + P(w | v))``. The last two words of
a trigram are the context of the next one, so a single shard holds everything that a position
contributes to its document's log probability, and scoring needs only one join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, octet_length

from shipstop.llm.corpus import stage
from shipstop.llm.parcels import (
    PARCEL_SCHEMA,
    partition_into_parcels,
    iter_document_slices,
    pack,
    shard_of_id,
    sum_vectors,
    unpack,
)
from shipstop.llm.words import (
    TokenizedTexts,
    lookup_sorted,
    concat_ranges,
    mix64,
    iter_text_slices,
)
from shipstop.operators.joins import union_by_name

WORD_BITS = 20
VOCAB_SIZE = 2**WORD_BITS
BOUNDARY_ID = 0
# Fallback discounts for counts of 0, 1, 2 and 3+ when there is too little text to estimate them.
DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Approximate amount of training text whose counts go into each shard.
SHARD_BYTES = 3 * 2**20
MAX_SHARDS = 2**22
# Each shard is replicated so that every replica (lane) scores about this many positions.
LANE_POSITIONS = 800_000
# Fraction of rows sampled to estimate shard load. Affects only partitioning, not results.
MEASURED_SHARE = 0.05

# A trigram (u, v, w) is bit-packed into an integer key in the order v, w, u. The backoff of a
# context (v, w) is stored under a trigram key with a sentinel value for u.
_LAST_WORD = _NO_WORD = VOCAB_SIZE - 1
# Log probabilities are summed in fixed point, so results do not depend on summation order.
_UNITS_PER_NAT = 2**16
_COUNTS_SCHEMA = "shard int, bigrams binary, trigrams binary, spectra array<long>"
_PERPLEXITY_SCHEMA = "doc_id long, tokens long, perplexity double"


class _WordTables(NamedTuple):
    """Per-word lookup tables of unigram probability, context count and backoff weight."""

    unigram: np.ndarray
    total: np.ndarray
    backoff: np.ndarray
    bigram_discounts: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: a table of ``shard``, ``bigrams`` and ``weights``, plus word tables."""

    table: DataFrame
    shards: int
    words: Broadcast

    @classmethod
    def train(cls, documents: DataFrame, min_count: int = 2) -> KneserNeyModel:
        """Train on the ``text`` column, pruning trigrams seen fewer than ``min_count`` times.

        The probability mass of pruned trigrams goes to the bigram backoff. Null and blank texts
        are ignored. An empty corpus gives a uniform model.
        """
        texts = documents.select("text")
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        shards = min(total_bytes // SHARD_BYTES + 1, MAX_SHARDS)
        by_shard = texts.mapInArrow(
            partial(_partition_trigram_counts, shards), PARCEL_SCHEMA
        ).groupBy("shard")
        counts = stage(
            by_shard.applyInArrow(
                lambda parcels: _aggregate_shard_counts(parcels, min_count),
                _COUNTS_SCHEMA,
            )
        )
        count_of_counts = counts.agg(
            *(F.sum(col("spectra")[i]) for i in range(8))
        ).first()
        trigram_discounts = estimate_discounts(count_of_counts[4:])

        def compute_weights(parcels, shard):
            return pa.Table.from_batches(
                [_compute_shard_weights(parcels, shard, trigram_discounts, shards)]
            )

        bigrams = counts.select("shard", "bigrams")
        by_context = counts.select("trigrams").mapInArrow(
            partial(_partition_by_context, shards), PARCEL_SCHEMA
        )
        cogrouped = by_context.groupBy("shard").cogroup(bigrams.groupBy("shard"))
        weights = stage(cogrouped.applyInArrow(compute_weights, PARCEL_SCHEMA)).toDF(
            "shard", "weights"
        )
        word_stats = sum_vectors(bigrams, _compute_word_stats, 5 * VOCAB_SIZE).reshape(
            5, VOCAB_SIZE
        )
        word_tables = _build_word_tables(
            word_stats, estimate_discounts(count_of_counts[:4])
        )
        sc = texts.sparkSession.sparkContext
        return cls(union_by_name([bigrams, weights]), shards, sc.broadcast(word_tables))

    def perplexities(self, documents: DataFrame, passes: int = 4) -> DataFrame:
        """Return ``doc_id``, ``tokens`` and ``perplexity`` for each document that contains words.

        ``tokens`` counts the words plus the end-of-text token.

        Trigrams take more space than their source text, so the join is split into ``passes``. Each
        pass scans all documents for a fraction of the shards and needs only that fraction of the
        disk space.
        """
        texts = documents.where(col("doc_id").isNotNull()).select("doc_id", "text")
        shards, word_tables, lanes = self.shards, self.words, self._lanes(texts)
        num_doc_shards = int(lanes.sum()) // 2 + 1
        lane_counts = texts.sparkSession.createDataFrame(
            pa.table({"shard": np.arange(shards, dtype=np.int32), "lanes": lanes})
        )
        salted_shard = explode(
            expr(f"sequence(shard, shard + (lanes - 1) * {shards}, {shards})")
        )
        lanes, passes = texts.sparkSession.sparkContext.broadcast(lanes), min(
            passes, shards
        )

        def score(parcels, model):
            return pa.Table.from_batches(
                [_score_positions(parcels, model, word_tables.value, num_doc_shards)]
            )

        def run_pass(turn: int) -> DataFrame:
            positions = texts.mapInArrow(
                partial(_partition_positions, lanes, turn, passes), PARCEL_SCHEMA
            )
            model = self.table.where(col("shard") % passes == turn).join(
                lane_counts, "shard"
            )
            model = model.select(
                salted_shard.alias("shard"), "bigrams", "weights"
            ).groupBy("shard")
            return stage(
                positions.groupBy("shard")
                .cogroup(model)
                .applyInArrow(score, PARCEL_SCHEMA)
            )

        partial_sums = union_by_name(map(run_pass, range(passes))).groupBy("shard")
        return partial_sums.applyInArrow(
            lambda parcels: _total(parcels), _PERPLEXITY_SCHEMA
        )

    def _lanes(self, texts: DataFrame) -> np.ndarray:
        shards = self.shards

        def count_positions_by_shard(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for _, values in iter_text_slices(batch["text"]):
                yield np.bincount(
                    _assign_shards(_extract_trigrams(values)[1], shards),
                    minlength=shards,
                )

        sample_counts = sum_vectors(
            texts.sample(MEASURED_SHARE, seed=0), count_positions_by_shard, shards
        )
        return (sample_counts / MEASURED_SHARE // LANE_POSITIONS + 1).astype(np.int32)


def word_ids(words: TokenizedTexts) -> np.ndarray:
    """Hash each word to its vocabulary index."""
    return (words.stutter_hashes() % np.uint64(VOCAB_SIZE - 2)).astype(np.int64) + 1


def estimate_discounts(count_of_counts: Iterable[int | None]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    n = np.array([value or 0 for value in count_of_counts], float)
    if n.all():
        counts = np.arange(1, 4)
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.array(DEFAULT_DISCOUNTS)


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3)]


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _extract_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's row index and key, padding texts with two boundary tokens per side.

    The last trigram of a text predicts no token. Its last two words are the first one's context.
    """
    words = TokenizedTexts(texts)
    token_ids = np.full(len(words) + 2 * len(texts) + 2, BOUNDARY_ID, np.int64)
    token_ids[np.arange(len(words)) + 2 * words.text + 2] = word_ids(words)
    trigrams = (token_ids[1:-1] << WORD_BITS | token_ids[2:]) << WORD_BITS | token_ids[
        :-2
    ]
    rows = np.arange(len(texts))
    sizes = np.where(words.counts > 0, words.counts + 2, 0)
    return (
        np.repeat(rows, sizes),
        trigrams[concat_ranges(words.first[:-1] + 2 * rows, sizes)],
    )


def _context_keys(trigrams: np.ndarray) -> np.ndarray:
    """Return the backoff lookup key for each trigram's context (its first two words)."""
    pair = (trigrams & _LAST_WORD) << WORD_BITS | trigrams >> 2 * WORD_BITS
    return pair << WORD_BITS | _NO_WORD


def _assign_shards(trigrams: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(trigrams >> WORD_BITS) % np.uint64(shards)).astype(np.int64)


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return [
        unique_keys,
        *(np.bincount(inverse, column).astype(np.int64) for column in columns),
    ]


def _merge_bigram_counts(parcels: Iterable[pa.Scalar]) -> list[np.ndarray]:
    """Unpack sorted bigrams, their counts and continuation counts (distinct preceding words)."""
    return unpack(parcels, np.int64, np.int64, np.int32)


def _partition_trigram_counts(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            trigrams, counts = np.unique(
                _extract_trigrams(texts)[1], return_counts=True
            )
            yield partition_into_parcels(
                _assign_shards(trigrams, shards), trigrams, counts.astype(np.int32)
            )


def _aggregate_shard_counts(parcels: pa.Table, min_count: int) -> pa.Table:
    trigrams, counts = _sum_by_key(*unpack(parcels["parcel"], np.int64, np.int32))
    predicts_token = trigrams >> WORD_BITS != BOUNDARY_ID
    bigrams, bigram_counts, continuation_counts = _sum_by_key(
        trigrams >> WORD_BITS, counts, predicts_token
    )
    keep_mask = predicts_token & (counts >= min_count)
    return pa.table(
        {
            "shard": parcels["shard"][:1],
            "bigrams": [
                pack(bigrams, bigram_counts, continuation_counts.astype(np.int32))
            ],
            "trigrams": [pack(trigrams[keep_mask], counts[keep_mask])],
            "spectra": [
                np.append(
                    _count_of_counts(continuation_counts),
                    _count_of_counts(counts[predicts_token]),
                )
            ],
        }
    )


def _partition_by_context(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for parcel in (parcel for batch in batches for parcel in batch["trigrams"]):
        trigrams, counts = unpack([parcel], np.int64, np.int64)
        yield partition_into_parcels(
            _assign_shards(_context_keys(trigrams), shards), trigrams, counts
        )


def _compute_shard_weights(
    parcels: pa.Table, shard: pa.Table, discounts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Compute a shard's context backoff and trigram excess weights, partitioned by target shard."""
    trigrams, counts = unpack(parcels["parcel"], np.int64, np.int64)
    bigrams, bigram_counts, _ = _merge_bigram_counts(shard["bigrams"])
    contexts, inverse = np.unique(_context_keys(trigrams), return_inverse=True)
    total = lookup_sorted(bigrams, bigram_counts, contexts >> WORD_BITS)
    discounted = _apply_discounts(counts, discounts)
    backoff_mass = total - np.bincount(inverse, discounted)
    keys = np.append(trigrams, contexts)
    weights = np.append(discounted / backoff_mass[inverse], backoff_mass / total)
    return partition_into_parcels(
        _assign_shards(keys, shards), keys, weights.astype(np.float32)
    )


def _compute_word_stats(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield five per-word statistics as one flat vector per shard.

    These are the total continuation count of the bigrams starting with the word, how many of those
    counts are 1, 2 and 3+, and the number of distinct words that precede it.
    """
    for parcel in batch["bigrams"]:
        bigrams, _, continuation_counts = _merge_bigram_counts([parcel])
        bigrams = bigrams[continuation_counts > 0]
        continuation_counts = continuation_counts[continuation_counts > 0]
        first = bigrams >> WORD_BITS
        second = bigrams & _LAST_WORD
        bin_indices = np.append(
            np.minimum(continuation_counts, 3) * VOCAB_SIZE + first,
            4 * VOCAB_SIZE + second,
        )
        word_stats = np.bincount(bin_indices, minlength=5 * VOCAB_SIZE)
        word_stats[:VOCAB_SIZE] = np.bincount(first, continuation_counts, VOCAB_SIZE)
        yield word_stats


def _build_word_tables(
    word_stats: np.ndarray, bigram_discounts: np.ndarray
) -> _WordTables:
    total = word_stats[0]
    continuation_counts = word_stats[4]
    discounted = _apply_discounts(
        continuation_counts, estimate_discounts(_count_of_counts(continuation_counts))
    ) / max(continuation_counts.sum(), 1)
    unigram = discounted + (1 - discounted.sum()) / VOCAB_SIZE
    backoff = np.where(
        total > 0, bigram_discounts @ word_stats[:4] / np.maximum(total, 1), 1
    )
    tables = (
        table.astype(np.float32) for table in (unigram, np.maximum(total, 1), backoff)
    )
    return _WordTables(*tables, bigram_discounts)


def _partition_positions(
    lanes: Broadcast, turn: int, passes: int, batches: Iterable[pa.RecordBatch]
):
    shards = len(lanes.value)
    for doc_ids, texts in iter_document_slices(batches):
        rows, trigrams = _extract_trigrams(texts)
        shard = _assign_shards(trigrams, shards)
        pass_indices = np.flatnonzero(shard % passes == turn)
        pass_doc_ids = doc_ids[rows[pass_indices]]
        shard = shard[pass_indices]
        yield partition_into_parcels(
            shard + shards * shard_of_id(pass_doc_ids, lanes.value[shard]),
            trigrams[pass_indices],
            pass_doc_ids,
        )


def _score_positions(
    parcels: pa.Table, model: pa.Table, word_tables: _WordTables, num_doc_shards: int
) -> pa.RecordBatch:
    """Compute each document's partial surprisal and token count for the positions in one lane."""
    query_trigrams, doc_ids = unpack(parcels["parcel"], np.int64, np.int64)
    trigrams, inverse = np.unique(query_trigrams, return_inverse=True)
    model_bigrams, _, continuation_counts = _merge_bigram_counts(
        model["bigrams"].drop_null()
    )
    keys, weights = unpack(model["weights"].drop_null(), np.int64, np.float32)
    order = np.argsort(keys)
    keys = keys[order]
    weights = weights[order].astype(float)

    bigrams = trigrams >> WORD_BITS
    prev_word = bigrams >> WORD_BITS
    word = bigrams & _LAST_WORD
    discounted = _apply_discounts(
        lookup_sorted(model_bigrams, continuation_counts, bigrams),
        word_tables.bigram_discounts,
    )
    bigram_probs = (
        discounted / word_tables.total[prev_word]
        + word_tables.backoff[prev_word] * word_tables.unigram[word]
    )
    predicts_token = bigrams != BOUNDARY_ID
    log_probs = predicts_token * np.log(
        lookup_sorted(keys, weights, trigrams) + bigram_probs
    )
    log_probs += lookup_sorted(keys, np.log(weights), trigrams | _NO_WORD)
    partial_sums = _sum_by_key(
        doc_ids, np.rint(-log_probs * _UNITS_PER_NAT)[inverse], predicts_token[inverse]
    )
    return partition_into_parcels(
        shard_of_id(partial_sums[0], num_doc_shards), *partial_sums
    )


def _total(parcels: pa.Table) -> pa.Table:
    doc_ids, surprisal_units, tokens = _sum_by_key(
        *unpack(parcels["parcel"], np.int64, np.int64, np.int64)
    )
    perplexities = np.exp(surprisal_units / _UNITS_PER_NAT / tokens)
    return pa.table({"doc_id": doc_ids, "tokens": tokens, "perplexity": perplexities})
