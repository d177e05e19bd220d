"""Find and remove benchmark contamination using an FM-index per shard of training text.

Each task splits its documents into shards of a few megabytes, indexes the words of each shard and
searches it for the benchmark's n-grams. Documents are never shuffled, so skew from a large source
or group of duplicates cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shipstop.llm.corpus import replace_spans, stage, with_struct_fields
from shipstop.llm.fm_index import NO_SYMBOL, FMIndex
from shipstop.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    interval_mask,
    concat_ranges,
    text_udf,
)

BLOCK_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)

# Shard symbol IDs: the document separator, the out-of-vocabulary symbol and the first word ID.
_BETWEEN_DOCUMENTS, _ABSENT, _FIRST_WORD = 1, 2, 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate where a document's ``text`` matches ``window`` consecutive words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item in
    ``benchmark`` (``item_id``, ``text``) with at least one word but fewer than ``window`` is a
    single n-gram. Adds or replaces these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``spans``: maximal runs of matched words, as end-exclusive code point and word offsets;
    - ``item_ids``: the distinct IDs of matched items, as sorted strings; a null ID becomes "".

    Every row, including duplicates, is processed independently and retained. Null text has no
    words, and an empty benchmark matches nothing. The benchmark is broadcast in blocks of about
    ``block_bytes``, with one pass over the documents per block.
    """
    blocks = _blocks(benchmark, window, block_bytes)
    return _apply_searches(
        documents, [partial(_search_shard, block) for block in blocks]
    )


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate as in ``find_contamination`` and replace each span in ``text`` with a newline.

    A document is dropped if all its words match, or if removing a span would create a new match
    across the cut. No remaining text contains a match, and texts without matches are unchanged.
    """
    *earlier_blocks, last_block = _blocks(benchmark, window, block_bytes)
    # Spans are only final after the last block, so recheck the earlier blocks across the cuts.
    searches = [partial(_search_shard, block) for block in earlier_blocks]
    searches += [
        partial(_search_shard, block, across_cuts=True)
        for block in (last_block, *earlier_blocks)
    ]
    annotated_df = _apply_searches(documents, searches)
    retained_df = annotated_df.where(
        (col("n_hit") == 0) | (col("n_hit") < col("n_words"))
    )
    return retained_df.withColumn(
        "text", replace_spans(col("text"), col("spans"), "\n")
    )


def _apply_searches(documents: DataFrame, searches: list[Callable]) -> DataFrame:
    """Apply the searches sequentially, accumulating their findings."""
    annotated_df = documents.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for index, search in enumerate(searches):
        annotated_df = stage(annotated_df) if index else annotated_df
        annotated_df = with_struct_fields(
            annotated_df,
            text_udf(search, _FINDINGS_SCHEMA)("text", "spans", "item_ids"),
        )
    return annotated_df


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Broadcast]:
    """Hash-partition items into blocks of about ``block_bytes`` and broadcast their n-gram indexes."""
    items = benchmark.where(col("text").isNotNull()).select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        col("text").cast("binary"),
    )
    total_bytes = items.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(num_blocks):
        block_df = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _NgramIndex(block_df.collect(), window)
        )


def _words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC, lower=True)


class _NgramIndex:
    """An inverted index from distinct n-grams, stored as rows of word IDs, to benchmark items."""

    def __init__(self, items: list, window: int) -> None:
        words = _words([bytes(item.text) for item in items])
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        starts = concat_ranges(words.first[:-1], ngram_counts)
        item_indices = words.text[starts]
        ngrams = np.full((len(starts), window), NO_SYMBOL, np.int32)
        for offset in range(window):
            in_bounds = starts + offset < words.first[item_indices + 1]
            ngrams[in_bounds, offset] = words.ids[starts[in_bounds] + offset]
        self._rows, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
        ngram_item_pairs = np.unique(ngram_ids.ravel() << 32 | item_indices)
        self._owners = ngram_item_pairs.astype(np.uint32)
        self._first_owner = np.searchsorted(
            ngram_item_pairs >> 32, np.arange(len(self._rows) + 1)
        )
        self._item_ids = [item.item_id for item in items]
        self._vocabulary = words.vocabulary
        self.lengths = (self._rows != NO_SYMBOL).sum(axis=1)

    def in_symbols_of(self, shard: TokenizedTexts) -> np.ndarray:
        """Encode the n-grams with the symbol IDs of the shard's FM-index."""
        word_ids = (
            pc.index_in(shard.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.full(len(self._vocabulary), _ABSENT, np.int32)
        symbols[word_ids[word_ids >= 0]] = np.flatnonzero(word_ids >= 0) + _FIRST_WORD
        return np.where(self._rows == NO_SYMBOL, NO_SYMBOL, symbols[self._rows])

    def item_ids(self, ngram_ids: np.ndarray) -> set[str]:
        """Return the IDs of the items that contain any of the given n-grams."""
        starts = self._first_owner[ngram_ids]
        item_indices = self._owners[
            concat_ranges(starts, self._first_owner[ngram_ids + 1] - starts)
        ]
        return {self._item_ids[index] for index in np.unique(item_indices)}


def _find_ngram_matches(
    ngrams: np.ndarray, words: TokenizedTexts, word_indices: np.ndarray
):
    """Return the n-gram ID and start word of each match, with texts reduced to ``word_indices``."""
    symbol_positions = np.arange(len(word_indices)) + words.text[word_indices]
    symbols = np.full(
        len(word_indices) + len(words.counts), _BETWEEN_DOCUMENTS, np.int32
    )
    symbols[symbol_positions] = words.ids[word_indices] + _FIRST_WORD
    ngram_ids, match_positions = FMIndex(
        symbols, alphabet=len(words.vocabulary) + _FIRST_WORD
    ).find(ngrams)
    return ngram_ids, word_indices[np.searchsorted(symbol_positions, match_positions)]


def _search_shard(
    block: Broadcast,
    texts: list[bytes],
    spans: pa.Array,
    item_ids: pa.Array,
    across_cuts: bool = False,
):
    """Search a shard for one block of n-grams and merge the matches with earlier findings.

    With ``across_cuts``, flag the entire text if it still has a match once its spans are removed.
    """
    ngram_index, words = block.value, _words(texts)
    ngrams = ngram_index.in_symbols_of(words)
    ngram_ids, starts = _find_ngram_matches(ngrams, words, np.arange(len(words)))

    hit_mask = interval_mask(
        starts, starts + ngram_index.lengths[ngram_ids], len(words)
    )
    for word_offset, previous_spans in zip(words.first, spans.to_pylist()):
        for span in previous_spans:
            hit_mask[
                word_offset + span["first_word"] : word_offset + span["end_word"]
            ] = True
    if across_cuts and hit_mask.any():
        remaining_indices = np.flatnonzero(
            np.isin(words.text, words.text[hit_mask]) & ~hit_mask
        )
        _, new_match_starts = _find_ngram_matches(ngrams, words, remaining_indices)
        hit_mask |= np.isin(words.text, words.text[new_match_starts])

    items = item_ids.to_pylist()
    row_ngram_pairs = np.unique(words.text[starts].astype(np.int64) << 32 | ngram_ids)
    rows, group_starts = np.unique(row_ngram_pairs >> 32, return_index=True)
    for row, row_ngram_ids in zip(
        rows, np.split(row_ngram_pairs.astype(np.uint32), group_starts[1:])
    ):
        items[row] = sorted(ngram_index.item_ids(row_ngram_ids).union(items[row]))

    n_hit = np.bincount(words.text[hit_mask], minlength=len(texts))
    merged_spans = [
        _merge_hit_spans(text, words, row, hit_mask) if n_hit[row] else []
        for row, text in enumerate(texts)
    ]
    return words.counts, n_hit, merged_spans, items


def _merge_hit_spans(
    text: bytes, words: TokenizedTexts, row: int, hit_mask: np.ndarray
) -> list[tuple]:
    """Merge consecutive matched words in one text into spans."""
    word_offset = words.first[row]
    boundaries = np.flatnonzero(
        np.diff(
            hit_mask[word_offset : words.first[row + 1]], prepend=False, append=False
        )
    )
    spans, byte_offset, end = [], 0, 0
    for first_word, end_word in boundaries.reshape(-1, 2).tolist():
        start_byte, end_byte = words.byte_span(
            word_offset + first_word, word_offset + end_word
        )
        start = end + len(text[byte_offset:start_byte].decode(errors="replace"))
        end = start + len(text[start_byte:end_byte].decode(errors="replace"))
        byte_offset = end_byte
        spans.append((start, end, first_word, end_word))
    return spans
