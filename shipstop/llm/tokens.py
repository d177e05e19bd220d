"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from shipstop.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from shipstop.storage import read_bytes

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Maximum number of distinct words whose token ids are cached per Python worker.
WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 2000
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into pieces of ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``.
    Only a document's last piece may be shorter than ``max_length``. Null or empty text yields only
    the EOS token. Every row produces its own pieces, including duplicates and rows with a null id.
    Other columns are ignored.

    ``tokenizer_file`` is the URI of a Hugging Face ``tokenizers`` file. Set ``by_word`` only for
    a tokenizer that drops whitespace and never merges across it: each distinct word is then
    tokenized once, which produces the same ids several times faster.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        read_bytes(spark, tokenizer_file).decode()
    )
    eos = np.array([eos_token_id], ID_TYPE).tobytes()
    bytes_per_piece = max_length * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                encoded = encoder.by_word(texts) if by_word else encoder.whole(texts)
                pieces = []
                for doc_id, ids in zip(batch["doc_id"][rows].to_pylist(), encoded):
                    ids += eos
                    for piece_index, offset in enumerate(
                        range(0, len(ids), bytes_per_piece)
                    ):
                        piece = ids[offset : offset + bytes_per_piece]
                        length = len(piece) // ID_TYPE.itemsize
                        pieces.append(
                            (
                                doc_id,
                                piece_index,
                                piece_index * max_length,
                                length,
                                piece,
                            )
                        )
                yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    texts = documents.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


class _CachingEncoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The token ids of cached word n are ``_ids[_bounds[n]:_bounds[n + 1]]``.
        self._known = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def whole(self, texts: list[bytes]) -> Iterator[bytes]:
        for text in texts:
            encoding = self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            yield np.array(encoding.ids, ID_TYPE).tobytes()

    def by_word(self, texts: list[bytes]) -> list[bytes]:
        words = TokenizedTexts(texts)
        vocab_indices = (
            pc.index_in(self._known, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(words.vocabulary.take(cache_misses))

        starts = self._bounds[cache_indices][words.ids]
        ends = self._bounds[cache_indices + 1][words.ids]
        ids = self._ids[concat_ranges(starts, ends - starts)]
        # Evict the newest entries, since frequent words tend to be cached early.
        self._known = self._known[:WORD_CACHE_SIZE]
        self._bounds = self._bounds[: WORD_CACHE_SIZE + 1]
        self._ids = self._ids[: self._bounds[-1]]
        return [
            text_ids.tobytes()
            for text_ids in np.split(
                ids, sizes_to_offsets(ends - starts)[words.first[1:-1]]
            )
        ]

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            decoded = [word.decode(errors="replace") for word in batch]
            encoding = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ends = np.searchsorted(
                encoding.word_ids, np.arange(len(batch)), side="right"
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            offsets.append(offsets[-1][-1] + ends)
        self._known = pa.concat_arrays([self._known, words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return _CachingEncoder(definition)
