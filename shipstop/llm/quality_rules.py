"""Quality rules based on repetition metrics and a trusted-to-corpus likelihood ratio.

Unigrams and bigrams are hashed into buckets. The first pass counts them in the trusted documents
and in the whole corpus, giving two fixed-size multinomials. The second pass scores each document
by its mean log ratio, as in Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), but with a threshold instead of sampling. Texts are never shuffled as long as
the trusted ids are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shipstop.llm.corpus import flag_by_ids, with_struct_fields
from shipstop.llm.parcels import sum_vectors
from shipstop.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    interval_mask,
    mix64,
    iter_text_slices,
    text_udf,
)

BUCKET_BITS = 20
NUM_BUCKETS = 2**BUCKET_BITS
# Smoothing pseudocount per corpus bucket, scaled by the trusted fraction for the target.
PRIOR_COUNT = 8.0

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " log_ratio double"
)


def apply_quality_rules(
    documents: DataFrame, trusted: DataFrame, threshold: float = -0.25
) -> DataFrame:
    """Compute quality metrics and flags for each row's ``text``, tokenized on ASCII whitespace.

    ``trusted`` lists the ``doc_id`` of the target documents. Adds or replaces these columns:

    - ``is_trusted``, ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``log_ratio``: mean over unigrams and bigrams, in nats. A document's own counts are excluded
      from both multinomials, so trusted documents get no advantage. It is 0 if the document has
      no words or there is no trusted text;
    - ``base_failed``: fewer than 20 words, or more than 30 percent of them in repeated 8-grams;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``threshold``.

    Null text has no words and fails. Duplicate rows are each counted and get the same result.
    """
    flagged = flag_by_ids(documents, trusted, "is_trusted")
    counts = sum_vectors(
        flagged.select("text", "is_trusted"), _count_buckets, 2 * NUM_BUCKETS
    )
    untrusted_counts, target_counts = counts.reshape(2, NUM_BUCKETS)
    multinomials = documents.sparkSession.sparkContext.broadcast(
        (target_counts, untrusted_counts + target_counts)
    )

    metrics_udf = text_udf(partial(_compute_metrics, multinomials), _METRICS_SCHEMA)
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return with_struct_fields(flagged, metrics_udf("text", "is_trusted")).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def hash_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    token_hashes = words.stutter_hashes()
    bigram_starts = np.flatnonzero(words.text[1:] == words.text[:-1])
    hashes = np.append(
        token_hashes,
        mix64(mix64(token_hashes[bigram_starts]) + token_hashes[bigram_starts + 1]),
    )
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    return np.append(words.text, words.text[bigram_starts]).astype(np.int64), buckets


def _count_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    is_trusted = batch.column(1).to_numpy(zero_copy_only=False)
    for row_slice, texts in iter_text_slices(batch.column(0)):
        rows, buckets = hash_ngrams(TokenizedTexts(texts))
        yield np.bincount(
            is_trusted[row_slice][rows] * NUM_BUCKETS + buckets,
            minlength=2 * NUM_BUCKETS,
        )


def _compute_metrics(multinomials: Broadcast, texts: list[bytes], is_trusted: pa.Array):
    words = TokenizedTexts(texts)
    return (
        words.counts,
        [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        _compute_log_ratios(
            words, is_trusted.to_numpy(zero_copy_only=False), *multinomials.value
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts, window_hashes = words.windows(REPEAT_WINDOW)
    doc_window_keys = window_hashes + mix64(words.text[starts])
    _, inverse, counts = np.unique(
        doc_window_keys, return_inverse=True, return_counts=True
    )
    starts = starts[counts[inverse] > 1]
    is_repeated = interval_mask(starts, starts + REPEAT_WINDOW, len(words))
    return np.bincount(words.text[is_repeated], minlength=len(words.counts))


def _compute_log_ratios(
    words: TokenizedTexts,
    is_trusted: np.ndarray,
    target_counts: np.ndarray,
    corpus_counts: np.ndarray,
):
    if not target_counts.any():
        return np.zeros(len(words.counts))
    rows, buckets = hash_ngrams(words)
    unique_keys, term_counts = np.unique(
        rows << BUCKET_BITS | buckets, return_counts=True
    )
    rows = unique_keys >> BUCKET_BITS
    buckets = unique_keys & (NUM_BUCKETS - 1)
    scaled_target = (target_counts[buckets] - term_counts * is_trusted[rows]) * (
        corpus_counts.sum() / target_counts.sum()
    )
    log_ratios = np.log(
        (scaled_target + PRIOR_COUNT)
        / (corpus_counts[buckets] - term_counts + PRIOR_COUNT)
    )
    return np.bincount(rows, term_counts * log_ratios, len(words.counts)) / np.maximum(
        2 * words.counts - 1, 1
    )
