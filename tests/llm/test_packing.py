"""Test that sequence packing preserves every token and leaves minimal unused capacity."""

import math
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from shipstop.llm import queries
from shipstop.llm.packing import assemble_sequences, pack_pieces
from shipstop.llm.packing_plan import PackingPattern, plan_sequences
from shipstop.llm.tokens import tokenize_into_pieces
from tests.llm.support import make_documents, generate_text
from tests.support import assert_rows, make_df, rows

TEXTS = [
    (1, "It's ÉCOLE ΟΔΟΣ \u0301x  12.5 \x1c<|endoftext|>😀\r\n'll"),
    *[(2, generate_text(2, 30))] * 2,
    (3, None),
    (4, ""),
    (5, "   "),
    (None, "no id"),
    (6, generate_text(6, 20_000)),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


def reference_pieces(tokenizer_file, texts, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths), math.ceil(sum(sequence_lengths.values()) / capacity)


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.just(10**12)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for lengths, num_sequences in plan_sequences(histogram, 40):
        assert sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            assigned_counts[length] += num_sequences
    assert assigned_counts == histogram


def test_plan_prefers_exact_fit_over_best_fit():
    assert plan_sequences({4: 2, 3: 4}, 10) == [PackingPattern((4, 3, 3), 2)]
    assert plan_sequences({7: 2, 5: 2, 4: 4}, 20) == [PackingPattern((7, 5, 4, 4), 2)]
    assert plan_sequences({5: 3, 1: 1}, 10) == [
        PackingPattern((5, 5), 1),
        PackingPattern((5, 1), 1),
    ]


def test_plan_finds_exact_fit_for_short_pieces():
    assert plan_sequences({4: 400, 3: 300}, 25) == [
        PackingPattern((4, 4, 4, 4, 3, 3, 3), 100)
    ]


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize(
    "mean, spread", [(300, 30), (420, 60), (600, 60), (750, 100), (850, 200)]
)
def test_plan_uses_fewer_sequences_than_best_fit_for_similar_lengths(mean, spread):
    rng = random.Random(mean)
    lengths = [max(round(rng.gauss(mean, spread)), 1) for _ in range(10_000)]
    plan = plan_sequences(Counter(lengths), 2048)
    assert sum(pattern.sequences for pattern in plan) < reference_best_fit(
        lengths, 2048
    )
    assert plan == plan_sequences(Counter(reversed(lengths)), 2048)


def test_plan_is_compact_and_near_optimal_at_trillion_piece_scale():
    rng = random.Random(1)
    histogram = {n: int(rng.uniform(1, 2) * 10**9 * 0.998**n) for n in range(20, 2049)}
    plan = plan_sequences(histogram, 2048)
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert len(plan) < 3 * 2048
    assert sum(pattern.sequences for pattern in plan) < 1.001 * lower_bound


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_token_ids_match_reference_tokenizer(spark, tokenizer_file, by_word):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, TEXTS), tokenizer_file, 50, by_word=by_word
    )
    assert_rows(pieces_df, reference_pieces(tokenizer_file, TEXTS, 50))


def test_pieces_round_trip_through_packed_sequences(spark, tokenizer_file):
    pieces_df = tokenize_into_pieces(make_documents(spark, TEXTS), tokenizer_file, 50)
    packed_df = pack_pieces(
        pieces_df.withColumns(dict.fromkeys(["offset", "rank"], lit("x"))), 50
    )
    count_gapless_sequences(packed_df, 50)
    unpacked = [
        piece.tobytes()
        for _, ids, offsets in rows(assemble_sequences(packed_df))
        for piece in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
    ]
    assert sorted(unpacked) == sorted(
        ids for *_, ids in reference_pieces(tokenizer_file, TEXTS, 50)
    )


def test_packed_documents_minimizes_sequence_count(spark, sample_dir, tokenizer_file):
    texts = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    packed_df = queries.packed_documents(spark, sample_dir)
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in reference_pieces(tokenizer_file, texts, 2048)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    num_sequences, lower_bound = count_gapless_sequences(packed_df, 2048)
    assert num_sequences == lower_bound


def test_equal_length_pieces_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_df = pack_pieces(
        spark.range(9000).selectExpr("id doc_id", "0 piece", "3L length"), 10
    )
    assert count_gapless_sequences(packed_df, 10)[0] == 3000
    assert (
        max(dict(rows(packed_df.groupBy(spark_partition_id()).count())).values()) < 4500
    )


def test_handles_empty_input_and_invalid_piece_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert queries.packing_manifest(make_documents(spark, [])).isEmpty()
    assert_rows(
        pack_pieces(make_df(spark, schema, [(1, 0, None)])), [(1, 0, None, None, None)]
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, schema, [(1, 0, 11)]), 10)
