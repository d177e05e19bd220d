"""Test the FM-index and contamination span detection against brute-force search."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipstop.llm import queries
from shipstop.llm.decontamination import find_contamination, remove_contamination
from shipstop.llm.definitions import BENCHMARK_OVERLAP_SQL
from shipstop.llm.fm_index import NO_SYMBOL, FMIndex, build_suffix_array
from tests.llm.support import assert_matches_sql, make_documents, generate_text
from tests.support import assert_rows, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
ITEM_TEXT = " ".join(f"w{number}é" for number in range(14))
BENCHMARK_ITEMS = [
    (10, ITEM_TEXT),
    (9, ITEM_TEXT),
    (2, "Short, item"),
    (3, "?!"),
    (4, None),
    (None, "anonymous"),
]
TEXTS = [
    (1, f"É😀 before. {ITEM_TEXT.replace('w', 'W')}! After"),
    (2, " ".join(ITEM_TEXT.split()[:9])),
    (3, " ".join(ITEM_TEXT.split()[9:])),
    (4, "short item short-ITEM and short\nitem"),
    (4, "short item short-ITEM and short\nitem"),
    (5, None),
    (6, ""),
    (7, ITEM_TEXT.upper()),
    (None, "anonymous"),
    (8, f"{generate_text(1, 600_000)} {ITEM_TEXT} {generate_text(2, 10)}"),
]


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + n] for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words) if ngrams else 0):
            if words[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), ",".join(sorted(matched_item_ids))


@settings(max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    terminated = [*symbols, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert build_suffix_array(np.array(terminated)).tolist() == expected_suffix_array

    index = FMIndex(np.array(symbols, int), alphabet=4, sampling=5)
    _, positions = index.find(np.array([[*pattern, NO_SYMBOL]]))
    assert sorted(positions) == [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


def test_benchmark_overlap_matches_sql(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, BENCHMARK_OVERLAP_SQL)


@pytest.mark.parametrize(
    "block_bytes", [2**20, 80], ids=["one block", "several blocks"]
)
def test_edge_cases_match_brute_force(spark, block_bytes):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    result_df = find_contamination(
        make_documents(spark, TEXTS), benchmark_df, block_bytes=block_bytes
    )
    assert_rows(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"),
        [(doc_id, *brute_force_contamination(text)) for doc_id, text in TEXTS],
    )


def test_removes_merged_spans_and_preserves_remaining_text(spark):
    cleaned_df = remove_contamination(
        make_documents(spark, TEXTS[:-1]),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    )
    updated_texts = {1: "É😀 before. \n! After", 4: "\n and \n"}
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [
            (doc_id, updated_texts.get(doc_id, text))
            for doc_id, text in TEXTS[:-1]
            if doc_id
        ],
    )


@pytest.mark.parametrize(
    "block_bytes", [2**20, 80], ids=["one block", "several blocks"]
)
def test_span_removal_does_not_introduce_new_matches(spark, block_bytes):
    halves = " ".join(ITEM_TEXT.split()[:7]), " ".join(ITEM_TEXT.split()[7:])
    texts = [
        (1, f"a short {ITEM_TEXT} item"),
        (2, "so " + " anonymous ".join(halves)),
        (3, "so " + " short item ".join(halves)),
        (4, "anonymous short"),
        (5, "item anonymous"),
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    cleaned_df = remove_contamination(
        make_documents(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    assert_rows(cleaned_df.select("doc_id", "text"), [(4, "\n short"), (5, "item \n")])


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(
        make_documents(spark, TEXTS[1:2]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows(result_df.select("n_words", "n_hit"), [(9, 0)])
