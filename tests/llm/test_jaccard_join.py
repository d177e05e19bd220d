"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from shipstop.llm import jaccard_join, queries, shingle_sets
from shipstop.llm.definitions import NEAR_DUPLICATE_CLASSES_SQL
from shipstop.llm.jaccard_join import (
    drop_near_duplicates,
    required_matches,
    similarity_classes,
)
from tests.llm.support import assert_matches_sql, make_documents, generate_text
from tests.support import assert_rows, rows


def brute_force_jaccard_join(texts, width=5, threshold_pct=75):
    doc_shingles = {}
    for doc_id, text in texts:
        words = tuple((text or "").encode().lower().split())
        shingles = {
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        }
        doc_shingles[doc_id] = shingles - {()}
    doc_shingles.pop(None, None)
    components = {doc_id: {doc_id} for doc_id in doc_shingles}
    for left, right in combinations(doc_shingles, 2):
        overlap = len(doc_shingles[left] & doc_shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(doc_shingles[left]) + len(doc_shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(doc_shingles[doc_id]), min(components[doc_id]))
        for doc_id in doc_shingles
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_near_duplicate_classes_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, NEAR_DUPLICATE_CLASSES_SQL)


@pytest.mark.parametrize(("width", "percent", "most_matches"), [(1, 75, 6), (2, 60, 3)])
def test_overlapping_sets_near_threshold_match_brute_force(
    spark, monkeypatch, width, percent, most_matches
):
    monkeypatch.setattr(shingle_sets, "SHARD_SHINGLES", 1000)
    monkeypatch.setattr(shingle_sets, "MOST_HOT", 40 * width**2)
    monkeypatch.setattr(jaccard_join, "TILE_PROBES", 500)
    rng = random.Random(width)
    word_lists = [
        [rng.randrange(40) for _ in range(rng.randint(1, 40))] for _ in range(30)
    ]
    for _ in range(370):
        variant = [word for word in rng.choice(word_lists) if rng.random() > 0.1]
        for _ in range(rng.randrange(5)):
            variant.insert(rng.randint(0, len(variant)), rng.randrange(40))
        word_lists.append(variant)
    doc_ids = rng.sample(range(-(10**12), 10**12, 1024), len(word_lists))
    texts = [
        (doc_id, " ".join(map(str, words)))
        for doc_id, words in zip(doc_ids, word_lists)
    ]

    expected = brute_force_jaccard_join(texts, width, percent)
    assert 30 < len({component for *_, component in expected}) < 300
    assert_rows(
        similarity_classes(make_documents(spark, texts), width, percent, most_matches),
        expected,
    )


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *[(1, make_numbered_words(0, 11))] * 2,
        (2, make_numbered_words(1, 12).upper()),
        (3, make_numbered_words(2, 13)),
        (4, make_numbered_words(4, 15)),
        *[(5, None), (6, None), (7, ""), (8, " \t\n")],
        *[
            (9, "two words"),
            (10, " TWO\x0bwords\n"),
            (11, "two words"),
            (12, "É"),
            (13, "é"),
        ],
        (None, make_numbered_words(4, 15)),
        *[(15, long_text), (14, long_text + " and more")],
    ]
    expected = brute_force_jaccard_join(texts)
    assert [component for *_, component in expected[:4]] == [1, 1, 1, 4]
    assert_rows(similarity_classes(make_documents(spark, texts)), expected)

    deduped_df = drop_near_duplicates(make_documents(spark, texts[:-2]))
    assert deduped_df.columns == make_documents(spark, []).columns
    assert_rows(
        deduped_df.select("doc_id"), {(component,) for *_, component in expected[:-2]}
    )


def test_clusters_large_near_duplicate_group_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        jaccard_join, "_across_classes", lambda _: pytest.fail("paired a group")
    )
    text_col = concat_ws(
        " ", lit(make_numbered_words(0, 50)), "id", lit(make_numbered_words(50, 100))
    )
    near_duplicates_df = spark.range(5000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    components_df = similarity_classes(near_duplicates_df)
    assert rows(components_df.groupBy("component_id").count()) == [(0, 5000)]


def test_prefix_extension_stops_before_frequent_shingle(spark):
    def get_required_matches(num_rare):
        frequencies = lit([2] * num_rare + [10_000] * (400 - num_rare))
        df = spark.range(1).withColumns({"size": lit(400), "frequencies": frequencies})
        return (
            df.withColumn("shingles", frequencies)
            .select(required_matches(75, 6))
            .first()[0]
        )

    assert [get_required_matches(num_rare) for num_rare in (101, 103, 200)] == [1, 3, 6]


def test_handles_empty_input(spark):
    assert similarity_classes(make_documents(spark, [])).isEmpty()
