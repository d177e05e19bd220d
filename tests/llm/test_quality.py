"""Test both quality filters against reference implementations and held-out labels."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit, when

from shipstop.llm import kneser_ney
from shipstop.llm.kneser_ney import VOCAB_SIZE, KneserNeyModel, word_ids
from shipstop.llm.perplexity_filter import classify_by_perplexity
from shipstop.llm.quality_rules import (
    NUM_BUCKETS,
    PRIOR_COUNT,
    apply_quality_rules,
    hash_ngrams,
)
from shipstop.llm.words import TokenizedTexts
from tests.llm.support import make_documents, generate_text
from tests.support import assert_rows, make_df, rows

# Synthetic, deliberately corrupted text.
JUNK_TEXTS = [
    " ".join(f"{word}&&&" for word in generate_text(seed, 200).split())
    for seed in range(12)
]
CLEAN_DOCS = [(seed, generate_text(seed, 300)) for seed in range(60)]
EDGE_CASE_DOCS = [
    (100, None),
    (101, ""),
    *[(102, "a  b\r\n \n \na  b\r\na  b\n #|é😀")] * 2,
    (103, f"{generate_text(1, 9)} x {generate_text(1, 9)} {generate_text(2, 41)}"),
    (104, "ba " * 50),
    (105, generate_text(105, 100_000)),
    (None, generate_text(106, 100)),
]


def ids(spark, values):
    return make_df(spark, "doc_id bigint", [(value,) for value in values])


def reference_trigrams(text):
    tokens = [0, 0, *word_ids(TokenizedTexts([text.encode()])).tolist(), 0]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_model(texts, min_count):
    """Build the textbook recursive Kneser-Ney probability function from n-gram counts."""
    counts = {
        3: Counter(trigram for text in texts for trigram in reference_trigrams(text))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounted = defaultdict(float)
    totals = Counter()
    discounted_totals = Counter()
    for order, ngrams in counts.items():
        count_freqs = Counter(ngrams.values())
        scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        discounts = {
            k: k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k]
            for k in (1, 2, 3)
        }
        for ngram, count in ngrams.items():
            discounted[ngram] = (
                0
                if order == 3 and count < min_count
                else count - discounts[min(count, 3)]
            )
            totals[ngram[:-1]] += count
            discounted_totals[ngram[:-1]] += discounted[ngram]

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if ngram[1:] else 1 / VOCAB_SIZE
        context = ngram[:-1]
        if not totals[context]:
            return backoff_prob
        return (
            discounted[ngram]
            + (totals[context] - discounted_totals[context]) * backoff_prob
        ) / totals[context]

    return probability


@pytest.mark.parametrize("least_count", [1, 2])
def test_sharded_perplexity_matches_reference_model(spark, monkeypatch, least_count):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(kneser_ney, "LANE_POSITIONS", 10_000)
    monkeypatch.setattr(kneser_ney, "MEASURED_SHARE", 1.0)
    probability = reference_model([text for _, text in CLEAN_DOCS], least_count)
    model = KneserNeyModel.train(
        make_documents(spark, [*CLEAN_DOCS, *EDGE_CASE_DOCS[:2]]), least_count
    )
    eval_docs = [*CLEAN_DOCS[:3], *EDGE_CASE_DOCS, (-7, JUNK_TEXTS[0])]

    expected = {}
    for doc_id, text in eval_docs:
        if text and doc_id is not None:
            log_probs = [
                math.log(probability(trigram)) for trigram in reference_trigrams(text)
            ]
            expected[doc_id] = math.exp(-sum(log_probs) / len(log_probs))
    result_df = model.perplexities(make_documents(spark, eval_docs), passes=2).select(
        "doc_id", "perplexity"
    )
    assert model.shards > 2
    assert dict(rows(result_df)) == pytest.approx(expected, rel=1e-4)


def test_perplexity_filter_uses_per_language_thresholds_and_handles_edge_cases(spark):
    other_lang_docs = [
        (200 + seed, generate_text(seed, 300).upper()) for seed in range(5)
    ]
    docs_df = make_documents(
        spark, [*CLEAN_DOCS, *EDGE_CASE_DOCS, *other_lang_docs, (-7, JUNK_TEXTS[0])]
    )
    docs_df = docs_df.withColumn("lang", when(col("doc_id") >= 200, "shouted"))
    result_df = classify_by_perplexity(docs_df, ids(spark, [None, 0, *range(55), 100]))
    verdicts = rows(result_df.select("doc_id", "kept"))
    assert len(verdicts) == docs_df.count()
    assert {doc_id for doc_id, kept in verdicts if not kept} - {102} == {
        -7,
        100,
        101,
        None,
    }


def test_perplexity_without_documents_or_trusted_text(spark):
    docs_df = make_documents(spark, [(1, JUNK_TEXTS[0]), (2, None)]).withColumn(
        "lang", lit("xx")
    )
    result_df = classify_by_perplexity(docs_df, ids(spark, []))
    assert_rows(result_df.select("doc_id", "kept"), [(1, True), (2, False)])
    assert classify_by_perplexity(docs_df.limit(0), ids(spark, [1])).isEmpty()


def reference_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_rule_metrics_and_log_ratios_match_reference(spark):
    docs = [*CLEAN_DOCS, *EDGE_CASE_DOCS, *enumerate(JUNK_TEXTS, start=300)]
    trusted_ids = [*range(40), 105]
    result_df = apply_quality_rules(
        make_documents(spark, docs), ids(spark, [None, 0, *trusted_ids])
    )
    metric_cols = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in docs]
    assert_rows(result_df.select("doc_id", *metric_cols), expected)

    ngram_bags = [
        (key, Counter(hash_ngrams(TokenizedTexts([(text or "").encode()]))[1]))
        for key, text in docs
    ]
    raw_counts, target_counts = Counter(), Counter()
    for doc_id, bag in ngram_bags:
        raw_counts.update(bag)
        target_counts.update(bag if doc_id in trusted_ids else ())
    totals = raw_counts.total(), target_counts.total()
    prior = PRIOR_COUNT * totals[1] / totals[0]

    def log_ratio(bucket, count, is_trusted):
        target_prob = (target_counts[bucket] - count * is_trusted + prior) / (
            totals[1] + prior * NUM_BUCKETS
        )
        raw_prob = (raw_counts[bucket] - count + PRIOR_COUNT) / (
            totals[0] + PRIOR_COUNT * NUM_BUCKETS
        )
        return count * math.log(target_prob / raw_prob)

    assert dict(rows(result_df.select("doc_id", "log_ratio"))) == pytest.approx(
        {
            key: sum(log_ratio(*item, key in trusted_ids) for item in bag.items())
            / (bag.total() or 1)
            for key, bag in ngram_bags
        }
    )
    rejected_ids = {
        doc_id for (doc_id,) in rows(result_df.where("NOT kept").select("doc_id"))
    }
    assert rejected_ids == {100, 101, 102, 104, *range(300, 312)}


def test_rules_without_documents_or_trusted_text(spark):
    result_df = apply_quality_rules(
        make_documents(spark, [(1, JUNK_TEXTS[0])]), ids(spark, [])
    )
    assert_rows(result_df.select("log_ratio", "kept"), [(0.0, True)])
    assert apply_quality_rules(make_documents(spark, []), ids(spark, [1])).isEmpty()


@pytest.mark.parametrize(
    ("judge", "good_kept"),
    [(apply_quality_rules, 0.96), (classify_by_perplexity, 0.995)],
)
def test_predicts_held_out_labels(spark, large_sample_dir, judge, good_kept):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    docs_df = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    result_df = judge(docs_df, labels_df.where("doc_id % 2 = 0 AND quality = 1"))
    holdout_df = result_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        rows(holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > good_kept and keep_rates[0] < 0.07
