"""Test that operators avoid shuffling document text and recover from lost shuffle output."""

import re

import pytest

from shipstop.llm import corpus, queries
from tests.support import assert_rows, physical_plan, rows
from tests.test_recovery import lose_shuffle_output


def test_packing_is_deterministic_when_tasks_are_recomputed(
    spark, sample_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_df = queries.packed_documents(spark, sample_dir)
    sc = spark.sparkContext
    partition_ids = list(range(packed_df.rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(packed_df.rdd, list, partition_ids[::2])
    lose_shuffle_output(spark)
    rows_after_loss = sc.runJob(packed_df.rdd, list, partition_ids[1::2])
    assert rows_before_loss and rows_after_loss
    assert_rows(packed_df.select("*"), map(tuple, rows_before_loss + rows_after_loss))


def test_text_is_hashed_before_label_join_shuffle(
    spark, sample_dir, configure, monkeypatch
):
    def abort_with_plan(df):
        raise InterruptedError(physical_plan(df))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "materialize", abort_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        queries.perplexity_verdicts(spark, sample_dir)
    assert re.search(
        r"Exchange hashpartitioning\(doc_id.*\n.*xxhash64\(text", str(exc_info.value)
    )


@pytest.mark.parametrize("broadcasts", ["10m", "-1"], ids=["broadcast", "shuffle"])
def test_bitmap_filter_selects_exactly_the_given_ids(spark, configure, broadcasts):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    docs_df, ids_df = (spark.range(-300, 300, step).toDF("doc_id") for step in (1, 7))
    assert_rows(corpus.filter_by_ids(docs_df, ids_df.union(ids_df)), rows(ids_df))
