"""Test that each pipeline stage handles its target records and leaves the others unchanged."""

import pytest

import corpus_pipeline
from shipstop.storage import materialize
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import make_df, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(1000, 30)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 300) for doc_id in range(60)}
# The low-quality text and the credential are synthetic test data.
DIRTY_TEXTS = {
    100: " ".join(f"{word}$$$" for word in generate_text(100, 200).split()),
    101: None,
    102: "",
    103: CLEAN_TEXTS[1],
    104: CLEAN_TEXTS[2] + " ba",
    105: f"{generate_text(105, 300)} start {PASSAGE} end",
    106: f"{generate_text(106, 300)} token%3Dmade-up-value end",
    107: generate_text(107, 50_000),
    None: generate_text(108, 300),
}


def write_corpus(spark, data_dir, texts):
    records = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts
    ]
    tables = {
        "documents": with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, records)),
        "labels": make_df(
            spark, "doc_id bigint, quality int", [(doc_id, 1) for doc_id in CLEAN_TEXTS]
        ),
        "benchmark": make_df(spark, "item_id bigint, text string", [(1, PASSAGE)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_applies_expected_changes(spark, tmp_path):
    docs_df = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (5, CLEAN_TEXTS[5])],
    )
    expected, expected_dtypes = {**CLEAN_TEXTS, **DIRTY_TEXTS}, docs_df.dtypes
    stage_changes = [
        ([100, 101, 102, None], {}),
        ([103, 104], {}),
        ([], {105: DIRTY_TEXTS[105].replace(PASSAGE, "\n")}),
        ([], {106: DIRTY_TEXTS[106].replace("token%3Dmade-up-value", "[REDACTED]")}),
    ]
    for (name, transform), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        docs_df = materialize(transform(spark, docs_df, str(tmp_path)))
        expected = {
            doc_id: updated_texts.get(doc_id, expected[doc_id])
            for doc_id in expected
            if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == expected_dtypes, name
        assert dict(rows(docs_df.select("doc_id", "text"))) == expected, name
    assert docs_df.where("n_chars = length(text) AND spans = 'extra'").count() == len(
        expected
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert sorted(rows(packed_df.where("piece = 0").select("doc_id"))) == [
        (doc_id,) for doc_id in expected
    ]


@pytest.mark.parametrize(
    "apply", [corpus_pipeline.decontaminate, corpus_pipeline.redact]
)
def test_text_rewriting_stages_preserve_null_rows(spark, tmp_path, apply):
    docs_df = write_corpus(spark, tmp_path, [(None, None)] * 2)
    assert rows(apply(spark, docs_df, str(tmp_path))) == rows(docs_df)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
