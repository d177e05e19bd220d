"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from shipstop.llm.corpus import prepare_session, read_table, stage
from shipstop.llm.decontamination import remove_contamination
from shipstop.llm.jaccard_join import drop_near_duplicates
from shipstop.llm.perplexity_filter import keep_low_perplexity_documents
from shipstop.llm.queries import packing_manifest, read_trusted_ids
from shipstop.llm.secret_scan import redact_secrets


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language, no words, or no ID."""
    return keep_low_perplexity_documents(docs, read_trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the text and drop documents with no other content."""
    return _unwrap_documents(
        remove_contamination(
            _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
        )
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, including encoded ones. All rows are kept and null text stays null."""
    prepare_session(spark)
    return _unwrap_documents(redact_secrets(_wrap_documents(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    prepare_session(spark)
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the text and nest the full row in a struct so operators cannot overwrite columns."""
    return docs.select("text", struct("*").alias("row"))


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    """Restore the nested rows, updating ``text`` and ``n_chars`` where the text changed."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        new_length = when(col("text") != col("row.text"), length("text"))
        row = row.withField("n_chars", coalesce(new_length, "row.n_chars"))
    return wrapped_df.select(row.alias("row")).select("row.*")
