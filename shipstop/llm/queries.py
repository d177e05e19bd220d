"""Queries that run each operator with production settings on the full tables in a directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from shipstop.llm.corpus import read_table, stage
from shipstop.llm.decontamination import find_contamination
from shipstop.llm.jaccard_join import similarity_classes
from shipstop.llm.license_scan import scan_licenses
from shipstop.llm.main_text import extract_main_text, train_extractor
from shipstop.llm.packing import pack_pieces
from shipstop.llm.perplexity_filter import classify_by_perplexity
from shipstop.llm.quality_rules import apply_quality_rules
from shipstop.llm.secret_scan import SECRET_PATTERNS, find_secrets
from shipstop.llm.tokens import tokenize_into_pieces
from shipstop.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from shipstop.llm.warc import read_warc, write_warc
from shipstop.operators.joins import lookup
from shipstop.storage import new_folder_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def archived_pages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back the record metadata for each page.

    A revisit record reports the payload size of the response record it resolves to.
    """
    warc_dir = destination or new_folder_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = stage(
        read_warc(spark, warc_dir).select(
            "page_id",
            "record_type",
            octet_length("payload").cast("long").alias("own_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            coalesce("refers_to_record", "record_id").alias("response"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = (
        records.where(~is_revisit)
        .groupBy("response")
        .agg(
            F.min("page_id").alias("response_page"),
            F.min("own_bytes").alias("payload_bytes"),
        )
    )
    return lookup(records, responses, ["response"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("response_page")).alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on this crawl."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document. The counts and digest cover only unencoded secrets."""
    plaintext_secrets = F.filter(
        "secrets", lambda secret: size(secret["encodings"]) == 0
    )

    def count_secrets(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        sha2(_format_secrets(plaintext_secrets), 256).alias("base_sha256"),
        _format_secrets(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics and classify each document by repetition and similarity to trusted text."""
    documents = read_table(spark, data_dir, "documents")
    return apply_quality_rules(documents, read_trusted_ids(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its host's link graph scores."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the containment of the best match."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("matches").cast("long").alias("n_licenses"),
        array_join("matches.license", ",").alias("licenses"),
        array_max("matches.containment").alias("containment"),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by its perplexity under a model trained on trusted documents."""
    documents = read_table(spark, data_dir, "documents")
    return classify_by_perplexity(documents, read_trusted_ids(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; see ``packing_manifest``."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum in place of its token ids.

    ``tokenizer_dir`` is a directory on the submitting machine and defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).absolute()
    pieces = tokenize_into_pieces(
        documents, f"file://{tokenizer_path}", SEQUENCE_TOKENS, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good quality."""
    return (
        read_table(spark, data_dir, "labels")
        .where(col("quality") == 1)
        .select("doc_id")
    )


def _format_secrets(secrets: Column) -> Column:
    """Format secrets as comma-separated ``kind:start:end`` spans."""
    spans = transform(
        secrets,
        lambda secret: concat_ws(":", secret["kind"], secret["start"], secret["end"]),
    )
    return array_join(spans, ",")
