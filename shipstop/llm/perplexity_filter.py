"""Filter documents by perplexity under a model of trusted text, with per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from shipstop.functions.columns import is_true
from shipstop.llm.corpus import broadcast_if_small, frees_scratch, filter_by_ids, stage
from shipstop.llm.kneser_ney import KneserNeyModel

# Quantiles are computed from per-value counts, so log perplexities are rounded to this precision.
_DECIMAL_PLACES = 3


@frees_scratch
def classify_by_perplexity(
    documents: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.95,
    slack: float = 1.5,
    noise: float = 8.0,
    folds: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``kept`` for each input row.

    ``trusted`` lists the ``doc_id`` of known good documents. Their texts are deduplicated, one in
    ``folds`` is held out, and the model is trained on the rest. Each language's threshold is
    ``slack`` times the given ``quantile`` of its held-out perplexities, which calibrates it on
    unseen good text. Languages with no held-out text fall back to all their documents. Short texts
    have noisier means, so the threshold for n tokens is raised by ``noise / sqrt(n)`` nats.

    A document is kept if its perplexity is at most its threshold, ``limit``. Documents with no
    words or a null id have null for both and are rejected. A null ``lang`` is treated as a separate
    language, duplicate rows get the same result, and other columns are ignored. If there is no
    trusted text, no other documents are rejected.
    """
    text_hashes = documents.select("doc_id", xxhash64("text").alias("digest"))
    trusted_by_hash = text_hashes.join(
        trusted.select("doc_id"), "doc_id", "left_semi"
    ).groupBy("digest")
    splits = stage(
        trusted_by_hash.agg(F.min("doc_id").alias("doc_id")).select(
            "doc_id", (pmod("digest", lit(folds)) == 0).alias("held_out")
        )
    )
    model = KneserNeyModel.train(filter_by_ids(documents, splits.where("NOT held_out")))
    perplexities = model.perplexities(documents)
    scored = documents.select("doc_id", "lang").join(perplexities, "doc_id", "left")
    scored = stage(scored.join(splits, "doc_id", "left"))

    log_perplexity = F.round(log("perplexity"), _DECIMAL_PLACES)
    log_quantile = coalesce(
        percentile(when(col("held_out"), log_perplexity), quantile),
        percentile(log_perplexity, quantile),
    )
    thresholds = scored.groupBy(col("lang").alias("language")).agg(
        (slack * exp(log_quantile)).alias("limit")
    )
    with_thresholds = scored.join(
        broadcast_if_small(thresholds), expr("lang <=> language"), "left"
    )
    threshold = col("limit") * exp(noise / sqrt("tokens"))
    passed = is_true(col("perplexity") <= threshold)
    return with_thresholds.select(
        "doc_id", "lang", "perplexity", threshold.alias("limit"), passed.alias("kept")
    )


def keep_low_perplexity_documents(
    documents: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Return the rows that pass ``classify_by_perplexity``, preserving all columns."""
    return filter_by_ids(
        documents, classify_by_perplexity(documents, trusted).where("kept")
    )
