"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from itertools import accumulate, product
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows, make_df, rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

_SYLLABLES = "ba ce di fo gu ha ki lé mo nu pa ri sö tu".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
_CLASHING_COLUMNS = "Count size shard row spans item_ids secrets kept host length payload words a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate Zipf-distributed synthetic words, deterministically for a given seed."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def make_documents(spark: SparkSession, records) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, list(records)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CLASHING_COLUMNS, lit("extra")))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` has the columns and rows that ``query`` returns in DuckDB."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        expected = conn.sql(query).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_rows(result_df, rows(expected))
