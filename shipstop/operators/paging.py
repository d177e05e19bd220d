"""Pagination over a sorted DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from shipstop.functions.columns import named
from shipstop.operators.joins import union_by_name
from shipstop.operators.ordering import Order, SortKey, number_rows, total_order

LAST_PAGE = -1

# Pages within this many rows of either end use top-k instead of a full sort.
TOP_K_ROWS = 2_000

_POSITION = "_position"


def take_pages(
    df: DataFrame, order_by: Order, pages: Sequence[int], page_size: int
) -> DataFrame:
    """Return the rows on ``pages``, prepending 1-based ``page_num`` and ``row_in_page`` columns.

    Negative page numbers count from the end, duplicate pages are returned once, and out-of-range
    pages are empty. A ``page_size`` of 0 puts all rows on page 1. Ties are broken by the remaining
    columns, so pages fetched in separate calls have no gaps or overlaps.
    """
    if page_size < 0 or 0 in pages:
        raise ValueError("pages are numbered from 1, and their size cannot be negative")
    total = df.count()
    size = page_size or max(total, 1)
    page_count = -(-total // size)
    resolved_pages = {page if page > 0 else page_count + 1 + page for page in pages}
    valid_pages = sorted(page for page in resolved_pages if 1 <= page <= page_count)
    spans = [range((page - 1) * size, min(page * size, total)) for page in valid_pages]

    return (
        _with_row_positions(df, total_order(df, order_by), spans, total)
        .select(
            (expr(f"{_POSITION} div {size:d}") + 1).alias("page_num"),
            (col(_POSITION) % size + 1).alias("row_in_page"),
            *map(named, df.columns),
        )
        .where(col("page_num").isin(valid_pages))
    )


def _with_row_positions(
    df: DataFrame, order_by: list[SortKey], spans: list[range], total: int
) -> DataFrame:
    """Return a superset of the rows in ``spans``, each once and with its 0-based position."""
    head_size = max((span.stop for span in spans if span.stop <= TOP_K_ROWS), default=0)
    tail_size = max(
        (total - span.start for span in spans if span.stop > TOP_K_ROWS), default=0
    )
    if tail_size > TOP_K_ROWS:
        return number_rows(df, order_by, _POSITION)
    tail_df = _take_top_k(df, [key.flipped() for key in order_by], tail_size)
    return union_by_name(
        [
            _take_top_k(df, order_by, head_size),
            tail_df.withColumn(_POSITION, total - 1 - col(_POSITION)),
        ]
    )


def _take_top_k(df: DataFrame, order_by: list[SortKey], rows: int) -> DataFrame:
    """Return the first ``rows`` rows (at most ``TOP_K_ROWS``), limiting before the window runs."""
    keys = [key.column() for key in order_by]
    position = row_number().over(Window.orderBy(*keys)).cast("bigint") - 1
    return df.orderBy(*keys).limit(rows).withColumn(_POSITION, position)
