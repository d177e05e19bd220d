"""Parse CSV documents, or the lines of CSV files, into one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from shipstop.functions.columns import evaluate_once, is_true, named, or_zero
from shipstop.functions.csv_text import (
    ends_in_quotes,
    parse_field,
    split_fields,
    split_records,
)
from shipstop.operators.ordering import (
    max_preceding,
    build_ordered_groups,
    sum_preceding,
    sum_over_group,
)


def expand_records(
    documents: DataFrame, column: str, fields: Sequence[str]
) -> DataFrame:
    """Parse each CSV document in ``column`` into one row per record, skipping the header.

    Each row has the document's other columns, a 1-based ``record_no`` and ``fields`` mapped by
    position. A record with the wrong field count or an unclosed quote is flagged ``malformed`` and
    keeps its raw text in ``record``. Null documents produce no rows. No shuffle is required.
    """
    return parse_records(explode_raw_records(documents, column), fields)


def explode_raw_records(documents: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into rows of ``record_no`` and raw ``record``, skipping the header."""
    records = posexplode(split_records(named(column))).alias("record_no", "record")
    return documents.select("*", records).drop(column).where(col("record_no") > 0)


def parse_records(
    records: DataFrame, fields: Sequence[str], header: Column | None = None
) -> DataFrame:
    """Parse raw records into fields, as described in ``expand_records``.

    ``header`` is an array column with each record's field names. Fields not listed in it are null.
    """
    header = lit(list(fields)) if header is None else header
    other_cols = [
        named(name) for name in records.columns if name not in ("record_no", "record")
    ]
    is_malformed = ~is_true(size("_fields") == size(header))

    def extract_field(name: str) -> Column:
        return parse_field(get("_fields", array_position(header, name).cast("int") - 1))

    return records.withColumn(
        "_fields", evaluate_once(split_fields(col("record")))
    ).select(
        *other_cols,
        col("record_no").cast("bigint"),
        is_malformed.alias("malformed"),
        when(is_malformed, col("record")).alias("record"),
        *[extract_field(name).alias(name) for name in fields],
    )


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble lines into rows of ``file``, ``record_no`` (0 for the header) and ``record``.

    ``lines`` has the columns ``file``, ``place`` and ``line``. Each line preserves the quote state,
    toggles it, or resets it to a known value. The state before a line can therefore be derived
    from two running aggregates, so no task needs a whole file. Lines after an unclosed quote are
    emitted as separate malformed parts of one record, since they may span the rest of the file.
    """
    opens_quote, stays_open = (
        ends_in_quotes(col("line"), quoted) for quoted in (False, True)
    )
    transitions = lines.withColumns(
        {
            "flip": (opens_quote & ~stays_open).cast("int"),
            "settled": when(opens_quote == stays_open, opens_quote),
        }
    )
    by_file = build_ordered_groups(transitions, ["file"], ["place"])
    reset = struct("place", (col("settled").cast("int") + col("flips")).alias("phase"))
    by_file = by_file.with_running(flips=sum_preceding(col("flip"))).with_running(
        last=max_preceding(when(col("settled").isNotNull(), reset))
    )
    is_continuation = (or_zero("last.phase") + col("flips")) % 2 == 1
    is_blank = ~is_continuation & col("line").isin("", "\r")
    ends_record = ~coalesce("settled", is_continuation != (col("flip") == 1))
    numbered = by_file.where(~is_blank).with_running(
        record_no=sum_preceding(ends_record.cast("int")),
        records=sum_over_group(ends_record.cast("int")),
    )

    is_unclosed = (col("record_no") == col("records")) & is_continuation
    line = (
        when(is_unclosed, concat(lit('"'), "line")).otherwise(col("line")).alias("line")
    )
    text = array_join(sort_array(collect_list(struct("place", line)))["line"], "\n")
    by_record = numbered.rows().groupBy(
        "file", "record_no", when(is_unclosed, col("place"))
    )
    records = by_record.agg(regexp_replace(text, r"\r\z", "").alias("record"))
    return records.select("file", "record_no", "record")


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the well-formed rows from ``expand_records``, without their raw text."""
    return records.where(~col("malformed")).drop("record", "malformed")


def get_malformed_records(records: DataFrame, *source_cols: str) -> DataFrame:
    """Return ``source_cols``, the record number and the raw text of each malformed record."""
    return records.where("malformed").select(*source_cols, "record_no", "record")
