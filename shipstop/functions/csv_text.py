"""Parse RFC 4180 CSV documents stored in a string column.

``from_csv`` parses only one record per value, so documents are split into records and fields with
regular expressions. No quantifier backtracks, so matching takes linear time and constant stack
space regardless of document or field length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Java runs ``(?>x*)`` as a tight loop, unlike the equivalent ``x*+``.
_QUOTED_CONTENT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_UNQUOTED = r"(?>[^,\r\n]*)(?:\r(?!\n)(?>[^,\r\n]*))*+"

# Only a leading quote starts a quoted field. An unclosed quote consumes the rest of the document.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED}'

_RECORD = rf"(?:\A\x{{FEFF}})?+(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'


def split_records(document: Column) -> Column:
    """Split a document into raw records, dropping the BOM, line terminators and blank lines."""
    return regexp_extract_all(document, lit(_RECORD), 1)


def first_record(document: Column) -> Column:
    """Return the raw header record, or an empty string if the document has no records."""
    return regexp_extract(document, _RECORD, 1)


def record_equals(record: Column, *headers: Sequence[str]) -> Column:
    """Check whether the record exactly matches one of ``headers``, allowing quoted column names."""
    patterns = [
        ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in header)
        for header in headers
    ]
    return record.rlike(rf"\A(?:{'|'.join(patterns)})\z")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields with quotes intact. Return null if a quote is unclosed."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"({_FIELD}),"), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_CLOSED_RECORD), fields
    )


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, so its record continues on the next line."""
    is_closed = (concat(lit('"'), line) if begins_in_quotes else line).rlike(
        _CLOSED_RECORD
    )
    return when(line.contains('"'), ~is_closed).otherwise(begins_in_quotes)


def parse_field(field: Column) -> Column:
    """Unquote a raw field without trimming whitespace. Only empty fields become null."""
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    unquoted = concat(content, regexp_extract(field, _QUOTED_FIELD, 2))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
