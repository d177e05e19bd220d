"""Test CSV handling in response payloads and files. Records are synthetic, some deliberately malformed."""

import csv
import io
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shipstop.operators.csv_records import (
    expand_records,
    get_malformed_records,
    get_valid_records,
)
from shipstop.plans.reports.warehouse import load_report_files
from shipstop.schemas import REPORT_TITLES
from shipstop.sinks.csv_files import write_csv
from shipstop.sinks.destination import Destination
from shipstop.sources.csv_files import read_csv, read_report_files, scan_report_files
from tests.datasets import at
from tests.support import assert_rows, make_df, rows

HEADER = ",".join(REPORT_TITLES)
FIELD_STRATEGY = st.none() | st.text(',"\n\r\\ \t#\x00\ufeffa0é\U0001f381', max_size=5)


def as_csv(records, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def expand_document(spark, document):
    return expand_records(
        make_df(spark, "text string", [(document,)]), "text", ["a", "b"]
    )


@given(
    st.lists(st.lists(FIELD_STRATEGY, min_size=2, max_size=3), min_size=80),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parses_stdlib_csv_writer_output(spark, records, quoting):
    parsed_df = expand_document(spark, as_csv([["a", "b"], *records], quoting=quoting))
    expected = [
        (record_no, *[field or None for field in record])
        for record_no, record in enumerate(records, start=1)
        if len(record) == 2
    ]
    assert_rows(get_valid_records(parsed_df), expected)
    assert get_malformed_records(parsed_df).count() == len(records) - len(expected)


@pytest.mark.parametrize(
    ("document", "good", "bad"),
    [
        (None, [], []),
        ("\ufeffheader only", [], []),
        ("\ufeff\r\n\nh\n\n1,2\r\n\r\n3,4", [(1, "1", "2"), (2, "3", "4")], []),
        ('h\n12" tray,a"b"\n "x,y"', [(1, '12" tray', 'a"b"'), (2, ' "x', 'y"')], []),
        ('h\n"a"b,""""', [(1, "ab", '"')], []),
        ('h\n1,"never\nclosed,2\n', [], [(1, '1,"never\nclosed,2\n')]),
        ('h\n1,2,"cut', [], [(1, '1,2,"cut')]),
        ("h\n \n,\nNA,NULL", [(2, None, None), (3, "NA", "NULL")], [(1, " ")]),
    ],
)
def test_parses_edge_case_documents(spark, document, good, bad):
    parsed_df = expand_document(spark, document)
    assert_rows(get_valid_records(parsed_df), good)
    assert_rows(get_malformed_records(parsed_df), bad)


def test_large_fields_and_records_are_not_truncated(spark):
    note = 'line "one",\n' * 100_000
    parsed_df = expand_document(
        spark, as_csv([["a", "b"], ["1", note], ['"'] * 100_000, ["2", "x" * 10**6]])
    )
    assert_rows(get_valid_records(parsed_df), [(1, "1", note), (3, "2", "x" * 10**6)])


@given(
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY, FIELD_STRATEGY), min_size=100)
)
def test_published_text_round_trips(spark, tmp_path, records):
    schema = "a string, b string, c string"
    destination = Destination(spark, str(tmp_path))
    summary = destination.publish(make_df(spark, schema, records), "Text.csv")

    assert summary.output_length == len(records)
    assert_rows(destination.reopen(schema, "Text.csv"), records)
    stdlib_rows = []
    for file in (tmp_path / "Text.csv").glob("*.csv"):
        header, *body = csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))
        assert header == ["a", "b", "c"]
        stdlib_rows += body
    assert sorted(stdlib_rows) == sorted(
        [field or "" for field in row] for row in records
    )


def test_timestamps_are_written_without_timezone_conversion(spark, tmp_path):
    df = make_df(spark, "n bigint, due timestamp_ntz", [(1, at("2021-03-28 01:30:00"))])
    assert write_csv(df, str(tmp_path / "out")) == 1
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == "n,due\n1,2021-03-28 01:30:00\n"


def test_report_reader_preserves_text_and_accepts_bom_and_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f'\ufeff{HEADER}\r\n007,," a,""b""\n\\",NA\r\n'.encode()
    )
    assert rows(read_report_files(spark, str(tmp_path))) == [
        ("007", None, ' a,"b"\n\\', "NA")
    ]


@pytest.mark.parametrize("content", ["a,b,c,d\n1,2,3,4\n", f"{HEADER}\n1,2,3\n"])
def test_report_reader_fails_on_invalid_header_or_record(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_report_files(spark, str(tmp_path)).collect()


def test_infers_schema_when_none_is_given(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,text\n007,x\n")
    assert rows(read_csv(spark, str(tmp_path), None)) == [(7, "x")]


def test_loads_valid_rows_and_quarantines_invalid_files_and_records(spark, tmp_path):
    contents = {
        "plain.csv": f"{HEADER}\n1,a,b,c\n2,short\n",
        "spaced.csv": f"\ufeff{HEADER.replace('_', ' ')}\r\n3,,b,c\r\n",
        "foreign.csv": "w,x,y,z\n4,a,b,c\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    destination = Destination(spark, str(tmp_path / "out"))

    def read_quarantine(reason):
        return spark.read.parquet(
            destination.path("quarantine", "report_files", reason)
        )

    assert_rows(
        load_report_files(spark, str(tmp_path / "in"), destination),
        [("plain.csv", "1", "a", "b", "c"), ("spaced.csv", "3", None, "b", "c")],
    )
    assert_rows(read_quarantine("rejected_files"), [("foreign.csv", "w,x,y,z")])
    assert_rows(read_quarantine("malformed_records"), [("plain.csv", 2, "2,short")])


def test_partitioned_scan_matches_whole_file_parsing(
    spark, tmp_path, configure, force_slices
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = Random(3)
    fields = ["a", "", '""', 'b"c', '"d\n\n,"', '"""\r\n"', '"\n"",""\n"', '"e"f']

    def generate_record():
        values = rng.choices(fields, k=rng.choice([0, 3, 4, 4]))
        return ",".join(values) + rng.choice(["\n", "\r\n"])

    files = [
        (f"{n}.csv", HEADER + "\n" + "".join(generate_record() for _ in range(n)))
        for n in (0, 300)
    ]
    files.append(("open.csv", f'\n{HEADER}\na,b,c,d\na,b,c,"never closed\na,b,c,d\n'))
    for name, content in files:
        (tmp_path / name).write_bytes(content.encode())

    scan = scan_report_files(spark, str(tmp_path))
    expected_df = expand_records(
        make_df(spark, "file string, text string", files), "text", REPORT_TITLES
    )
    assert_rows(scan.rows, rows(get_valid_records(expected_df).drop("record_no")))
    assert_rows(
        scan.malformed_records.drop("record").distinct(),
        rows(get_malformed_records(expected_df, "file").drop("record")),
    )
