"""Test WARC round trips with both this library's reader and a plain Zstandard decoder."""

import struct
from pathlib import Path

import pytest
import zstandard

from shipstop.llm import queries
from shipstop.llm.definitions import ARCHIVED_PAGES_SQL
from shipstop.llm.warc import read_warc, write_warc
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_matches_sql,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, rows

LONG_TEXT = generate_text(1, 300_000)
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\0 😀"


def test_archived_pages_query_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), sample_dir, ARCHIVED_PAGES_SQL
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [
        (9, "http://a.test/9", "same"),
        (9, "http://a.test/9", "same"),
        (-3, "http://a.test/é x\r\nWARC-Type: revisit", "same"),
        (4, None, None),
        (5, "", ""),
        (6, "http://a.test/6", FORGED_WARC_HEADER),
        (7, "http://a.test/7", LONG_TEXT),
        (None, "http://a.test/", "same"),
    ]
    write_warc(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, pages)),
        str(tmp_path / "out"),
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert_rows(
        records_df.select("page_id", "record_type", "url", "payload"),
        [
            (9, "revisit", "http://a.test/9", None),
            (9, "revisit", "http://a.test/9", None),
            (
                -3,
                "response",
                "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
                b"same",
            ),
            (4, "response", "about:blank", b""),
            (5, "revisit", "about:blank", None),
            (6, "response", "http://a.test/6", FORGED_WARC_HEADER.encode()),
            (7, "response", "http://a.test/7", LONG_TEXT.encode()),
            (None, "response", "http://a.test/", b"same"),
        ],
    )
    refs = rows(records_df.select("page_id", "record_id", "refers_to_record"))
    page_by_record = {record_id: page_id for page_id, record_id, _ in refs}
    assert {
        (page_id, page_by_record[ref_id]) for page_id, _, ref_id in refs if ref_id
    } == {(9, -3), (5, 4)}


def test_records_decompress_independently_with_embedded_dictionary(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    write_warc(pages_df, str(tmp_path / "out"), archive_bytes=400_000)
    records = rows(
        read_warc(spark, str(tmp_path / "out")).select("archive", "offset", "payload")
    )
    assert len({archive for archive, _, _ in records}) > 1

    size_with_dict = size_without_dict = 0
    for archive, offset, payload in records[::10]:
        content = Path(archive.removeprefix("file:")).read_bytes()
        magic, length = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + length])
        assert archive.endswith(".warc.zst") and magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(content[offset:]).dict_id
            == dictionary.dict_id()
            != 0
        )
        decoder = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decoder.decompress(content[offset:])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            payload + b"\r\n\r\n"
        )
        size_with_dict += len(content) - offset - len(decoder.unused_data)
        size_without_dict += len(zstandard.compress(record))
    assert size_with_dict < 0.8 * size_without_dict


def test_read_fails_on_truncated_archive(spark, tmp_path):
    write_warc(
        make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/", generate_text(2, 500))]),
        str(tmp_path / "out"),
    )
    content = max(
        (file.read_bytes() for file in (tmp_path / "out").glob("*.zst")), key=len
    )
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc.zst").write_bytes(content[:-50])
    with pytest.raises(Exception, match="ends inside the frame"):
        read_warc(spark, str(tmp_path / "cut")).collect()


def test_write_handles_empty_input_and_rejects_existing_directory(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
