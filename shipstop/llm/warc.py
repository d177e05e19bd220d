"""Read and write dictionary-compressed web archives (``.warc.zst``).

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame with a
dictionary, then one frame per WARC 1.1 record, which allows random access to records by offset.
Each task trains an archive's dictionary on that archive's own records.
"""

from __future__ import annotations

import base64
import hashlib
import math
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from shipstop.llm.corpus import broadcast_if_small, stage
from shipstop.operators.joins import lookup
from shipstop.session import run_concurrently
from shipstop.storage import join_path, list_names, literal_path, rename

SUFFIX = ".warc.zst"
DICTIONARY_BYTES = 110 * 2**10
TRAINING_BYTES = 4 * 2**20

# A skippable frame begins with one of 16 magic numbers, followed by its length.
_SKIPPABLE_HEADER = struct.Struct("<II")
_FIRST_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FEWEST_SAMPLES, _SAMPLE_BYTES = 32, 2**17
_READ_BYTES, _ROWS_PER_BATCH = 2**13, 256

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 * 2**20,
    compression_level: int = 3,
) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in a new ``output_dir``.

    Payloads are deduplicated: the page with the lowest id is written as a response and the others
    as revisits of it. Null HTML becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. Duplicate rows produce duplicate records, a row with a null id is always a
    response, and other columns are ignored. An archive is closed once its uncompressed size
    reaches ``archive_bytes``.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive_records in _batch_records(records, archive_bytes):
            yield pa.record_batch(
                {"content": [_compress_archive(archive_records, compression_level)]}
            )

    # Spark's text writer writes raw bytes to any file system and commits only the output of
    # successful tasks. It requires a line separator, so use an empty frame, which readers skip.
    archives = _with_revisit_targets(pages).mapInArrow(build_archives, "content binary")
    writer = archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir,
        "none",
        lineSep=_SKIPPABLE_HEADER.pack(_FIRST_SKIPPABLE_MAGIC, 0).decode(),
    )
    files = [
        join_path(output_dir, name)
        for name in list_names(spark, output_dir)
        if name.endswith(".txt")
    ]
    renames = (
        partial(rename, spark, file, file.removesuffix(".txt") + SUFFIX)
        for file in files
    )
    run_concurrently(spark, *renames)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in ``input_dir`` as one row per record, with its frame ``offset``.

    A revisit has no ``payload``; its ``refers_to_record`` is the ``record_id`` of the response
    that holds it. A corrupt or truncated frame, or a SHA-1 digest mismatch, fails the read.
    """

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"archive": path.as_py(), "offset": offset, **_parse_record(record)}
            for batch in batches
            for path, content in zip(*batch.columns)
            for offset, record in _iter_frames(memoryview(content.as_buffer()))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
    files = reader.load(literal_path(input_dir)).select("path", "content")
    return files.mapInArrow(parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def _with_revisit_targets(pages: DataFrame) -> DataFrame:
    """Add the id and URL of the original page to each revisit.

    Duplicates are detected by digest, so payloads are never shuffled by content.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    digests = stage(hashed_pages.drop("payload").where(col("page_id").isNotNull()))
    originals = digests.groupBy("sha1").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last_id"),
    )
    revisit_targets = originals.where(col("original.page_id") < col("last_id")).select(
        "sha1",
        col("original.page_id").alias("original_id"),
        col("original.url").alias("original_url"),
    )
    duplicates = lookup(digests.drop("url"), revisit_targets, ["sha1"], "inner")
    revisits = duplicates.where(col("page_id") != col("original_id")).distinct()
    return hashed_pages.join(broadcast_if_small(revisits), ["page_id", "sha1"], "left")


def _serialize_record(
    date, page_id, url, payload, sha1, original_id, original_url
) -> bytes:
    is_revisit = original_id is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(sha1)),
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(original_id, sha1)
        warc_headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(original_url)
        warc_headers["WARC-Refers-To-Date"] = date
    return _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, sha1: str) -> str:
    """Return a deterministic id, so a revisit can reference the record without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters for use in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _batch_records(
    records: Iterable[bytes], target_bytes: int
) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _compress_archive(records: list[bytes], compression_level: int) -> bytes:
    total_bytes = sum(map(len, records))
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: math.ceil(total_bytes / TRAINING_BYTES)]
    ]
    # Dictionary training fails with too few samples but accepts duplicates, so repeat them.
    samples *= math.ceil(_FEWEST_SAMPLES / len(samples))
    dict_size = min(DICTIONARY_BYTES, max(total_bytes // 20, 1024))
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, level=compression_level
    )
    compressor = zstandard.ZstdCompressor(
        compression_level, dictionary, write_checksum=True
    )
    dict_data = dictionary.as_bytes()
    dict_frame = _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(dict_data)) + dict_data
    return b"".join([dict_frame, *map(compressor.compress, records)])


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        frame_start = offset
        magic, length = _SKIPPABLE_HEADER.unpack_from(archive, offset)
        if magic >> 4 == _FIRST_SKIPPABLE_MAGIC >> 4:
            offset += _SKIPPABLE_HEADER.size + length
            if magic == _DICTIONARY_MAGIC:
                decompressor = _build_decompressor(
                    bytes(archive[offset - length : offset])
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := archive[offset : offset + _READ_BYTES]):
                raise ValueError(
                    f"the archive ends inside the frame at offset {frame_start}"
                )
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk)
        offset -= len(frame_decoder.unused_data)
        yield frame_start, b"".join(parts)


def _build_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    """Build a decompressor from an embedded dictionary, which other writers may have compressed."""
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.ZstdDecompressor().decompressobj().decompress(dict_data)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    header_parts = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in header_parts}
    digest = headers.get("warc-payload-digest")
    page_id = headers.get("warc-page-id")
    payload = None
    if headers["warc-type"] == "response":
        payload = body[: int(headers["content-length"])].partition(_BLANK_LINE)[2]
        is_sha1 = digest is not None and digest.startswith("sha1:")
        if is_sha1 and digest != _format_digest(hashlib.sha1(payload).digest()):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} has the wrong digest"
            )
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
        "payload_digest": digest,
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
    }
