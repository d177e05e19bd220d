"""Test secret detection in plain text and nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shipstop.llm import queries, secret_scan
from shipstop.llm.decoding import Decoded
from shipstop.llm.secret_scan import Secret, find_secrets, redact_secrets, scan_text
from tests.llm.support import make_documents, generate_text
from tests.support import assert_rows, rows

SECRET = "password=made-up-value"
CODECS = (gzip, zlib, bz2, lzma, zstandard)
FRAGMENTS = ["toKen", "ſecret", "=", ": '", " ", "AKIA", "AB12" * 2, "abc123" * 2]


def make_base64_encoder(compress=bytes, encode=base64.b64encode):
    return lambda text: encode(compress(text.encode())).decode().strip()


ENCODERS = [
    lambda text: quote(text, safe=""),
    lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    lambda text: "".join(f"&#{ord(character)};" for character in text),
    make_base64_encoder(),
    make_base64_encoder(encode=base64.urlsafe_b64encode),
    make_base64_encoder(lambda data: data.decode().encode("utf-16")),
    make_base64_encoder(lambda data: data.decode().encode("utf-16-be")),
    *(make_base64_encoder(codec.compress) for codec in CODECS),
]


def reference_spans(text):
    assign_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    matches = [
        *(
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(assign_regex, text)
            if len(m[2]) >= 6
        ),
        *(
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *((m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)),
    ]
    min_lengths = {"assign": 0, "access": 20, "hex": 24}
    return [
        (kind, start, end)
        for start, _, kind, end in sorted(matches)
        if end - start >= min_lengths[kind]
    ]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_unencoded_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        secret[:3] for secret in scan_text(text) if not secret.encodings
    ] == reference_spans(text)


@settings(max_examples=150)
@given(st.lists(st.sampled_from(ENCODERS), min_size=1, max_size=4))
def test_secret_in_nested_encodings_maps_to_source_offsets(encoders):
    encoded = SECRET
    for encoder in encoders:
        encoded = encoder(encoded)
    (finding,) = [
        secret for secret in scan_text(f"é😀 {encoded} end") if secret.kind == "assign"
    ]
    assert (finding.start, finding.end) == (3, 3 + len(encoded))
    assert finding.encodings


@pytest.mark.parametrize(
    "hidden",
    [
        "tok%65n%3Dabcdef",
        quote_plus("token  = abcdef"),
        quote_plus('token: "abcdef'),
        "to\u200bken=abcdef",
        "ｔｏｋｅｎ＝abcdef",
        'token\\": \\"abcdef',
        "token%u003Dabcdef",
        r"\ud835\udc2doken=abcdef",
        r"to\xe2\x80\x8bken=abcdef",
        r"token\xa0=abcdef",
        "files/" + make_base64_encoder()(SECRET),
        make_base64_encoder(encode=base64.encodebytes)("." * 50 + SECRET),
    ],
)
def test_partially_encoded_secret_maps_to_source_offsets(hidden):
    assert [secret[:3] for secret in scan_text(f"%41 {hidden} %42")] == [
        ("assign", 4, 4 + len(hidden))
    ]


@pytest.mark.parametrize("codec", CODECS, ids=lambda codec: codec.__name__)
def test_detects_secret_split_across_concatenated_streams(codec):
    parts = [f"{generate_text(1, 500)} ", "", SECRET[:5], SECRET[5:]]
    encoded = base64.b64encode(
        b"".join(codec.compress(part.encode()) for part in parts)
    ).decode()
    assert scan_text(encoded) == [
        Secret("assign", 0, len(encoded), ["base64", "compressed"])
    ]


@pytest.mark.parametrize(
    "compress",
    [
        *(codec.compress for codec in (gzip, zlib, bz2, lzma)),
        zstandard.ZstdCompressor(write_checksum=True).compress,
    ],
)
def test_detects_secret_despite_corrupt_trailer(compress):
    # The trailer is corrupted on purpose for this test.
    stream = bytearray(compress(f"{generate_text(1, 500)} {SECRET}".encode()))
    stream[-2] ^= 0xFF
    encoded = base64.b64encode(stream).decode()
    assert scan_text(encoded) == [
        Secret("assign", 0, len(encoded), ["base64", "compressed"])
    ]


@pytest.mark.parametrize("codec", CODECS, ids=lambda codec: codec.__name__)
@pytest.mark.parametrize(
    "write",
    [
        lambda stream: quote(stream, safe=""),
        lambda stream: "".join(f"\\x{byte:02x}" for byte in stream),
        lambda stream: base64.b64encode(b"\x00v1 x^" + stream + b"tail").decode(),
        lambda stream: base64.encodebytes(stream).decode().strip().replace("\n", "\\n"),
    ],
    ids=["url", "byte escapes", "in a container", "lines in a JSON string"],
)
def test_detects_compressed_stream_at_any_offset(codec, write):
    encoded = write(codec.compress(f"{generate_text(1, 200)} {SECRET}".encode()))
    (finding,) = scan_text(f"é😀 {encoded} end")
    assert (
        finding[:3] == ("assign", 3, 3 + len(encoded))
        and "compressed" in finding.encodings
    )


def test_long_base64_run_with_many_secrets_yields_one_span():
    encoded = make_base64_encoder()(f"{SECRET} " * 50_000)
    assert scan_text(encoded) == [Secret("assign", 0, len(encoded), ["base64"])]


@pytest.mark.parametrize(
    "equals", ["&" + "amp;" * 500 + "#61;", "%" + "25" * 500 + "3D"], ids=len
)
def test_deeply_escaped_equals_sign_does_not_mark_text_opaque(equals):
    prefix = generate_text(1, 2000)
    encoded = f"token{equals}abcdef"
    spans = [
        secret[:3]
        for secret in scan_text(f"{prefix} {encoded}", growth=0)
        if secret.kind != "hex"
    ]
    assert spans == [("assign", len(prefix) + 1, len(prefix) + 1 + len(encoded))]


def test_embedded_image_is_not_opaque_and_metadata_is_scanned():
    pixels = random.Random(1).randbytes(500_000)
    assert scan_text(base64.b64encode(pixels).decode(), growth=0) == []
    (finding,) = scan_text(
        base64.b64encode(pixels + b"\xfftoken%3Dabcdef\xff").decode(), growth=0
    )
    assert (finding.kind, finding.encodings) == ("assign", ["base64", "url"])


def test_plus_outside_form_data_is_not_decoded_as_space():
    assert scan_text("token+=suffix %41") == []


def test_reports_each_encoded_and_plaintext_occurrence_once():
    encoded = make_base64_encoder()(SECRET)
    findings = scan_text(f"{encoded} %20 {SECRET} {encoded}")
    assert [secret.encodings for secret in findings] == [["base64"], [], ["base64"]]


def test_cyclic_decoding_terminates(monkeypatch):
    def decode_reversed(text, limit):
        yield Decoded(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", decode_reversed)
    assert scan_text(f"{SECRET[::-1]} x") == [
        Secret("assign", 0, len(SECRET), ["mirror"])
    ]


@pytest.mark.parametrize("codec", CODECS, ids=lambda codec: codec.__name__)
def test_decompression_bomb_is_reported_as_opaque(codec):
    bomb = make_base64_encoder(codec.compress)(" " * 10_000_000)
    assert scan_text(bomb, growth=1000) == [
        Secret("opaque", 0, len(bomb), ["base64", "compressed"])
    ]


def test_mixed_escapes_do_not_multiply_decoding_layers():
    assert scan_text("%252541 &amp;amp;lt; \\u005cu0041 ｘ " * 100, growth=0) == []


def test_secret_spans_query_matches_reference(spark, sample_dir):
    def summarize_spans(text):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    docs = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [(doc_id, *summarize_spans(text)) for doc_id, text in docs]
    assert_rows(queries.secret_spans(spark, sample_dir), expected)


def test_redaction_handles_edge_cases(spark):
    long_text = generate_text(1, 400_000)
    cases = [
        (1, f"😀 token = {'ab12' * 8} and {SECRET}", "😀 # and #"),
        (
            2,
            f"{long_text} {make_base64_encoder(gzip.compress)(SECRET)}.",
            f"{long_text} #.",
        ),
        *[(3, "clean %41 text", "clean %41 text")] * 2,
        (None, None, None),
        (4, "", ""),
    ]
    redacted_df = redact_secrets(
        make_documents(spark, [case[:2] for case in cases]), "#"
    )
    assert_rows(redacted_df.select("doc_id", "text"), [case[::2] for case in cases])
    assert find_secrets(make_documents(spark, [])).isEmpty()
