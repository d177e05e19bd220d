"""Detect credentials in text, including those inside nested encodings.

Each text is processed breadth-first: a layer is dequeued, scanned and decoded into further layers,
until no decoder yields anything new. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shipstop.llm.corpus import replace_spans, with_struct_fields
from shipstop.llm.decoding import Decoded, Span, unwrap
from shipstop.llm.words import text_udf

# Secret kinds: a value assigned to a credential-like name, a cloud access key, a long hex string.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_ASSIGNED_VALUE_LENGTH = 6
OPAQUE = "opaque"

_KINDS = [*SECRET_PATTERNS, OPAQUE]
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, encodings: array<string>>>"


class Secret(NamedTuple):
    """A secret's span in the original text and its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets(documents: DataFrame, growth: int = 32 * 2**20) -> DataFrame:
    """Add or replace the ``secrets`` column with the result of ``scan_text`` on ``text``.

    Every row is scanned independently and kept, including duplicates. Null or empty text has no
    secrets.
    """

    def scan_slice(texts: list[bytes]):
        return [[scan_text(text.decode(errors="replace"), growth) for text in texts]]

    return with_struct_fields(documents, text_udf(scan_slice, _SECRETS_SCHEMA)("text"))


def redact_secrets(documents: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
    """Run ``find_secrets`` and replace each secret in ``text`` with ``replacement``.

    Texts without secrets are unchanged.
    """
    redacted = replace_spans(col("text"), col("secrets"), replacement)
    return find_secrets(documents).withColumn("text", redacted)


def scan_text(text: str, growth: int = 32 * 2**20) -> list[Secret]:
    """Return the secrets in all encoding layers of ``text``, sorted by start offset and kind.

    Offsets are in code points, with exclusive ends. An escaped secret maps to its own characters;
    a secret in base64 or compressed data maps to the entire encoded segment. Nesting depth is
    unlimited. A layer already seen for the same span is skipped, which breaks cycles.

    The total size of the decoded layers is capped at ``growth`` plus 16 times the text length.
    Content that would exceed the cap, such as a decompression bomb, is reported as ``opaque``, so
    unscanned content is never treated as clean.
    """
    secrets: list[Secret] = []
    coverage_by_kind: dict[str, bytearray] = defaultdict(lambda: bytearray(len(text)))
    checked_spans: set[tuple[str, int, int]] = set()
    remaining_bytes = growth + 16 * len(text)
    seen_layers = {(text, (0, len(text)))}
    queue: deque[tuple[str, tuple[Decoded, ...]]] = deque([(text, ())])

    def record_secret(kind: str, span: Span, decode_path: tuple[Decoded, ...]) -> None:
        start, end = _to_original_span(span, decode_path)
        if (kind, start, end) not in checked_spans and 0 in coverage_by_kind[kind][
            start:end
        ]:
            coverage_by_kind[kind][start:end] = b"\1" * (end - start)
            secrets.append(
                Secret(kind, start, end, [layer.encoding for layer in decode_path])
            )
        # Secrets in one encoded segment share its span, which may be long, so check it only once.
        checked_spans.add((kind, start, end))

    while queue:
        layer_text, decode_path = queue.popleft()
        for kind, span in _find_pattern_matches(layer_text):
            record_secret(kind, span, decode_path)
        for decoded in unwrap(layer_text, remaining_bytes + 1):
            full_span = (0, len(decoded.text))
            child_path = (*decode_path, decoded)
            if (
                not decoded.text
                or (key := (decoded.text, _to_original_span(full_span, child_path)))
                in seen_layers
            ):
                continue
            decoded_bytes = len(decoded.text.encode(errors="surrogateescape"))
            if decoded_bytes > remaining_bytes:
                record_secret(OPAQUE, full_span, child_path)
            else:
                remaining_bytes -= decoded_bytes
                seen_layers.add(key)
                queue.append((decoded.text, child_path))
    return sorted(
        _drop_partial_secrets(secrets),
        key=lambda s: (s.start, _KINDS.index(s.kind), s.end),
    )


def _drop_partial_secrets(secrets: list[Secret]) -> Iterator[Secret]:
    """Drop partial matches that were found before the full secret could be decoded."""
    max_end_by_kind: dict[str, int] = defaultdict(int)
    for secret in sorted(secrets, key=lambda s: (s.start, -s.end)):
        if not secret.encodings or secret.end > max_end_by_kind[secret.kind]:
            yield secret
        max_end_by_kind[secret.kind] = max(max_end_by_kind[secret.kind], secret.end)


def _find_pattern_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH:
                yield kind, match.span()


def _to_original_span(span: Span, decode_path: tuple[Decoded, ...]) -> Span:
    for layer in reversed(decode_path):
        span = layer.origin(*span)
    return span
