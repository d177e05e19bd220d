"""Decode one layer of encoding while mapping each decoded character to its source offsets.

Invalid UTF-8 bytes are preserved across layers as lone surrogates, so that a later step can
still decompress them.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import unquote_plus, unquote_to_bytes

import zstandard

Span = tuple[int, int]

# Form encoding uses "+" for a space, but this is only unambiguous next to an escaped ":" or "=".
_FORM_SPACE = re.compile(
    r"\+(?:\+{0,15}(?=%3[ADad])|(?<=%3[ADad]\+)\+{0,15}(?=%2[27]))"
)
_PERCENT = re.compile(
    r"%[0-7][0-9A-Fa-f]|%[89A-Fa-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){0,3}"
)
# An escaped UTF-16 code unit or surrogate pair. "@" is a placeholder for the escape prefix.
_CODE_UNITS = (
    r"@u[Dd][89ABab][0-9A-Fa-f]{2}@u[Dd][C-Fc-f][0-9A-Fa-f]{2}|@u[0-9A-Fa-f]{4}"
)
_PERCENT_UNITS = re.compile(_CODE_UNITS.replace("@", "%"))
_BACKSLASH = re.compile(
    _CODE_UNITS.replace("@", r"\\")
    + r"|\\x[89A-Fa-f][0-9A-Fa-f](?:\\x[89ABab][0-9A-Fa-f]){0,3}"
    + r"|\\(?:x[0-7][0-9A-Fa-f]|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|[\\/\"'nrt])"
)
# A repeatedly escaped "%" or "&". Decoding one level at a time would copy the text at each level.
_PERCENT_CHAIN = re.compile(r"%2525(?:25)+")
_AMPERSAND_CHAIN = re.compile(r"&amp;amp;(?:amp;)+")
_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});")
# No-break space, invisible characters, and the full-width and mathematical forms of ASCII.
_HOMOGLYPH = re.compile(
    "[\xa0\xad\u200b-\u200d\u2060\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
# Latin-1 no-break space and soft hyphen bytes, when followed by text rather than binary data.
_LATIN_1_BLANK = re.compile("[\udca0\udcad](?=[ -~\udca0\udcad]{6})")
# ASCII encoded as UTF-16 in either byte order, matched from the first null byte to the last.
_UTF16_RUN = re.compile(r"\x00(?:[\t\n\r -~]\x00){10,}")
# Standard or URL-safe base64. A match continues across a line break after 60 or more characters.
_BASE64 = re.compile(r"[\w+/-]{15,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_PRINTABLE_RUN = re.compile(rb"(?:[\t\n\r -~]\x00?|[\xe2\xef][\x80-\xbf]{2}){12}")

_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
# Decompressor factories by magic number: gzip, zlib (four levels), bzip2, xz and Zstandard.
_DECOMPRESSORS = {
    (b"\x1f\x8b\x08",): lambda: zlib.decompressobj(31),
    (b"x\x01", b"x\x5e", b"x\x9c", b"x\xda"): zlib.decompressobj,
    (b"BZh",): bz2.BZ2Decompressor,
    (b"\xfd7zXZ\x00",): lambda: lzma.LZMADecompressor(memlimit=2**27),
    (_ZSTD_MAGIC,): lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_MAGIC_NUMBERS = tuple(magic for magics in _DECOMPRESSORS for magic in magics)
_MAGIC_PATTERN = re.compile(b"|".join(map(re.escape, _MAGIC_NUMBERS)))
_BINARY_CHAR = re.compile("[\x00-\x08\udc80-\udcff]")
# A text run is as long as the shortest secret and has no control characters or invalid bytes.
_TEXT_CONTEXT_CHARS = 12
_TEXT_RUN = re.compile(
    f"[^\x01-\x08\x0e-\x1f\udc80-\udc9f\udca1-\udcac\udcae-\udcff]{{{_TEXT_CONTEXT_CHARS}}}"
)
# Zstandard has no output limit argument, but a chunk this size expands to a few megabytes at most.
_INPUT_CHUNK_BYTES = 128


class Decoded(NamedTuple):
    """Decoded text with a function that maps its spans back to the source text."""

    encoding: str
    text: str
    origin: Callable[[int, int], Span]


def unwrap(text: str, max_bytes: int) -> Iterator[Decoded]:
    """Yield all results of one decoding step, capping each decompressed stream at ``max_bytes``.

    Each step decodes one escape type and leaves the rest to later steps, since trying every order
    would multiply the layers of text with mixed escapes. Binary data matches every escape type by
    chance, so in binary data a type is only decoded if it also occurs within a run of text.
    """
    is_binary = _BINARY_CHAR.search(text)
    for encoding, pattern, decode in _ESCAPE_DECODERS:
        if is_binary and not any(map(_has_text_context, pattern.finditer(text))):
            continue
        if (unescaped := _unescape(encoding, text, pattern, decode)).text != text:
            yield unescaped
            break
    for match in _BASE64.finditer(text):
        yield from _decode_base64(match)
    if is_binary:
        yield from _decode_compressed_streams(text, max_bytes)


def _has_text_context(escape: re.Match) -> bool:
    start, end = escape.span()
    return bool(
        _TEXT_RUN.search(
            escape.string,
            max(start - _TEXT_CONTEXT_CHARS, 0),
            end + _TEXT_CONTEXT_CHARS,
        )
    )


def _text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _decode_code_units(escape: str) -> str:
    return bytes.fromhex(escape[2:6] + escape[8:]).decode("utf-16-be", "replace")


def _decode_backslash_escape(escape: str) -> str:
    if len(escape) == 2:
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    if escape[1] == "x":
        return _text(bytes.fromhex(escape.replace("\\x", "")))
    if escape[1] == "u" and escape[2] != "{":
        return _decode_code_units(escape)
    character = chr(int(escape[2:].strip("{}"), 16))
    return "\ufffd" if unicodedata.category(character) == "Cs" else character


def _normalize_homoglyph(character: str) -> str:
    is_invisible = unicodedata.category(character) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", character)


_ESCAPE_DECODERS = (
    ("unicode", _UTF16_RUN, lambda run: run[1::2]),
    ("url", _FORM_SPACE, unquote_plus),
    ("url", _PERCENT_CHAIN, lambda chain: "%"),
    ("url", _PERCENT, lambda escape: _text(unquote_to_bytes(escape))),
    ("url", _PERCENT_UNITS, _decode_code_units),
    ("unicode", _AMPERSAND_CHAIN, lambda chain: "&"),
    ("unicode", _ENTITY, html.unescape),
    ("unicode", _BACKSLASH, _decode_backslash_escape),
    ("unicode", _HOMOGLYPH, _normalize_homoglyph),
    (
        "unicode",
        _LATIN_1_BLANK,
        lambda byte: _normalize_homoglyph(_to_bytes(byte).decode("latin-1")),
    ),
)


def _unescape(
    encoding: str, text: str, pattern: re.Pattern, decode: Callable
) -> Decoded:
    """Decode escapes inline, so that partially escaped secrets are recovered in full."""
    decoded_starts, replacements, removed_chars = [0], [(0, 0, 0)], 0

    def replace_escape(escape: re.Match) -> str:
        nonlocal removed_chars
        decoded = decode(escape[0])
        decoded_starts.append(escape.start() - removed_chars)
        replacements.append((decoded_starts[-1] + len(decoded), *escape.span()))
        removed_chars += len(escape[0]) - len(decoded)
        return decoded

    def to_source_span(offset: int) -> Span:
        decoded_end, start, end = replacements[bisect_right(decoded_starts, offset) - 1]
        delta = offset - decoded_end
        return (start, end) if delta < 0 else (end + delta, end + delta + 1)

    decoded_text = pattern.sub(replace_escape, text)
    return Decoded(
        encoding,
        decoded_text,
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
    )


def _decode_base64(match: re.Match) -> Iterator[Decoded]:
    """Decode a base64 match at all four alignments, since it may begin with a path or a word."""
    encoded = "".join(match[0].split()).rstrip("=")
    for offset in range(4):
        aligned = encoded[offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)]
        data = base64.urlsafe_b64decode(aligned + "==")
        if _MAGIC_PATTERN.search(data) or _PRINTABLE_RUN.search(data):
            yield Decoded("base64", _text(data), lambda start, end: match.span())


def _decode_compressed_streams(text: str, max_bytes: int) -> Iterator[Decoded]:
    """Find and decompress streams starting at any offset in ``text``."""
    data = _to_bytes(text)
    offset = byte_start = char_start = 0
    while magic := _MAGIC_PATTERN.search(data, offset):
        char_start = char_start + len(_text(data[byte_start : magic.start()]))
        byte_start = magic.start()
        decompressed, byte_end, is_complete = _decompress(data, byte_start, max_bytes)
        if decompressed:
            span = char_start, min(
                char_start + len(_text(data[byte_start:byte_end])), len(text)
            )
            yield Decoded("compressed", _text(decompressed), lambda *_, span=span: span)
        # Decoding from a false-positive magic number may have consumed the start of a real stream.
        offset = (
            byte_end if is_complete else max(magic.end(), byte_end - _INPUT_CHUNK_BYTES)
        )


def _decompress(data: bytes, start: int, max_bytes: int) -> tuple[bytes, int, bool]:
    """Decompress consecutive streams from ``start``, producing at most ``max_bytes``.

    Return the output, the end offset and whether the streams are complete. A corrupt or truncated
    stream is read as far as possible. A failing decompressor call discards its output, so on
    failure the input is retried one byte at a time.
    """
    for chunk_size in (_INPUT_CHUNK_BYTES, 1):
        decompressed = bytearray()
        end = start
        is_complete = False
        with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            for output, end, is_complete in _inflate(
                data, start, max_bytes, chunk_size
            ):
                decompressed += output
            break
    return bytes(decompressed[:max_bytes]), end, is_complete


def _inflate(
    data: bytes, offset: int, remaining_bytes: int, chunk_size: int
) -> Iterator[tuple[bytes, int, bool]]:
    """Yield the output, input offset and end-of-stream flag after each decompressor call."""
    while remaining_bytes > 0 and data.startswith(_MAGIC_NUMBERS, offset):
        (stream,) = (
            factory()
            for magics, factory in _DECOMPRESSORS.items()
            if data.startswith(magics, offset)
        )
        supports_limit = not data.startswith(_ZSTD_MAGIC, offset)
        while (
            remaining_bytes > 0
            and not stream.eof
            and (chunk := data[offset : offset + chunk_size])
        ):
            output = (
                stream.decompress(chunk, remaining_bytes)
                if supports_limit
                else stream.decompress(chunk)
            )
            offset, remaining_bytes = offset + len(chunk) - len(
                stream.unused_data
            ), remaining_bytes - len(output)
            yield output, offset, stream.eof
