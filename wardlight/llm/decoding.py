"""Decode text one encoding layer at a time, mapping decoded offsets back to the source text."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import zstandard

Span = tuple[int, int]

_URL_ESCAPE = re.compile(
    r"%(?:[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|[0-9A-Fa-f]{2})"
)
_CODE_POINT_ESCAPE = re.compile(
    r"[\\%]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}"
)
_UNICODE_ESCAPE = re.compile(
    rf"""{_CODE_POINT_ESCAPE.pattern}|\\["'/\\]|&#?[0-9A-Za-z]{{1,10}};"""
)
_NON_ASCII = re.compile(r"[^\x00-\x7F]")
# The soft hyphen and the zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# At least 12 bytes encoded as standard or URL-safe Base64, including MIME-style line wrapping.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_UTF16 = re.compile(rb"(?:[\x09-\x7E]\x00){12,}")
# Matches that decode to fewer bytes are usually just long words, and can hold a secret only as plain ASCII.
_MIN_BINARY_LENGTH = 20
_PRINTABLE = re.compile(rb"[\x20-\x7E]{12}")

# Magic bytes and a size-limited decompressor for each compression format.
_COMPRESSIONS = {
    "gzip": (
        b"\x1f\x8b\x08",
        lambda data, limit: zlib.decompressobj(31).decompress(data, limit),
    ),
    "zlib": (
        (b"x\x01", b"x^", b"x\x9c", b"x\xda"),
        lambda data, limit: zlib.decompressobj().decompress(data, limit),
    ),
    "zstd": (
        b"\x28\xb5\x2f\xfd",
        lambda data, limit: zstandard.ZstdDecompressor()
        .stream_reader(data)
        .read(limit),
    ),
    "bzip2": (
        b"BZh",
        lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    ),
    "xz": (
        b"\xfd7zXZ\x00",
        lambda data, limit: lzma.LZMADecompressor(memlimit=1 << 27).decompress(
            data, limit
        ),
    ),
}


@dataclass(frozen=True)
class Layer:
    """Decoded text, the decoder chain that produced it, and a mapping from its spans to the ``outer`` layer's spans.

    Invalid UTF-8 bytes are stored as lone surrogates, so binary layers round-trip losslessly.
    """

    text: str
    via: str = ""
    outer: "Layer | None" = None
    outer_span: Callable[[int, int], Span] | None = None
    complete: bool = True

    @property
    def data(self) -> bytes:
        """The layer as bytes."""
        return self.text.encode(errors="surrogateescape")

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer back to its span in the original text."""
        layer = self
        while layer.outer:
            (start, end), layer = layer.outer_span(start, end), layer.outer
        return start, end

    def inner(
        self,
        decoder_name: str,
        text: str,
        outer_span: Callable[[int, int], Span],
        complete: bool = True,
    ) -> "Layer":
        """Create the child layer for the ``text`` that ``decoder_name`` decoded from this layer."""
        return Layer(
            text,
            f"{self.via}>{decoder_name}".removeprefix(">"),
            self,
            outer_span,
            complete,
        )


def decode_layer(layer: Layer, max_decompressed_bytes: int) -> Iterator[Layer]:
    """Yield every layer produced by applying one decoding step to ``layer``."""
    text = layer.text
    if "%" in text:
        yield from _unescape(
            layer,
            "url",
            _URL_ESCAPE,
            lambda escape: _bytes_to_text(bytes.fromhex(escape.replace("%", ""))),
        )
    if "\\" in text or "%u" in text or ";" in text:
        yield from _unescape(layer, "unicode", _UNICODE_ESCAPE, _decode_escape)
    if not unicodedata.is_normalized("NFKC", text) or any(
        char in text for char in _INVISIBLE_CHARS
    ):
        yield from _unescape(layer, "lookalike", _NON_ASCII, _normalize_character)
    for match in _BASE64.finditer(text):
        yield from _decode_base64(layer, match)
    if layer.outer:
        yield from _inflate(layer, max_decompressed_bytes)


def _bytes_to_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _decode_escape(escape: str) -> str:
    if not _CODE_POINT_ESCAPE.fullmatch(escape):
        return html.unescape(escape) if escape[0] == "&" else escape[1]
    code_point = int(escape[2:].strip("{}"), 16)
    if escape[1] == "x":
        return _bytes_to_text(bytes([code_point]))
    return (
        "\ufffd"
        if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF
        else chr(code_point)
    )


def _normalize_character(character: str) -> str:
    return (
        ""
        if character in _INVISIBLE_CHARS
        else unicodedata.normalize("NFKC", character)
    )


def _unescape(
    layer: Layer, decoder_name: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Decode escape sequences inline, so that partially escaped secrets can still be detected."""
    parts = []
    edits = [(0, 0, 0, 0)]
    input_pos = 0
    output_pos = 0
    for match in pattern.finditer(layer.text):
        decoded = decode(match[0])
        if decoded != match[0]:
            parts += [layer.text[input_pos : match.start()], decoded]
            output_pos += match.start() - input_pos + len(decoded)
            input_pos = match.end()
            edits.append((output_pos - len(decoded), output_pos, *match.span()))

    def get_source_span(position: int) -> Span:
        _, end, outer_start, outer_end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        outer_pos = outer_end + position - end
        return (
            (outer_start, outer_end) if position < end else (outer_pos, outer_pos + 1)
        )

    if parts and (text := "".join(parts) + layer.text[input_pos:]):
        yield layer.inner(
            decoder_name,
            text,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _decode_base64(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode a Base64 match, mapping every decoded span to the whole match.

    The payload may directly follow a word, so all four alignments are tried.
    """
    encoded = "".join(match[0].split()).rstrip("=")
    for offset in range(4):
        aligned = (
            encoded[offset:-1] if (len(encoded) - offset) % 4 == 1 else encoded[offset:]
        )
        data = base64.urlsafe_b64decode(aligned + "==")
        if _UTF16.match(data):
            data = _UTF16.sub(lambda utf16_match: utf16_match[0][::2], data)
        if len(data) >= _MIN_BINARY_LENGTH or _PRINTABLE.search(data):
            yield layer.inner("base64", _bytes_to_text(data), lambda *_: match.span())


def _inflate(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decompress a layer, mapping every decompressed span to the whole compressed layer."""
    data = layer.data
    for codec, (magic_bytes, decompress) in _COMPRESSIONS.items():
        if data.startswith(magic_bytes):
            try:
                decompressed = decompress(data, max_bytes + 1)
            except (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
                continue
            if decompressed:
                yield layer.inner(
                    codec,
                    _bytes_to_text(decompressed),
                    lambda *_: (0, len(layer.text)),
                    len(decompressed) <= max_bytes,
                )
