"""Serialise and parse WARC/1.1 records (ISO 28500), each compressed as a gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Mapping
from string import punctuation
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def labelled_digest(content: bytes) -> str:
    """Return the content's digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def header_uri(url: str | None) -> str:
    """Percent-encode a URL for a header. WARC requires a URI, so fall back to ``about:blank``."""
    return quote(url, safe=punctuation) if url else "about:blank"


def build_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and headers that precede a record's payload."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {content_length}"]).encode()
        + _BLANK_LINE
    )


def extract_http_body(block: bytes) -> bytes:
    """Return the body that follows the HTTP headers."""
    return block.partition(_BLANK_LINE)[2]


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and compress a record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        [_VERSION, *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def unpack_record(gzip_member: bytes | memoryview) -> tuple[dict[str, str], bytes]:
    """Decompress a record into its headers and content block; raise ``ValueError`` if corrupt."""
    try:
        header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
    except zlib.error as error:
        raise ValueError(f"not a gzip member: {error}") from error
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    content_length = int(headers.get("Content-Length", -1))
    if version != _VERSION or body[content_length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return headers, body[:content_length]
