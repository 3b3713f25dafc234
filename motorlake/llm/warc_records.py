"""Encode and decode individual WARC records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from motorlake.llm.zip_directory import GZIP, BadArchiveError

RESPONSE, REVISIT = "response", "revisit"
# Standard profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MARK = b"\x1f\x8b"
LINE_END = b"\r\n"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 3

_URL_PATTERN = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)(.*)")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE
)


class WarcRecord(NamedTuple):
    """WARC header fields keyed by lowercase name, and the payload (the content block without HTTP headers)."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the conventional format in web archives."""
    return base32(hashlib.sha1(payload).digest())


def base32(digest: bytes) -> str:
    """Encode a digest as a Base32 string."""
    return base64.b32encode(digest).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so it can be read independently. Null fields are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP
    )


def decode_record(data: bytes) -> WarcRecord:
    """Parse a gzipped or uncompressed record. ``Content-Length`` determines its end, regardless of block contents."""
    if data.startswith(GZIP_MARK):
        data = zlib.decompress(data, GZIP)
    header, _, rest = data.partition(BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): " ".join(value.split())
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(rest)
    ):
        raise BadArchiveError("the bytes are not a whole WARC record")
    block = rest[: int(content_length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return WarcRecord(fields, block)
    http_headers, _, body = block.partition(BLANK_LINE)
    return WarcRecord(
        fields,
        (
            _decode_chunked_body(body)
            if _CHUNKED_HEADER_PATTERN.search(http_headers)
            else body
        ),
    )


def format_cdxj_line(url: str, timestamp: str, **metadata: object) -> str:
    """Format a CDXJ line: a SURT-style sort key (the URL with its host reversed), the timestamp and JSON metadata."""
    match = _URL_PATTERN.fullmatch(url.lower())
    sort_key = (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
        if match
        else url.lower()
    )
    return f"{sort_key} {timestamp} {json.dumps({'url': url, **metadata})}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int] | None:
    """Return a record's file name, offset and length from a CDXJ line, or None for a blank or ``!`` header line."""
    if not line.strip() or line.startswith(b"!"):
        return None
    try:
        metadata = json.loads(line.split(b" ", 2)[2])
        return metadata["filename"], int(metadata["offset"]), int(metadata["length"])
    except (LookupError, ValueError) as error:
        raise BadArchiveError(f"not a CDXJ line: {line[:200]!r}") from error


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding, returning the body unchanged if it is not chunked.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks = []
    pos = 0
    size_pattern = re.compile(rb"([0-9A-Fa-f]+)(?:;.*)?\r\n")
    while match := size_pattern.match(body, pos):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[match.end() : match.end() + size])
        pos = match.end() + size + len(LINE_END)
    return body
