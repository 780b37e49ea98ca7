"""Encode and decode WARC records (ISO 28500), each compressed as a separate gzip member.

Writes version 1.1. Reads versions 1.0 and 1.1 from any crawler.
"""

import gzip
import hashlib
import re
import zlib
from base64 import b32decode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from uuid import NAMESPACE_URL, uuid5

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_END_OF_HEADER = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")
# Some servers terminate header lines with a bare LF instead of CRLF.
_BLANK_LINE = re.compile(rb"\n\r?\n")
_GZIP = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A captured page. Revisits have no payload and store the original page ID in ``refers_to``."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def encode_record(record: Record, date: str, level: int = 4) -> bytes:
    """Encode a record as a gzip member, percent-encoding URL spaces and control characters."""
    url = _NO_URL if record.url is None else record.url
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: f"%{ord(match[0]):02X}", url
        ),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "WARC-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(record.refers_to, record.payload_digest, date),
            "WARC-Refers-To-Page-ID": record.refers_to,
        }
    return gzip.compress(
        _encode_header("WARC/1.1", fields) + block + _END_OF_HEADER, level, mtime=0
    )


def decode_record(member: bytes | memoryview) -> Record:
    """Decode a record from one gzip member. Raises on a payload digest mismatch."""
    return parse_record(gzip.decompress(member))


def parse_record(data: bytes, verify: bool = True) -> Record:
    """Parse one uncompressed WARC record.

    The payload is the message body for HTTP records and the whole content block otherwise. The
    declared digest is returned as hex, or SHA-256 is computed if none is declared. A revisit's
    payload size comes from its HTTP ``Content-Length`` header, if present.
    """
    if not data.startswith(b"WARC/1."):
        raise ValueError(f"expected a WARC record, found {data[:40]!r}")
    fields, body = _split_header(data)
    length = int(fields["content-length"])
    record_type = fields["warc-type"]
    if len(body) < length or body[length:].strip():
        raise ValueError("a gzip member must hold exactly one whole record")
    http_headers, payload = {}, body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)
    algorithm, digest = _parse_digest(fields.get("warc-payload-digest"))
    size = len(payload)
    if record_type == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
    elif digest is None:
        digest = hashlib.new(algorithm, payload).hexdigest()
    elif verify and hashlib.new(algorithm, payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not have its digest"
        )
    url = fields.get("warc-target-uri", _NO_URL)
    if data.startswith(b"WARC/1.0"):
        url = url.removeprefix("<").removesuffix(">")
    page_id, refers_to = map(fields.get, ("warc-page-id", "warc-refers-to-page-id"))
    url = None if url == _NO_URL else url
    return Record(
        _parse_int(page_id),
        url,
        record_type,
        _parse_int(refers_to),
        digest,
        size,
        payload,
    )


def gzip_members(
    file: BinaryIO, chunk_size: int = 1 << 16
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, length and decompressed content. Raises if truncated."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(chunk_size):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(chunk_size)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_digest(header_value: str | None) -> tuple[str, str | None]:
    """Return a digest's algorithm and hex value, converting from the Base32 some crawlers use."""
    if not header_value:
        return "sha256", None
    algorithm, _, value = header_value.lower().replace("-", "").partition(":")
    if len(value.rstrip("=")) != 2 * hashlib.new(algorithm).digest_size:
        value = b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    return algorithm, value


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("-?[0-9]+", value) else None


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record ID so a revisit can reference its response without a lookup."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{date}/{page_id}/{digest}')}>"


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADER


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, *rest = _BLANK_LINE.split(data, maxsplit=1)
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}, b"".join(
        rest
    )
