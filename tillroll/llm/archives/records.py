"""Encode and decode WARC 1.1 response and revisit records, gzipped individually."""

import base64
import gzip
import hashlib
import zlib
from typing import NamedTuple

from tillroll.llm.archives.zips import ArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_DIGEST_LABEL = "sha1:"


class Record(NamedTuple):
    """A WARC record. Revisits omit ``payload`` but carry the original payload's size and digest."""

    record_type: str
    record_id: str
    url: str | None
    date: str | None
    refers_to: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def compute_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode(record: Record) -> bytes:
    """Serialise and gzip an HTML page record. Revisits include HTTP headers but no payload."""
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record.payload_bytes,
        },
    )
    block = http_header + (record.payload or b"")
    warc_header = _encode_header(
        "WARC/1.1",
        {
            "WARC-Type": record.record_type,
            "WARC-Record-ID": f"<{record.record_id}>",
            "WARC-Date": record.date,
            "WARC-Target-URI": record.url,
            "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
            "WARC-Profile": record.refers_to and REVISIT_PROFILE,
            "WARC-Payload-Digest": _DIGEST_LABEL + record.payload_digest,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
    )
    return gzip.compress(
        warc_header + block + _HEADER_TERMINATOR, compresslevel=1, mtime=0
    )


def decode(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record, verifying the payload's SHA-1 digest if present."""
    try:
        data = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    except (OSError, EOFError, zlib.error) as error:
        raise ArchiveError(f"a record cannot be unpacked: {error}") from error
    fields, body = _split_header(data)
    length = _parse_int(fields.get("content-length"))
    if not data.startswith(b"WARC/") or length is None or length > len(body):
        raise ArchiveError("the index does not point at a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = (
        _split_header(body[:length]) if is_http else ({}, body[:length])
    )

    raw_digest = fields.get("warc-payload-digest", "")
    expected_digest = (
        raw_digest.removeprefix(_DIGEST_LABEL)
        if raw_digest.startswith(_DIGEST_LABEL)
        else None
    )
    if fields.get("warc-type") == "revisit":
        payload_info = (
            _parse_int(http_fields.get("content-length")),
            expected_digest,
            None,
        )
    else:
        payload_info = len(payload), compute_digest(payload), payload
        if expected_digest and expected_digest.upper() not in (
            payload_info[1],
            hashlib.sha1(payload).hexdigest().upper(),
        ):
            raise ArchiveError("a payload does not match its digest")
    names = (
        "warc-type",
        "warc-record-id",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    return Record(
        *(fields.get(name, "").strip("<>") or None for name in names), *payload_info
    )


def _encode_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() else None
