"""Serialize and parse WARC 1.1 records. Each is a separate gzip member, so readers can seek to any record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "WARC-Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class Capture(NamedTuple):
    """Identifies a single fetch of a page."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header: printable ASCII without spaces."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, date: str, sha1: bytes) -> str:
        """Return a deterministic record ID, so a revisit can reference a record written by another task."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.target} {date} {sha1.hex()}')}>"


def build_response_record(
    capture: Capture, date: str, sha1: bytes, payload: bytes
) -> bytes:
    """Return a compressed response record containing the payload."""
    return _build_record(
        RESPONSE, capture, date, sha1, _build_http_headers(len(payload)) + payload, {}
    )


def build_revisit_record(
    capture: Capture, date: str, sha1: bytes, payload_bytes: int, original: Capture
) -> bytes:
    """Return a compressed revisit record that contains only HTTP headers and references the original response."""
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(date, sha1),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _build_record(
        REVISIT, capture, date, sha1, _build_http_headers(payload_bytes), revisit_fields
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream; raise ``ValueError`` on corrupt input."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while header := stream.readline().strip():
            name, _, value = header.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields['warc-record-id']} is cut off")
        if fields["warc-type"] in (RESPONSE, REVISIT):
            yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    payload = (
        block.partition(_BLANK_LINE)[2] if fields["warc-type"] == RESPONSE else None
    )
    digest = (
        expected_digest if payload is None else _base32(hashlib.sha1(payload).digest())
    )
    if algorithm == "sha1" and digest != expected_digest:
        raise ValueError(
            f"the payload of record {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get(_PAGE_ID_FIELD.lower())
    return {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _build_record(
    record_type: str,
    capture: Capture,
    date: str,
    sha1: bytes,
    block: bytes,
    extra_fields: dict[str, str],
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id(date, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        _PAGE_ID_FIELD: capture.page_id,
        **extra_fields,
        "WARC-Payload-Digest": f"sha1:{_base32(sha1)}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def _build_http_headers(payload_bytes: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
