"""WARC 1.1 response and revisit records for web pages (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from dataclasses import dataclass
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:rowtrail:no-url"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """A WARC record. Responses store a payload; revisits omit it and set ``refers_to`` to the page that stores it."""

    page_id: int | None
    url: str | None
    payload_digest: str
    payload_bytes: int
    refers_to: int | None
    payload: bytes | None

    @property
    def record_type(self) -> str:
        return "response" if self.refers_to is None else "revisit"

    @property
    def record_id(self) -> str:
        return self._identifier(self.page_id)

    @property
    def payload_record_id(self) -> str:
        """The id of the record that stores the payload, which may be this record."""
        return self._identifier(
            self.page_id if self.refers_to is None else self.refers_to
        )

    def _identifier(self, page_id: int | None) -> str:
        return uuid5(NAMESPACE_URL, f"page:{page_id}:{self.payload_digest}").urn


def format_record(record: Record, date: str) -> bytes:
    """Serialize a record. Page ids are stored in the extension headers ``Page-ID`` and ``Refers-To-Page-ID``."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}"
    block = http_headers.encode() + _BLANK_LINE + (record.payload or b"")
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), record.url or _NO_URL
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record.payload_digest)).decode()}",
        "Page-ID": record.page_id,
    }
    if record.refers_to is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record.payload_record_id}>",
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes, start: int) -> tuple[Record, int]:
    """Return the record at ``start`` and the next record's offset. Raises ``ValueError`` on a digest mismatch."""
    if not data.startswith(b"WARC/1.", start):
        raise ValueError(f"no WARC record starts at offset {start}")
    headers, block_start = _parse_headers(data, start)
    http_headers, payload_start = _parse_headers(data, block_start)
    end = block_start + int(headers["Content-Length"])
    digest = base64.b32decode(
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    payload = data[payload_start:end] if headers["WARC-Type"] == "response" else None
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = None if headers["WARC-Target-URI"] == _NO_URL else headers["WARC-Target-URI"]
    return Record(
        page_id, url, digest, int(http_headers["Content-Length"]), refers_to, payload
    ), end + len(_BLANK_LINE)


def _parse_headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the headers after a version or status line and return them with the offset of the body."""
    end = data.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)
