"""Serialize and parse WARC 1.1 records: ``response`` for a web page, ``revisit`` for a duplicate payload."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder target URI for pages without a URL.
NO_URL = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Revisit records omit the ``payload`` but keep its length and digest."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    date: str
    payload_bytes: int
    payload_digest: str
    payload: bytes | None
    refers_to_record: str | None
    refers_to: int | None


def format_record(
    page: dict, original: dict | None, payload: bytes, date: str
) -> bytes:
    """Serialize ``page`` (``record_id``, ``page_id``, ``url``) as a response, or a revisit if ``original`` is set."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(data: bytes, offset: int) -> Record:
    """Parse the record starting at ``offset``. Response payloads are validated against their digest."""
    fields, block_start = _parse_header(data, offset, b"WARC/")
    http_fields, payload_start = _parse_header(data, block_start, b"HTTP/")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = data[payload_start : block_start + int(fields["Content-Length"])]
        if _digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return Record(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        record_type=fields["WARC-Type"],
        page_id=page_id and int(page_id),
        url=None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"],
        date=fields["WARC-Date"],
        payload_bytes=int(http_fields["Content-Length"]),
        payload_digest=digest,
        payload=payload,
        refers_to_record=fields.get("WARC-Refers-To", "").strip("<>") or None,
        refers_to=refers_to and int(refers_to),
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection through the URL."""
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or NO_URL)


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(
    data: bytes, offset: int, expected_prefix: bytes
) -> tuple[dict[str, str], int]:
    """Parse the header at ``offset`` and return its fields and the start offset of the body."""
    if not data.startswith(expected_prefix, offset):
        raise ValueError(f"expected {expected_prefix.decode()} at offset {offset}")
    end = data.index(_BLANK_LINE, offset)
    return dict(
        line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)
