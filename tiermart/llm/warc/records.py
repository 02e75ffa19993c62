"""WARC 1.1 response and revisit records (ISO 28500)."""

from base64 import b32decode, b32encode
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Every record requires a target URI, so this placeholder is used when the URL is missing.
PLACEHOLDER_URI = "about:invalid"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A page to archive. If `original_id` is set, the payload is stored in that page's record."""

    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


class Record(NamedTuple):
    """A parsed record. A revisit has no payload, only the original payload's length and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _encode_target_uri(url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else PLACEHOLDER_URI


def _make_record_id(
    page_id: int | None, url: str | None, date: str, digest: str
) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{_encode_target_uri(url)} {page_id} {date} {digest}').urn}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    first_line, *lines = header.decode().split("\r\n")
    return first_line, dict(line.split(": ", 1) for line in lines), body


def format_record(capture: Capture, date: str) -> bytes:
    """Serialise a capture as a WARC record. `date` is the capture time in ISO 8601 UTC."""
    digest = f"sha1:{b32encode(sha1(capture.payload).digest()).decode()}"
    is_revisit = capture.original_id is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture.payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else capture.payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture.page_id, capture.url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture.url),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture.page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                capture.original_id, capture.original_url, date, digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(capture.original_url),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(_VERSION, fields) + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse a record written by `format_record`. Raises on a length or digest mismatch."""
    version, fields, body = _parse_header(data)
    length = int(fields["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(f"malformed record {fields.get('WARC-Record-ID')}")
    _, http_headers, payload = _parse_header(body[:length])
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    target_uri = fields["WARC-Target-URI"]
    if is_response and sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return Record(
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=None if target_uri == PLACEHOLDER_URI else target_uri,
        record_type=fields["WARC-Type"],
        record_id=fields["WARC-Record-ID"],
        refers_to_record=fields.get("WARC-Refers-To"),
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=digest.hex(),
        payload=payload if is_response else None,
    )
