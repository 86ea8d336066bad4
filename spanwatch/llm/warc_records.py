"""Serialize and parse WARC 1.1 (ISO 28500) response and identical-payload revisit records."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_NO_URI = "urn:x-no-url"


def build_page_record(page: Mapping, date: str, duplicate_index: int = 0) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an `original`.

    The output is deterministic, including record IDs. `duplicate_index` gives identical pages
    distinct IDs.
    """
    digest = page["payload_digest"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, 0),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    )
    return _record(
        headers, http_headers.encode() + (b"" if original else page["payload"])
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream. Raise `ValueError` if corrupt."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != _BLANK_LINE or headers[
            "warc-block-digest"
        ] != _compute_digest(block):
            raise ValueError(f"The record {headers['warc-record-id']} is damaged")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["warc-type"] == "response"
    if is_response and headers["warc-payload-digest"] != _compute_digest(payload):
        raise ValueError(f"The payload of {headers['warc-record-id']} is damaged")
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["warc-target-uri"] == _NO_URI
            else headers["warc-target-uri"]
        ),
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": int(
            _fields(http_headers.split(b"\r\n")[1:])["content-length"]
        ),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
    }


def _record(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        [_VERSION, "\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _to_target_uri(url: str | None) -> str:
    return _NO_URI if url is None else quote(url, _URI_PUNCTUATION)


def _record_id(page: Mapping, digest: str, duplicate_index: int) -> str:
    name = repr((page["page_id"], page["url"], digest, duplicate_index))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
