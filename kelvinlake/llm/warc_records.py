"""Serialisation and parsing of WARC 1.1 response and revisit records."""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_UNKNOWN_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the record that holds it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_digest: str | None
    refers_to_record: str | None
    payload: bytes | None


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record ID for a page, so it is stable across task retries."""
    return f"<{uuid5(NAMESPACE_URL, f'{_encode_uri(url)} {page_id} {digest}').urn}>"


def serialise(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record ID and encoded record, which is a revisit if ``original`` is set."""
    original = page["original"]
    digest = page["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def parse(data: bytes, offset: int = 0) -> Iterator[Record]:
    """Yield the records in ``data`` starting at ``offset``. Raises ``ValueError`` if malformed."""
    while offset < len(data):
        header_end = data.index(_BLANK_LINE, offset)
        version, *lines = data[offset:header_end].decode().split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        start = header_end + len(_BLANK_LINE)
        end = start + int(fields.get("content-length", 0))
        if not version.startswith("WARC/") or not data.startswith(_BLANK_LINE, end):
            raise ValueError(f"no whole WARC record at byte {offset}")
        is_response = fields["warc-type"] == "response"
        url = fields.get("warc-target-uri")
        yield Record(
            fields["warc-record-id"],
            fields["warc-type"],
            int(fields["page-id"]) if "page-id" in fields else None,
            None if url == _UNKNOWN_URI else url,
            fields.get("warc-payload-digest"),
            fields.get("warc-refers-to"),
            data[start:end].partition(_BLANK_LINE)[2] if is_response else None,
        )
        offset = end + len(_BLANK_LINE)


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _encode_uri(url: str | None) -> str:
    """Percent-encode characters that are not allowed in a URI, including line breaks."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else _UNKNOWN_URI
