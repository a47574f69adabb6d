"""Serialize and parse WARC 1.1 records, each stored as its own gzip member for random access."""

import base64
import re
import uuid
import zlib
from urllib.parse import quote

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

# Placeholder for null URLs, since WARC requires a target URI.
_NO_URL = "urn:x-unknown:"


def format_record(page: dict, warc_date: str, compression_level: int) -> bytes:
    """Serialize a page as a revisit if `refers_to` is set, else a response with its `payload`."""
    digest = page["payload_digest"]
    refers_to = page["refers_to"]
    block = _HTTP_HEAD % page["payload_bytes"] + _BLANK_LINE + (page["payload"] or b"")
    url = _NO_URL if page["url"] is None else page["url"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Payload-Length": page["payload_bytes"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(refers_to, digest)
        headers["Refers-To-Page-ID"] = refers_to
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


def parse_record(member: bytes | memoryview) -> dict:
    """Parse a record into a page. Corrupt records fail the gzip checksum and raise `zlib.error`."""
    header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    url = headers["WARC-Target-URI"]
    digest = headers["WARC-Payload-Digest"]

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("Page-ID"),
        "url": None if url == _NO_URL else url,
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "payload_bytes": get_int_header("Payload-Length"),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
