"""Serialization and parsing of WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import urllib.parse
from collections.abc import Iterator

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null URL, since the format requires a target URI.
NO_URL = "urn:x-dockcast:no-url"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f<>]")
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(record: dict) -> bytes:
    """Serialize a ``warc.RECORD_SCHEMA`` row, computing the content length and block digest from the bytes written."""
    is_revisit = record["record_type"] == "revisit"
    block = (record["http_headers"] or b"") + (b"" if is_revisit else record["payload"])
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": _url_to_target_uri(record["url"]),
        "WARC-Payload-Digest": _format_digest(record["payload_digest"]),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).hexdigest()),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "X-Page-ID": record["page_id"],
        "Content-Type": (
            "application/http;msgtype=response"
            if record["http_headers"]
            else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    if original := record["original"]:
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["WARC-Refers-To-Target-URI"] = _url_to_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive as ``warc.RECORD_SCHEMA`` rows.

    Blocks are delimited by their content length, so payloads may contain arbitrary bytes. A response's digest is
    recomputed from its payload.
    """
    stream = io.BytesIO(content)
    stream = (
        gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
    )
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = _read_header_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise ValueError("a record lacks its length or is cut short")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _to_record_row(fields, block)


def _read_header_fields(stream: io.IOBase) -> dict[str, str]:
    lines = []
    while (line := stream.readline()).rstrip(b"\r\n"):
        if lines and line.startswith((b" ", b"\t")):
            lines[-1] = lines[-1].rstrip() + b" " + line.lstrip()
        else:
            lines.append(line)
    pairs = (line.partition(b":") for line in lines)
    return {
        name.lower().decode(errors="replace"): value.strip().decode(errors="replace")
        for name, _, value in pairs
    }


def _to_record_row(fields: dict[str, str], block: bytes) -> dict:
    payload_start = 0
    if fields.get("content-type", "").startswith("application/http"):
        header_end = _HTTP_HEADER_END.search(block)
        payload_start = header_end.end() if header_end else len(block)
    payload = block[payload_start:] if fields["warc-type"] == "response" else None
    digest = (
        _parse_digest(fields.get("warc-payload-digest"))
        if payload is None
        else hashlib.sha1(payload).hexdigest()
    )
    if "warc-record-id" not in fields:
        raise ValueError("a record lacks its id")
    original = {
        "record_id": fields.get("warc-refers-to", "").strip("<>"),
        "url": _target_uri_to_url(fields.get("warc-refers-to-target-uri")),
        "date": fields.get("warc-refers-to-date"),
    }
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["x-page-id"]) if "x-page-id" in fields else None,
        "url": _target_uri_to_url(fields.get("warc-target-uri")),
        "date": fields.get("warc-date"),
        "payload_digest": digest,
        "original": original if original["record_id"] else None,
        "http_headers": block[:payload_start],
        "payload": payload,
    }


def _url_to_target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else _UNSAFE_IN_HEADER.sub(lambda match: urllib.parse.quote(match[0]), url)
    )


def _target_uri_to_url(uri: str | None) -> str | None:
    return None if uri in (None, NO_URL) else uri.strip("<>")


def _format_digest(digest: str | None) -> str | None:
    """Convert a SHA-1 hex digest to the conventional Base32 form. Digests with an algorithm prefix are unchanged."""
    return (
        digest
        if digest is None or ":" in digest
        else "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    )


def _parse_digest(digest: str | None) -> str | None:
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return digest if value else None
    return (
        bytes.fromhex(value)
        if len(value) == 40
        else base64.b32decode(value, casefold=True)
    ).hex()
