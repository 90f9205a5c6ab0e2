"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Mapping, Sequence
from string import punctuation
from urllib.parse import quote

# Constants defined by the WARC standard, plus an extension header for the page ID.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
DIGEST_PREFIX = "sha256:"
PAGE_ID_HEADER = "X-Page-ID"
BLANK_LINE = b"\r\n\r\n"


def encode_record(page: Mapping, date: str) -> bytes:
    """Encode a page as a response record, or as a revisit record with no payload if ``original`` is set."""
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": DIGEST_PREFIX + page["digest"],
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    warc_header = "\r\n".join(["WARC/1.1", *lines])
    return gzip.compress(
        warc_header.encode() + BLANK_LINE + block + BLANK_LINE, compresslevel=4, mtime=0
    )


def decode_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields, keyed by lowercase name, and its payload without the HTTP header."""
    warc_header, _, body = gzip.decompress(gzip_member).partition(BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(fields["content-length"]) :] != BLANK_LINE
    ):
        raise ValueError("the bytes are not one whole WARC record")
    block = body.removesuffix(BLANK_LINE)
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(BLANK_LINE)[2] if is_http else block


def coalesce_ranges(
    ranges: Sequence[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[Sequence[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges into batches that can each be fetched in a single read."""
    batch_start = 0
    for index, (start, end) in enumerate(ranges):
        if index and (
            start - ranges[index - 1][1] > max_gap
            or end - ranges[batch_start][0] > max_read
        ):
            yield ranges[batch_start:index]
            batch_start = index
    if ranges:
        yield ranges[batch_start:]


def _encode_uri(url: str | None) -> str:
    """Percent-encode characters that are invalid in a header field, to prevent header injection."""
    return quote(url, safe=punctuation) if url else "about:blank"
