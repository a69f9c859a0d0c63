"""Build and parse individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

from barcube.llm.zip_directory import CorruptArchiveError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP = 16 + zlib.MAX_WBITS
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)([^#]*)"
)


class Revisit(NamedTuple):
    """Reference to a payload of `size` bytes stored in another page's response record."""

    page_id: int
    size: int


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id for a page and payload, so a revisit can reference a response in another file."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def target_uri(url: str | None) -> str:
    """Percent-encode URL characters that could break a header or an index line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def build_record(
    page_id: int | None, uri: str, content: bytes | Revisit, digest: str, date: str
) -> bytes:
    """Build a gzipped WARC record: either a response with its payload or a revisit."""
    is_revisit = isinstance(content, Revisit)
    payload, size = (b"", content.size) if is_revisit else (content, len(content))
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = block.encode() + _BLANK_LINE + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        headers["WARC-Page-ID"] = page_id
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(content.page_id, digest),
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP
    )


def parse_record(data: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """Parse a record into its headers (keyed by lowercase name), HTTP status (if any) and raw payload."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP)
    warc_header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("not a whole WARC record")
    block = body[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    status_match = re.match(rb"HTTP/\S+ (\d{3})", http_header)
    return headers, int(status_match[1]) if status_match else None, payload


def index_line(uri: str, date: str, **fields: str | int) -> str:
    """Format a CDXJ line: a SURT key (host reversed, so lines sort by site), a timestamp and a JSON object."""
    url_match = _URL_PATTERN.match(uri.lower())
    surt_key = (
        f"{','.join(reversed(url_match[1].split('.')))}){url_match[2] or '/'}"
        if url_match
        else uri.lower()
    )
    return f"{surt_key} {re.sub(r'[^0-9]', '', date)} {json.dumps({'url': uri, **fields})}\n"


def index_entries(chunks: Iterable[bytes], gzipped: bool) -> Iterator[dict]:
    """Yield the JSON objects in a CDXJ file, skipping blank lines and `!` metadata lines."""
    for line in _iter_lines(_gunzip_chunks(chunks) if gzipped else chunks):
        if line.strip() and not line.startswith(b"!"):
            yield json.loads(line.split(b" ", 2)[-1])


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _gunzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress any number of concatenated gzip streams."""
    decompressor = zlib.decompressobj(_GZIP)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP)
