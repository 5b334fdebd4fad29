"""Encode and decode WARC 1.1 records, each a separate gzip member to allow byte-range reads."""

import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def record_id(name: str) -> str:
    """Return a deterministic record id for ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def escape_header_uri(url: str | None) -> str:
    """Percent-encode the characters of a URL that are not allowed in a header."""
    return quote(url or "about:blank", _URI_SAFE_CHARS)


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress a record, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a compressed record's fields and HTTP payload. Raise ValueError if it is corrupt."""
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("damaged WARC record: wrong framing")
    return fields, body[:length].partition(_BLANK_LINE)[2]


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], most_gap: int, most_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges that are cheaper to fetch in one request."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        exceeds_gap = group and offset - sum(group[-1]) > most_gap
        if exceeds_gap or group and offset + length - group[0][0] > most_bytes:
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group
