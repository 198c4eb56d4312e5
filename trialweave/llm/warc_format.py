"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"

RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_FOLDING = re.compile(r"\r\n[ \t]+")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(headers, block, problem)`` for each record of a file split on ``BLANK_LINE``.

    Blocks are delimited by ``Content-Length``, whatever they contain. Header names are lowercased.
    Data outside any record is reported as a problem, and parsing resumes at the next version line.
    """
    fragments, remainder = iter(fragments), None
    while (fragment := remainder or next(fragments, None)) is not None:
        remainder = None
        version = _VERSION_LINE.search(fragment)
        if invalid_bytes := (
            fragment[: version.start()] if version else fragment
        ).strip():
            yield {}, invalid_bytes, "not_a_record"
        if not version:
            continue
        lines = _HEADER_FOLDING.sub(
            " ", fragment[version.end() :].decode(errors="replace")
        ).split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.strip().lower(): value.strip() for name, _, value in fields}
        if not headers.get("content-length", "").isdecimal():
            yield headers, b"", "no_content_length"
            continue
        length = int(headers["content-length"])
        block = bytearray(next(fragments, b""))
        while (
            len(block) < length and (next_fragment := next(fragments, None)) is not None
        ):
            block += BLANK_LINE + next_fragment
        yield headers, bytes(block[:length]), (
            "truncated" if len(block) < length else None
        )
        remainder = bytes(block[length:])


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response that carries ``payload`` with chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([RESPONSE_HEAD, *encoded_chunks, b"0", BLANK_LINE])


def decode_response_payload(response: bytes) -> bytes | None:
    """Return an HTTP response's body with chunked encoding removed, or ``None`` if malformed.

    Chunk extensions and trailers are skipped. Content encoding is part of the payload and is kept.
    """
    header_end = _HEAD_END.search(response)
    if not header_end:
        return None
    offset, chunks = header_end.end(), []
    if not _CHUNKED_HEADER.search(response, 0, offset):
        return response[offset:]
    while size_line := _CHUNK_SIZE.match(response, offset):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if response[end : end + 2] != b"\r\n":
            break
        chunks.append(response[start:end])
        offset = end + 2
    return None
