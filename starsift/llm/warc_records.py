"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
HEAD_END = re.compile(rb"\r?\n\r?\n")
CHUNKED_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
MAX_LINE_BYTES = 1 << 26
BYTES_PER_READ = 1 << 24

Fields = Mapping[str, object]


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Build a deterministic id from ``key_parts`` so tasks can reference each other's records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def gzip_record(fields: Fields, block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields that are None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([header.encode(), block, CRLF, CRLF]), level=1, wbits=31
    )


def segments(
    fields: Fields, block: bytes, limit: int
) -> Iterator[tuple[Fields, bytes]]:
    """Yield the record unchanged, or split it into segments if its block exceeds ``limit``."""
    if len(block) <= limit:
        yield fields, block
        return
    origin_id = fields["WARC-Record-ID"]
    yield {**fields, "WARC-Segment-Number": 1}, block[:limit]
    for number, start in enumerate(range(limit, len(block), limit), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + limit >= len(block) else None
            ),
        }
        yield continuation, block[start : start + limit]


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record in an uncompressed stream, lowercasing field names."""
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        fields, name = {}, ""
        while (
            text := stream.readline(MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if text[0] in " \t" and name:
                fields[name] = " ".join([fields[name], text.strip(" \t")]).strip(" ")
            else:
                name, _, value = text.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := _read_up_to(stream, length)) < length:
            raise ValueError("a record is cut off")
        yield fields, block


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    framed = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([HTTP_HEAD, *framed, b"0\r\n\r\n"])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with any chunked encoding decoded, skipping extensions and trailers."""
    header_end = HEAD_END.search(message)
    if not header_end:
        raise ValueError("the HTTP header does not end")
    offset, chunks = header_end.end(), []
    if not CHUNKED_HEADER.search(message, 0, offset):
        return message[offset:]
    while size_line := CHUNK_SIZE.match(message, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = size_line.end() + size + len(CRLF)
        if message[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(message[size_line.end() : offset - len(CRLF)])
    raise ValueError("the chunked framing is broken")


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
