"""The WARC 1.1 record format (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

READ_BYTES = 2**14

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_HTTP_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


class DamagedRecord(Exception):
    """Raised when part of an archive can't be read as a record."""


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record_member(
    fields: Mapping[str, str], block: bytes, level: int = 4
) -> bytes:
    """Serialise a record as one gzip member, adding the block's length and digest to the header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_FRAMING,
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield every record in a seekable archive, holding one gzip member in memory at a time.

    A corrupt byte range yields one entry with only ``offset`` and ``problem``. Reading resumes at the next member.
    """
    offset, resyncing = 0, False
    file_size = stream.seek(0, 2)
    while offset < file_size:
        next_offset = None
        try:
            content, next_offset = _inflate(stream, offset, max_record_bytes)
            if content is None:
                raise DamagedRecord("too_large")
            for fields, block in _split_records(content):
                yield {"offset": offset, **_parse_record(fields, block)}
        except DamagedRecord as error:
            if next_offset or not resyncing:
                yield {"offset": offset, "problem": str(error)}
        resyncing = next_offset is None
        offset = next_offset or _find_next_member(stream, offset + 1)


def _inflate(stream: BinaryIO, offset: int, max_bytes: int) -> tuple[bytes | None, int]:
    """Decompress the member at ``offset`` and return its content (None if over ``max_bytes``) and end offset."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (chunk := stream.read(READ_BYTES)):
            raise DamagedRecord("truncated")
        try:
            part = decompressor.decompress(chunk)
        except zlib.error:
            raise DamagedRecord("bad_gzip") from None
        offset = offset + len(chunk)
        size = size + len(part)
        if size <= max_bytes:
            parts.append(part)
    return b"".join(parts) if size <= max_bytes else None, offset - len(
        decompressor.unused_data
    )


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip magic bytes, which may start a member, or the end of the stream."""
    while True:
        stream.seek(offset)
        chunk = stream.read(READ_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(chunk) < READ_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _split_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in a member. Only Content-Length determines a block's end."""
    start = 0
    while start < len(content):
        header_end = content.find(_BLANK_LINE, start)
        if header_end < 0 or not content.startswith(b"WARC/", start):
            raise DamagedRecord("bad_header")
        lines = _FOLDED_LINE.sub(
            " ", content[start:header_end].decode(errors="replace")
        ).split("\r\n")[1:]
        fields = {
            name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(length) > 18:
            raise DamagedRecord("bad_length")
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(length)
        if not content.startswith(_BLANK_LINE, block_end):
            raise DamagedRecord("bad_length")
        yield fields, content[block_start:block_end]
        start = block_end + len(_BLANK_LINE)


def _parse_record(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    record_type = fields.get("warc-type")
    payload = block
    status_match = None
    if fields.get("content-type", "").startswith("application/http"):
        header_end = _HTTP_HEAD_END.search(block)
        status_match = _HTTP_STATUS.match(block)
        payload = block[header_end.end() :] if header_end else b""
    problem = None
    if not _digest_matches(fields.get("warc-block-digest"), block):
        problem = "block_digest"
    elif record_type != "revisit" and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        problem = "payload_digest"
    return {
        "record_type": record_type,
        "fields": list(fields.items()),
        "http_status": status_match and int(status_match[1]),
        "payload": None if record_type == "revisit" else payload,
        "problem": problem,
    }


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest. A missing digest passes; an unknown algorithm fails."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
