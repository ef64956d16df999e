"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 15


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, has invalid framing, or fails digest verification."""


class Record(NamedTuple):
    """A verified WARC record. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header section, omitting fields whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def encode_gzip_member(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode one record as a gzip member, adding the block's digest and length to its headers."""
    block_fields = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    content = (
        encode_headers("WARC/1.1", {**fields, **block_fields})
        + block
        + _HEADER_TERMINATOR
    )
    return compressor.compress(content) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time."""
    offset, pending = 0, b""
    while pending or (pending := stream.read(_READ_BYTES)):
        try:
            content, compressed_size, pending = _inflate_member(stream, pending)
            yield Record(offset, *_parse_record(content))
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error
        offset += compressed_size


def _inflate_member(stream: BinaryIO, chunk: bytes) -> tuple[bytes, int, bytes]:
    """Decompress the member starting at ``chunk``; return (content, compressed size, unused bytes)."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = [decompressor.decompress(chunk)]
    bytes_read = len(chunk)
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise ValueError("the archive ends inside it")
        parts.append(decompressor.decompress(chunk))
        bytes_read += len(chunk)
    return (
        b"".join(parts),
        bytes_read - len(decompressor.unused_data),
        decompressor.unused_data,
    )


def _parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    if not content.startswith(b"WARC/1."):
        raise ValueError("it is no WARC record")
    headers, body = _split_headers_and_body(content)
    block = body[: -len(_HEADER_TERMINATOR)]
    if not body.endswith(_HEADER_TERMINATOR) or int(
        headers.get("content-length", -1)
    ) != len(block):
        raise ValueError("its Content-Length does not frame its gzip member")

    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers_and_body(block) if is_http else ({}, block)
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") != "revisit":
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_HEADER_TERMINATOR)
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    if field in headers:
        algorithm, _, expected = headers[field].partition(":")
        actual = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        encoded_digests = (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        )
        if expected.upper().rstrip("=") not in encoded_digests:
            raise ValueError(f"its content does not match its {field}")
