"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 4
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains an incomplete or corrupt record."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: gzip member offset, header fields by lowercase name, and content block."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if any."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a base32 or hex `algorithm:value` digest into its algorithm name and raw bytes."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def compress_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a gzip member. Add its length and block digest; omit null fields."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + BLANK_LINE + block + BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's verified records in order, holding one in memory at a time."""
    reader = _Members(stream)
    while reader.open_next():
        try:
            record = _read_record(reader)
            _verify_digests(record)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"record at offset {reader.offset}: {error}"
            ) from error
        yield record


def _read_record(reader: "_Members") -> WarcRecord:
    header = reader.read_header().decode(errors="replace")
    version, *lines = _FOLDED_LINE.sub(" ", header).split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC version line")
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no Content-Length")
    block = reader.read(int(fields["content-length"]))
    if reader.read(len(BLANK_LINE) + 1) != BLANK_LINE:
        raise ValueError("the record doesn't end where its Content-Length says")
    return WarcRecord(reader.offset, fields, block)


def _verify_digests(record: WarcRecord) -> None:
    content_by_field = {"warc-block-digest": record.block}
    # Skip the payload digest for revisits and truncated records: it covers bytes they don't store.
    if (
        record.fields.get("warc-type") != "revisit"
        and "warc-truncated" not in record.fields
    ):
        content_by_field["warc-payload-digest"] = record.payload
    for name, content in content_by_field.items():
        if name in record.fields:
            algorithm, expected_digest = parse_digest(record.fields[name])
            if hashlib.new(algorithm, content).digest() != expected_digest:
                raise ValueError(f"{name} doesn't match")


class _Members:
    """Sequential reader that lazily decompresses the gzip members of a stream."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._fetched = 0
        self._compressed = b""
        self._inflated = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def open_next(self) -> bool:
        """Advance to the next member, or return False at EOF. Fully read the current one first."""
        self.offset = self._fetched - len(self._compressed)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fetch()

    def read_header(self) -> bytes:
        """Read through the first blank line and return the bytes before it."""
        while (end := self._inflated.find(BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the header has no end")
        return self.read(end + len(BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes, or fewer at the end of the current member."""
        while len(self._inflated) < size and self._inflate():
            pass
        content = bytes(self._inflated[:size])
        del self._inflated[:size]
        return content

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        if not self._fetch():
            raise ValueError("the archive is cut off")
        self._inflated += self._inflater.decompress(self._compressed)
        self._compressed = self._inflater.unused_data
        return True

    def _fetch(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(_READ_BYTES)
            self._fetched += len(self._compressed)
        return bool(self._compressed)
