"""Locate ZIP members using only range reads, following the PKWARE APPNOTE specification."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
STORED, DEFLATED = 0, 8
GZIP_WINDOW = 16 + zlib.MAX_WBITS
_RAW_WINDOW = -zlib.MAX_WBITS

_BLOCK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a package or record does not conform to its format."""


class _Layout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise CorruptArchiveError(f"expected a ZIP record {self.signature!r}")
        return struct.unpack_from(self.fields, data, offset + len(self.signature))

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


# Signatures and little-endian struct formats of the ZIP records; "x" skips unused bytes.
_END_OF_DIRECTORY = _Layout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_LOCATOR = _Layout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END = _Layout(b"PK\x06\x06", "<28xQQQ")
_DIRECTORY_ENTRY = _Layout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<22xHH")
_EXTRA_HEADER = _Layout(b"", "<HH")


class Member(NamedTuple):
    """A central directory entry. ``size`` is the member's compressed size in bytes."""

    name: str
    method: int
    size: int
    header_at: int


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a filesystem and a path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a local, HDFS or object-store file for range reads."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.open_input_file(fs_path)


def _read_directory_extent(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_DIRECTORY.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may contain the signature, so only accept a record whose comment ends at EOF.
    search_end = max(
        len(tail) - _END_OF_DIRECTORY.size + len(_END_OF_DIRECTORY.signature), 0
    )
    while (offset := tail.rfind(_END_OF_DIRECTORY.signature, 0, search_end)) >= 0:
        *extent, comment_size = _END_OF_DIRECTORY.unpack(tail, offset)
        if offset + _END_OF_DIRECTORY.size + comment_size == len(tail):
            locator_offset = offset - _ZIP64_LOCATOR.size
            if locator_offset >= 0 and tail.startswith(
                _ZIP64_LOCATOR.signature, locator_offset
            ):
                return _ZIP64_END.read(
                    file, *_ZIP64_LOCATOR.unpack(tail, locator_offset)
                )
            return tuple(extent)
        search_end = offset
    raise CorruptArchiveError("no ZIP directory found")


def _resolve_zip64_fields(extra: bytes, *fields: int) -> list[int]:
    """Return ``fields``, replacing any that overflowed 32 bits with their ZIP64 extra field value."""
    zip64_data = b""
    while len(extra) >= _EXTRA_HEADER.size:
        header_id, size = _EXTRA_HEADER.unpack(extra)
        body = extra[_EXTRA_HEADER.size :][:size]
        extra = extra[_EXTRA_HEADER.size + size :]
        zip64_data = body if header_id == _ZIP64_EXTRA else zip64_data
    values = (
        int.from_bytes(zip64_data[i : i + 8], "little")
        for i in range(0, len(zip64_data), 8)
    )
    return [
        next(values, field) if field == _ZIP64_SENTINEL else field for field in fields
    ]


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield every central directory entry of a ZIP or ZIP64 file."""
    num_entries, directory_size, directory_offset = _read_directory_extent(file)
    directory = file.read_at(directory_size, directory_offset)
    offset = 0
    for _ in range(num_entries):
        entry = _DIRECTORY_ENTRY.unpack(directory, offset)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_offset = offset + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + name_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + extra_size]
        yield Member(
            name,
            method,
            *_resolve_zip64_fields(extra, uncompressed_size, size, header_offset)[1:],
        )
        offset = extra_offset + extra_size + comment_size


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. The local extra field size is only in the local header."""
    name_size, extra_size = _LOCAL_HEADER.read(file, member.header_at)
    return member.header_at + _LOCAL_HEADER.size + name_size + extra_size


def decompress_blocks(blocks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding blocks of bounded size."""
    decompressor = None
    for block in blocks:
        while block:
            decompressor = decompressor or zlib.decompressobj(wbits)
            yield decompressor.decompress(block, _BLOCK_BYTES)
            block = decompressor.unconsumed_tail
            if decompressor.eof:
                block = decompressor.unused_data
                decompressor = None
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("compressed data ends early")


def iter_member_blocks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Iterate over the uncompressed contents of a stored or deflated member in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unsupported compression {member.method}"
        )
    start = read_data_offset(file, member)
    blocks = (
        file.read_at(min(_BLOCK_BYTES, member.size - offset), start + offset)
        for offset in range(0, member.size, _BLOCK_BYTES)
    )
    return blocks if member.method == STORED else decompress_blocks(blocks, _RAW_WINDOW)
