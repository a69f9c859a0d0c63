"""Locate the members of a ZIP file using range reads, without extracting the archive.

Record layouts follow PKWARE's ".ZIP File Format Specification", sections 4.3 and 4.5.3.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file does not match its format or its own central directory."""


@dataclass(frozen=True)
class _RecordFormat:
    """The signature of a ZIP record type and the `struct` layout of the fields read from it."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise CorruptArchiveError(
                f"no record {self.signature!r} where the directory expects one"
            )
        return struct.unpack_from(self.layout, data, offset + len(self.signature))

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(read_range(file, offset, self.size))


_EOCD = _RecordFormat(b"PK\x05\x06", "<H4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<12xI12xQQQ")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<4xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<22xHH")


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc: int
    stored_bytes: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory."""
    entry_count, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(entry_count):
        flags, method, crc, stored_size, raw_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_start = pos + _DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, stored_size, header_offset = _apply_zip64_extra(
            [raw_size, stored_size, header_offset],
            directory[extra_start : extra_start + lengths[1]],
        )
        members.append(Member(name, method, crc, stored_size, header_offset))
        pos = name_start + sum(lengths)
    return members


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may be longer than its directory entry."""
    return (
        member.header_offset
        + _LOCAL_HEADER.size
        + sum(_LOCAL_HEADER.read(file, member.header_offset))
    )


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has compression method {member.method}"
        )
    data_offset = read_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    for bytes_read in range(0, member.stored_bytes, _READ_BYTES):
        chunk = read_range(
            file,
            data_offset + bytes_read,
            min(_READ_BYTES, member.stored_bytes - bytes_read),
        )
        chunk = chunk if member.method == STORED else decompressor.decompress(chunk)
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise CorruptArchiveError(f"{member.name} fails its checksum")


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset < 0 or offset + size > file.size():
        raise CorruptArchiveError(f"the file has no {size} bytes at {offset}")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset, using the ZIP64 EOCD record if present."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real EOCD record's comment ends at EOF.
    eocd_pos = tail.rfind(
        _EOCD.signature, 0, max(0, len(tail) - _EOCD.size + len(_EOCD.signature))
    )
    while eocd_pos >= 0 and eocd_pos + _EOCD.size + _EOCD.unpack(tail, eocd_pos)[
        -1
    ] != len(tail):
        eocd_pos = tail.rfind(_EOCD.signature, 0, eocd_pos)
    if eocd_pos < 0:
        raise CorruptArchiveError("not a ZIP file, or cut off")
    disk_number, entry_count, size, offset, _ = _EOCD.unpack(tail, eocd_pos)
    locator_pos = eocd_pos - _ZIP64_EOCD_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_pos):
        disk_number, entry_count, size, offset = _ZIP64_EOCD.read(
            file, *_ZIP64_EOCD_LOCATOR.unpack(tail, locator_pos)
        )
    if disk_number:
        raise CorruptArchiveError("the archive is split over several files")
    return entry_count, size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflow 32 bits with their 64-bit values from the ZIP64 extra field."""
    overflow_count, pos = values.count(_SEE_ZIP64), 0
    while overflow_count and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD and 8 * overflow_count <= min(
            size, len(extra) - pos - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    if overflow_count:
        raise CorruptArchiveError("a directory entry lacks its ZIP64 field")
    return values
