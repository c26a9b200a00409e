"""Locate ZIP members through the central directory, without scanning the whole file."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8

# Signatures and struct layouts of ZIP records. Unused fields are skipped.
_END_OF_DIRECTORY = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_END_OF_DIRECTORY = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4s6xH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_ZIP64_FIELD = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 18


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its layout does not support range reads."""


class Member(NamedTuple):
    """A ZIP member's name, compression method and byte range."""

    name: str
    method: int
    offset: int
    size: int


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def read_members(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in a ZIP or ZIP64 central directory."""
    size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    while pos < size:
        method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack_record(_DIRECTORY_ENTRY, directory, pos)
        )
        name_offset = pos + _DIRECTORY_ENTRY[1].size
        extra_offset = name_offset + lengths[0]
        pos = name_offset + sum(lengths)
        zip64_values = iter(
            _parse_zip64_extra(directory[extra_offset : extra_offset + lengths[1]])
        )
        _, compressed_size, header_offset = (
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (uncompressed_size, compressed_size, header_offset)
        )
        header_size = _LOCAL_HEADER[1].size
        data_offset = (
            header_offset
            + header_size
            + sum(
                _unpack_record(_LOCAL_HEADER, file.read_at(header_size, header_offset))
            )
        )
        name = directory[name_offset:extra_offset].decode(errors="replace")
        members.append(Member(name, method, data_offset, compressed_size))
    return members


def stream(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's uncompressed contents in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    end = member.offset + member.size
    for offset in range(member.offset, end, _READ_BYTES):
        chunk = file.read_at(min(_READ_BYTES, end - offset), offset)
        yield decompressor.decompress(chunk) if member.method == DEFLATED else chunk


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    (signature, eocd), (locator_signature, locator) = _END_OF_DIRECTORY, _ZIP64_LOCATOR
    tail_size = min(file.size(), locator.size + eocd.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail) - eocd.size + 1
    # The signature can also occur in the ZIP comment. The real record's comment ends at EOF.
    while pos > 0 and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        size, offset, comment_size = _unpack_record(_END_OF_DIRECTORY, tail, pos)
        if pos + eocd.size + comment_size != len(tail):
            continue
        if pos >= locator.size and tail.startswith(
            locator_signature, pos - locator.size
        ):
            (zip64_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, pos - locator.size)
            return _unpack_record(
                _ZIP64_END_OF_DIRECTORY,
                file.read_at(_ZIP64_END_OF_DIRECTORY[1].size, zip64_offset),
            )
        return size, offset
    raise ArchiveError("there is no ZIP directory")


def _parse_zip64_extra(extra: bytes) -> tuple[int, ...]:
    offset = 0
    while offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_FIELD:
            return struct.unpack_from(f"<{size // 8}Q", extra, offset + 4)
        offset += 4 + size
    return ()


def _unpack_record(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ArchiveError("the ZIP directory is damaged")
    return layout.unpack_from(data, offset)[1:]
