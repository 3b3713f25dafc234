"""Locate ZIP members using range reads of the directory records, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa


class BadArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents range reads."""


class RecordLayout(NamedTuple):
    """A ZIP record type's signature and the ``struct`` format of its fixed-size part, skipping unused fields."""

    mark: bytes
    fields: str

    @property
    def size(self) -> int:
        """Length of the fixed-size part in bytes."""
        return struct.calcsize(self.fields)

    def read(self, data: bytes, offset: int = 0) -> tuple:
        """Validate the signature and length of the record at ``offset``, then unpack its fields."""
        if not data.startswith(self.mark, offset) or offset + self.size > len(data):
            raise BadArchiveError(
                f"a record with the signature {self.mark!r} is not where it should be"
            )
        return struct.unpack_from(self.fields, data, offset)


EOCD_RECORD = RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
ZIP64_EOCD_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")
ZIP64_EOCD_RECORD = RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
CENTRAL_DIRECTORY_HEADER = RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_FILE_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")
EXTRA_FIELD = RecordLayout(b"", "<HH")
ZIP64_FIELD = 1
IN_ZIP64_FIELD = 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
STORED, DEFLATED = 0, 8

# zlib ``wbits`` values that select the stream format.
BARE_DEFLATE, GZIP = -15, 31
READ_BYTES = 4 * 2**20
DECOMPRESS_CHUNK_BYTES = 2**14


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    packed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the members of a ZIP or ZIP64 file, reading only its tail and central directory."""
    entry_count, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = CENTRAL_DIRECTORY_HEADER.read(directory, pos)
        name_end = pos + CENTRAL_DIRECTORY_HEADER.size + name_size
        name = directory[pos + CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise BadArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset),
            directory[name_end : name_end + extra_size],
        )
        members.append(ZipMember(name, method, compressed_size, header_offset))
        pos = name_end + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Compute a member's data offset from its local header, whose length may differ from its directory entry's."""
    field_sizes = LOCAL_FILE_HEADER.read(
        read_range(file, member.header_offset, LOCAL_FILE_HEADER.size)
    )
    return member.header_offset + LOCAL_FILE_HEADER.size + sum(field_sizes)


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise BadArchiveError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.packed_size
    chunks = (
        read_range(file, offset, min(READ_BYTES, end - offset))
        for offset in range(start, end, READ_BYTES)
    )
    return (
        chunks if member.method == STORED else decompress_streams(chunks, BARE_DEFLATE)
    )


def decompress_streams(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        for offset in range(0, len(chunk), DECOMPRESS_CHUNK_BYTES):
            pending = chunk[offset : offset + DECOMPRESS_CHUNK_BYTES]
            while pending:
                decompressor = (
                    zlib.decompressobj(wbits) if decompressor.eof else decompressor
                )
                yield decompressor.decompress(pending)
                pending = decompressor.unused_data
    if not decompressor.eof:
        raise BadArchiveError("a compressed stream is cut off")


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at ``offset``, raising ``BadArchiveError`` if the range is out of bounds."""
    if offset < 0 or offset + size > file.size():
        raise BadArchiveError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(), ZIP64_EOCD_LOCATOR.size + EOCD_RECORD.size + LONGEST_COMMENT
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature, so find the record whose comment ends exactly at EOF.
    pos = tail.rfind(
        EOCD_RECORD.mark,
        0,
        max(0, len(tail) - EOCD_RECORD.size + len(EOCD_RECORD.mark)),
    )
    while pos >= 0 and pos + EOCD_RECORD.size + EOCD_RECORD.read(tail, pos)[-1] != len(
        tail
    ):
        pos = tail.rfind(EOCD_RECORD.mark, 0, pos)
    if pos < 0:
        raise BadArchiveError("there is no end of a central directory")
    disk_number, entry_count, size, offset, _ = EOCD_RECORD.read(tail, pos)
    if pos >= ZIP64_EOCD_LOCATOR.size and tail.startswith(
        ZIP64_EOCD_LOCATOR.mark, pos - ZIP64_EOCD_LOCATOR.size
    ):
        (zip64_eocd_offset,) = ZIP64_EOCD_LOCATOR.read(
            tail, pos - ZIP64_EOCD_LOCATOR.size
        )
        disk_number, entry_count, size, offset = ZIP64_EOCD_RECORD.read(
            read_range(file, zip64_eocd_offset, ZIP64_EOCD_RECORD.size)
        )
    if disk_number:
        raise BadArchiveError("the archive spans several files")
    return entry_count, size, offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Resolve sentinels from the ZIP64 extra field, which stores, in order, only the values that overflow 32 bits."""
    pos, zip64_values = 0, []
    while pos + EXTRA_FIELD.size <= len(extra):
        header_id, size = EXTRA_FIELD.read(extra, pos)
        if header_id == ZIP64_FIELD:
            zip64_values = list(
                struct.unpack_from(f"<{size // 8}Q", extra, pos + EXTRA_FIELD.size)
            )
        pos += EXTRA_FIELD.size + size
    if len(zip64_values) < values.count(IN_ZIP64_FIELD):
        raise BadArchiveError("an entry lacks its ZIP64 field")
    return [
        zip64_values.pop(0) if value == IN_ZIP64_FIELD else value for value in values
    ]
