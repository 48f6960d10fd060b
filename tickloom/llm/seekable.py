"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to
individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The format's magic numbers, and the descriptor flag indicating that entries include checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_TABLE_HEADER = "<II"  # magic, payload size
_ENTRY = "<III"  # compressed size, decompressed size, checksum
_FOOTER = "<IBI"  # frame count, descriptor, magic


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return position

    def finish(self) -> None:
        self._end_frame()
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._file.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if data := self._open_frame:
            frame = self._compressor.compress(data)
            self._file.write(frame)
            self._entries.append(
                struct.pack(_ENTRY, len(frame), len(data), _checksum(data))
            )
            self._open_frame = bytearray()


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        footer_offset = max(file.seek(0, 2) - footer_size, 0)
        footer = self._read(footer_offset, footer_size).ljust(footer_size)
        num_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or descriptor != _HAS_CHECKSUMS:
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = self._read(
            footer_offset - num_frames * entry_size, num_frames * entry_size
        )
        self._entries = list(struct.iter_unpack(_ENTRY, seek_table))
        self._starts = [0, *accumulate(size for size, _, _ in self._entries)]

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        frame = self._read(self._starts[index], compressed_size)
        try:
            data = self._decompressor.decompress(
                frame, max_output_size=decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(data) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return data

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
