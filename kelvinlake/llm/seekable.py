"""Seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access by frame.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard

from kelvinlake.llm.arrays import lengths_to_offsets

# Magic numbers defined by the format for the seek table frame and its footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Writes records in frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._file.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Reads frames by index. Raises ``ValueError`` if the seek table is missing or invalid."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, os.SEEK_END) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        entries = self._read(
            footer_offset - 4 * n_fields * n_frames, 4 * n_fields * n_frames
        )
        sizes = np.frombuffer(entries, "<u4").reshape(n_frames, n_fields)
        self._offsets = lengths_to_offsets(sizes[:, 0]).tolist()
        self._sizes = sizes[:, 1].tolist()
        if self._offsets[-1] + _HEADER.size + len(entries) != footer_offset:
            raise ValueError("the seek table does not fit the file")

    def __len__(self) -> int:
        return len(self._sizes)

    def frame(self, index: int) -> bytes:
        """Read and decompress only the frame at ``index``."""
        start, end = self._offsets[index : index + 2]
        return zstandard.decompress(self._read(start, end - start), self._sizes[index])

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(size)
