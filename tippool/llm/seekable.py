"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct
from itertools import accumulate
from os import SEEK_END
from typing import BinaryIO

import zstandard

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")  # skippable magic, payload size in bytes
_ENTRY = struct.Struct("<II")  # compressed frame size, decompressed frame size
_FOOTER = struct.Struct("<IBI")  # number of frames, flags, seekable magic


class SeekableWriter:
    """Appends whole records to a stream, flushing a frame once ``frame_bytes`` are buffered."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
        self._pending = bytearray()


class SeekableReader:
    """Provides random access to individual frames of a file written by ``SeekableWriter``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOTER.size, SEEK_END)
        self.frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a plain seek table.")
        file.seek(-_FOOTER.size - self.frames * _ENTRY.size, SEEK_END)
        entries = _ENTRY.iter_unpack(file.read(self.frames * _ENTRY.size))
        self._starts = [
            *accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        ]

    def read_frame(self, index: int) -> bytes:
        self._file.seek(self._starts[index])
        return zstandard.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
