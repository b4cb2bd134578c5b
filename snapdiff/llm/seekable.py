"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

from __future__ import annotations

import struct
from io import SEEK_END
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable frame containing the seek table and for the seek table footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

# Struct formats: header (magic, size), entry (compressed size, decompressed size), footer (frame count, flags, magic).
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Writes records in frames of about ``frame_bytes`` uncompressed bytes. A record never spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.pending, self.entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self.entries), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            _FOOTER, len(self.entries), 0, SEEKABLE_MAGIC
        )
        self.sink.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self.pending:
            frame = self.compressor.compress(self.pending)
            self.sink.write(frame)
            self.entries.append(struct.pack(_ENTRY, len(frame), len(self.pending)))
            self.pending.clear()


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, source: BinaryIO):
        self.source = source
        footer_bytes = struct.calcsize(_FOOTER)
        source.seek(-footer_bytes, SEEK_END)
        num_frames, flags, magic = struct.unpack(_FOOTER, source.read(footer_bytes))
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        table_bytes = num_frames * struct.calcsize(_ENTRY)
        source.seek(-footer_bytes - table_bytes, SEEK_END)
        entries = struct.iter_unpack(_ENTRY, source.read(table_bytes))
        self.starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame, verifying its checksum."""
        self.source.seek(self.starts[index])
        return zstandard.decompress(
            self.source.read(self.starts[index + 1] - self.starts[index])
        )
