"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file sequentially. The table
adds random access to individual frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from rowtrail.llm.arrays import lengths_to_offsets

_SKIPPABLE_HEADER = struct.Struct("<II")
_SKIPPABLE_MAGIC = 0x184D2A5E
# Frame count, descriptor byte and magic number.
_FOOTER = struct.Struct("<IBI")
_SEEKABLE_MAGIC = 0x8F92EAB1
_ENTRIES_HAVE_CHECKSUMS = 0x80


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        self._pending += record
        return len(self._sizes), len(self._pending) - len(record)

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes() + _FOOTER.pack(
            len(self._sizes), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            self._sizes.append(
                (
                    self._file.write(self._compressor.compress(self._pending)),
                    len(self._pending),
                )
            )
            self._pending.clear()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - _FOOTER.size
        self.frames, descriptor, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_start)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        fields_per_entry = 3 if descriptor & _ENTRIES_HAVE_CHECKSUMS else 2
        table_bytes = 4 * fields_per_entry * self.frames
        seek_table = np.frombuffer(
            file.read_at(table_bytes, footer_start - table_bytes), "<u4"
        )
        self._file = file
        self._offsets = lengths_to_offsets(seek_table[::fields_per_entry]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompressobj().decompress(
            self._file.read_at(end - start, start)
        )
