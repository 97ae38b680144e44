"""The Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard decoder can read the file sequentially. Decoders that support the seek table can jump to any frame.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from stallbook.llm.batches import lengths_to_offsets

# Magic numbers, checksum flag and seek table layout defined by the format.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int):
        self.stored_bytes = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._open = bytearray()
        self._frames: list[bytes] = []
        self._entries: list[tuple[int, int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._open) + len(record) > self._frame_bytes:
            self._close_frame()
        position = len(self._frames), len(self._open)
        self._open += record
        return position

    def finish(self) -> bytes:
        """Flush the last frame and return the complete file contents, including the seek table."""
        self._close_frame()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = np.array(self._entries, _ENTRY_DTYPE).tobytes() + footer
        return b"".join(
            [
                *self._frames,
                struct.pack(
                    _TABLE_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGIC, len(seek_table)
                ),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        if self._open:
            frame = self._compressor.compress(self._open)
            self._frames.append(frame)
            self._entries.append((len(frame), len(self._open), _checksum(self._open)))
            self.stored_bytes += len(frame)
            self._open = bytearray()


class SeekableReader:
    """Loads the seek table from the end of a file, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the file doesn't end in a seek table with checksums")
        table_bytes = num_frames * _ENTRY_DTYPE.itemsize
        self._file = file
        self._entries = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), _ENTRY_DTYPE
        )
        self._starts = lengths_to_offsets(self._entries["stored"])

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Read and decompress a frame, verifying its checksum."""
        compressed_size, _, checksum = self._entries[index].tolist()
        decompressed = zstandard.decompress(
            self._file.read_at(compressed_size, int(self._starts[index]))
        )
        if _checksum(decompressed) != checksum:
            raise ValueError(f"frame {index} is corrupt")
        return decompressed


def _checksum(data: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
