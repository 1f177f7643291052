"""Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard decoder can decompress the file.
"""

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from callsift.llm.texts import lengths_to_offsets

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_ENTRY = np.dtype(
    [("stored_size", "<u4"), ("content_size", "<u4"), ("checksum", "<u4")]
)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class FrameWriter:
    """Writes frames to a stream. The file is complete after ``finish``."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[tuple[int, int, int]] = []

    def __len__(self) -> int:
        return len(self._entries)

    def add(self, content: bytes) -> None:
        """Compress the content and append it as a frame."""
        self._put(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Append a metadata frame, which standard decoders skip, followed by the seek table."""
        self._put(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, self._compressor.compress(metadata)
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _ENTRY).tobytes()
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _put(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Provides random access to a file's frames. Reading corrupt data raises ``OSError``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, io.SEEK_END) - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._bytes(footer_start, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise OSError("the file does not end in a seek table with checksums")
        table_size = n_frames * _ENTRY.itemsize
        self._entries = np.frombuffer(
            self._bytes(footer_start - table_size, table_size), _ENTRY
        )
        self._starts = lengths_to_offsets(self._entries["stored_size"])
        if self._starts[-1] + _HEADER_BYTES + table_size != footer_start:
            raise OSError("the seek table does not fit the file")

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content, verified against its seek table checksum."""
        content = self._unpack(index)
        if _checksum(content) != self._entries["checksum"][index]:
            raise OSError(f"frame {index} does not match its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata written by ``FrameWriter.finish``."""
        return self._unpack(len(self._entries) - 1, skip=_HEADER_BYTES)

    def _unpack(self, index: int, skip: int = 0) -> bytes:
        compressed = self._bytes(
            int(self._starts[index]), int(self._entries["stored_size"][index])
        )
        try:
            return self._decompressor.decompress(compressed[skip:])
        except zstandard.ZstdError as error:
            raise OSError(f"frame {index} is damaged") from error

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise OSError("the file is cut off")
        self._stream.seek(offset)
        return self._stream.read(size)
