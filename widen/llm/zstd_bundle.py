"""Zstandard files of independent frames with a seek table at the end.

The seek table is a skippable frame, so ordinary decompressors read the file as one stream, and
this module reads any frame on its own. It follows the public seekable format: per frame the
compressed and decompressed sizes, then a footer with the number of frames and a magic number.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import zstandard

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")


class BundleWriter:
    """Groups records into frames of about ``frame_bytes`` and ends the file with a seek table."""

    def __init__(self, out: BinaryIO, frame_bytes: int = 1 << 20, level: int = 3):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.pending, self.size = [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in the decompressed frame."""
        if self.pending and self.size + len(record) > self.frame_bytes:
            self._flush()
        place = (len(self.frames), self.size)
        self.pending.append(record)
        self.size += len(record)
        return place

    def _flush(self) -> None:
        packed = self.compressor.compress(b"".join(self.pending))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.pending, self.size = [], 0

    def finish(self) -> None:
        if self.pending:
            self._flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += _FOOTER.pack(len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class BundleReader:
    """Reads single frames of a seekable file."""

    def __init__(self, file: BinaryIO, size: int):
        self.file = file
        file.seek(size - _FOOTER.size)
        count, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        entry = 12 if flags & 128 else 8
        file.seek(size - _FOOTER.size - count * entry)
        table = file.read(count * entry)
        self.frames, at = [], 0
        for number in range(count):
            packed, whole = struct.unpack_from("<II", table, number * entry)
            self.frames.append((at, packed, whole))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, whole = self.frames[number]
        self.file.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=max(whole, 1))
