"""Read and write token ids in the Zstandard seekable format, with one independent frame per document.

    frame of document 0 | ... | frame of document n - 1 | directory | seek table

The last two sections are skippable frames, so any Zstandard tool decompresses the file to the concatenated
little-endian token ids. The seek table stores each frame's compressed size, decompressed size and checksum. The
directory stores the token id width and each document's ``doc_id``, and is itself compressed with a checksum.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from skyledger.llm.blocks import lengths_to_offsets

# Struct layouts and magic numbers of the seekable format, plus the skippable frame magic chosen for the directory.
_HEADER, _FOOTER = "<II", "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_ENTRY_DTYPE = np.dtype(
    [("packed_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is malformed or fails an integrity check."""


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class TokenWriter:
    """Writes documents to a stream incrementally, buffering 21 bytes of metadata per document until ``finish``."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self.stream = stream
        self.id_bytes = id_bytes
        self.compressor = zstandard.ZstdCompressor(level)
        self.entries = bytearray()
        self.documents = bytearray()

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Write one frame per document from the concatenated ``token_ids``, split at ``offsets``."""
        data = memoryview(token_ids.astype(f"<u{self.id_bytes}").tobytes())
        payloads = [
            data[start:end]
            for start, end in pairwise((offsets * self.id_bytes).tolist())
        ]
        frames = list(map(self.compressor.compress, payloads))
        self.stream.write(b"".join(frames))
        entries = zip(
            map(len, frames), map(len, payloads), map(_checksum, payloads), strict=True
        )
        self.entries += np.fromiter(entries, _SEEK_ENTRY_DTYPE).tobytes()
        self.documents += np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_null()], _DOCUMENT_DTYPE
        ).tobytes()

    def finish(self) -> None:
        """Write the directory and the seek table, which lists the directory as a frame with decompressed size 0."""
        payload = zstandard.ZstdCompressor(write_checksum=True).compress(
            bytes([self.id_bytes]) + self.documents
        )
        directory = _skippable_frame(_DIRECTORY_MAGIC, payload)
        entries = (
            self.entries
            + np.array((len(directory), 0, _checksum(b"")), _SEEK_ENTRY_DTYPE).tobytes()
        )
        footer = struct.pack(
            _FOOTER,
            len(entries) // _SEEK_ENTRY_DTYPE.itemsize,
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        )
        self.stream.write(
            directory + _skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)
        )


class TokenReader:
    """Loads ``doc_ids`` and ``n_tokens`` from a seekable file's trailing metadata, then reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        file_size = file.seek(0, 2)
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(file_size - _FOOTER_BYTES, file_size)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) or n_frames == 0:
            raise CorruptTokenFileError("The file doesn't end in a seek table.")
        table_start = file_size - _FOOTER_BYTES - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self.entries = np.frombuffer(
            self._read(table_start, file_size - _FOOTER_BYTES), _SEEK_ENTRY_DTYPE
        )
        self.offsets = lengths_to_offsets(self.entries["packed_bytes"])
        if self.offsets[-1] + _HEADER_BYTES != table_start:
            raise CorruptTokenFileError(
                "The seek table doesn't match the size of the file."
            )
        directory = self._unpack(
            self._read(self.offsets[-2] + _HEADER_BYTES, self.offsets[-1])
        )
        documents = np.frombuffer(directory, _DOCUMENT_DTYPE, offset=1)
        self.id_bytes = directory[0]
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.n_tokens = (
            self.entries["plain_bytes"][:-1].astype(np.int64) // self.id_bytes
        )

    def read(self, indices: np.ndarray) -> np.ndarray:
        """Return the verified, concatenated token ids at ascending frame ``indices``, coalescing adjacent reads."""
        runs = (
            np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
            if len(indices)
            else []
        )
        payloads = (
            payload for run in runs for payload in self._read_run(run[0], run[-1] + 1)
        )
        return np.frombuffer(b"".join(payloads), f"<u{self.id_bytes}")

    def _read_run(self, first_frame: int, end_frame: int) -> Iterator[bytes]:
        data = memoryview(
            self._read(self.offsets[first_frame], self.offsets[end_frame])
        )
        offset = 0
        for frame, (frame_size, *expected) in enumerate(
            self.entries[first_frame:end_frame].tolist(), start=first_frame
        ):
            payload = self._unpack(data[offset : (offset := offset + frame_size)])
            if [len(payload), _checksum(payload)] != expected:
                raise CorruptTokenFileError(
                    f"Document {self.doc_ids[frame]} doesn't match its checksum."
                )
            yield payload

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("The file is too short for its seek table.")
        self.file.seek(start)
        return self.file.read(end - start)

    def _unpack(self, frame: bytes) -> bytes:
        try:
            return self.decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"A frame can't be decompressed: {error}"
            ) from error
