"""Token file format: fixed-size blocks of ids, transposed into separately compressed planes.

    file    = MAGIC chunk* index index_size(u64, little-endian)
    chunk   = one zstandard frame for each plane of a block, least significant first
    index   = one zstandard frame of JSON:
              {"block_ids", "plane_bits", "chunks": [[offset, frame size, ...], ...],
               "doc_ids": [...], "doc_lengths": [...]}

A plane holds the same bit or byte of every id in a block. High-order planes have low entropy and
compress well, and leading all-zero planes are omitted. Every frame includes a checksum.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa
import zstandard

from agendario.llm.batches import lengths_to_offsets
from agendario.llm.token_ids import ID_DTYPE

MAGIC = b"IDPLANE1"
PLANE_BITS = (1, 8)

_INDEX_SIZE_FORMAT = "<Q"


def to_planes(block: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Split a block into bit or byte planes, up to the highest nonzero plane."""
    shifts = range(0, int(block.max(initial=0)).bit_length(), plane_bits)
    planes = [(block >> shift).astype(np.uint8) for shift in shifts]
    return planes if plane_bits == 8 else [np.packbits(plane & 1) for plane in planes]


def from_planes(planes: list[np.ndarray], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct a block from its planes (the inverse of ``to_planes``)."""
    block = np.zeros(n_ids, ID_DTYPE)
    for plane_index, plane in enumerate(planes):
        values = plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)
        block |= values.astype(ID_DTYPE) << plane_index * plane_bits
    return block


class PlaneWriter:
    """Writes documents to one token file, buffering only the token ids of an incomplete block."""

    def __init__(
        self, stream: pa.NativeFile, block_ids: int, plane_bits: int, level: int
    ) -> None:
        self._stream = stream
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, ID_DTYPE)
        self._chunks: list[list[int]] = []
        self._doc_lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        self.n_ids = 0
        stream.write(MAGIC)

    def add(
        self, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray
    ) -> None:
        """Append documents whose token ids are concatenated in ``ids``."""
        self.doc_ids += doc_ids
        self._doc_lengths += lengths
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block and write the index."""
        if len(self._pending):
            self._write_block()
        index = {
            "block_ids": self._block_ids,
            "plane_bits": self._plane_bits,
            "chunks": self._chunks,
            "doc_ids": self.doc_ids,
            "doc_lengths": self._doc_lengths,
        }
        frame = self._compressor.compress(json.dumps(index).encode())
        self._stream.write(frame + struct.pack(_INDEX_SIZE_FORMAT, len(frame)))

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        frames = [
            self._compressor.compress(plane)
            for plane in to_planes(block, self._plane_bits)
        ]
        self._chunks.append([self._stream.tell(), *map(len, frames)])
        self._stream.write(b"".join(frames))


class PlaneReader:
    """Random-access token file reader that loads only the chunks covering the requested range."""

    def __init__(self, file: pa.NativeFile) -> None:
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file.")
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        index_end = file.size() - struct.calcsize(_INDEX_SIZE_FORMAT)
        (index_size,) = struct.unpack(
            _INDEX_SIZE_FORMAT, file.read_at(file.size() - index_end, index_end)
        )
        self._index = json.loads(
            self._decompress(file.read_at(index_size, index_end - index_size))
        )
        self.doc_ids: list[int | None] = self._index["doc_ids"]
        self.doc_bounds = lengths_to_offsets(self._index["doc_lengths"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        block_size = self._index["block_ids"]
        blocks = [
            self._block(i) for i in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, ID_DTYPE), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        offset, *frame_sizes = self._index["chunks"][block_index]
        chunk = self._file.read_at(sum(frame_sizes), offset)
        frame_offsets = lengths_to_offsets(frame_sizes)
        planes = [
            np.frombuffer(self._decompress(chunk[start:stop]), np.uint8)
            for start, stop in zip(frame_offsets, frame_offsets[1:])
        ]
        block_size = self._index["block_ids"]
        n_ids = min(block_size, self.doc_bounds[-1] - block_index * block_size)
        return from_planes(planes, self._index["plane_bits"], n_ids)
