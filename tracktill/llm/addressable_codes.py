"""Serialize and read token ID files encoded as directly addressable codes (DACs).

Each ID is split into chunks of a few bits, least significant first. Level 0 stores the first chunk
of every ID, level 1 the second chunk of the IDs that need one, and so on. Each level has a bitmap
marking the IDs that continue; an ID's rank (the number of preceding set bits) is its position in
the next level. A rank directory allows random access to any ID in a few small reads, without
decoding adjacent IDs (Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to
variable-length codes", 2013).

All numbers are little-endian, and bits are packed least significant first::

    magic                      8 bytes
    document and level counts  2 x int64
    width, count per level     2 x int64 each
    document IDs               int64 each
    document offsets           int64 each, including the final end offset
    per level: chunks          count x width bits
               bitmap          count bits, padded to 512-bit blocks (omitted in the last level)
               rank directory  uint32 per block: preceding set bits (omitted in the last level)
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracktill.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8
CHUNK_WIDTHS = (1, 2, 4, 8)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    chunks = np.pad(chunks, (0, -len(chunks) % per_byte))
    return sum(chunks[i::per_byte] << i * width for i in range(per_byte))


def _unpack_chunks(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    chunks = [(packed >> shift) & (2**width - 1) for shift in range(0, 8, width)]
    return np.stack(chunks, axis=1).ravel()[:count]


def serialize_code_file(
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    token_ids: np.ndarray,
    widths: Sequence[int],
) -> Iterator[bytes]:
    """Yield the bytes of a DAC file for documents whose ``token_ids`` start at ``offsets``.

    ``widths`` gives the chunk width per level. The last width is reused for any further levels.
    """
    remaining, level_headers, sections = token_ids.astype(np.uint32), [], []
    for width in itertools.chain(widths, itertools.repeat(widths[-1])):
        level_headers += [width, len(remaining)]
        sections.append(
            _pack_chunks(remaining.astype(np.uint8) & (2**width - 1), width)
        )
        remaining >>= width
        has_next = remaining > 0
        if not has_next.any():
            break
        bitmap = np.packbits(
            np.pad(has_next, (0, -len(has_next) % BLOCK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, BLOCK_BYTES)
            .sum(axis=1, dtype=np.int64)
        )
        sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")]
        remaining = remaining.compress(has_next)
    yield MAGIC
    for values in (
        [len(doc_ids), len(level_headers) // 2],
        level_headers,
        doc_ids,
        offsets,
    ):
        yield np.asarray(values, "<i8").tobytes()
    yield from (section.tobytes() for section in sections)


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodeFileReader:
    """Random-access reader for an open DAC file. Initialization reads only the header."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a file of directly addressable codes")
        self._documents, num_levels = self._read("<i8", 8, 2).tolist()
        self._index_at = 24 + 16 * num_levels
        position = self._index_at + 16 * self._documents + 8
        self._levels = []
        for width, count in (
            self._read("<i8", 24, 2 * num_levels).reshape(-1, 2).tolist()
        ):
            num_blocks = -(-count // BLOCK_BITS)
            bitmap_offset = position + -(-count * width // 8)
            directory_offset = bitmap_offset + num_blocks * BLOCK_BYTES
            self._levels.append(
                _Level(width, count, position, bitmap_offset, directory_offset)
            )
            position = directory_offset + 4 * num_blocks
        if file.size() != self._levels[-1].bitmap_at:
            raise ValueError("The file of codes is not as long as its header says")

    def _read(self, dtype: str, position: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, position), dtype
        )

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document IDs and their token offsets."""
        index = self._read("<i8", self._index_at, 2 * self._documents + 1)
        return index[: self._documents], index[self._documents :]

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        """Decode one ID, reading at most one chunk, bitmap block and directory entry per level."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = shift = 0
        for level in self._levels:
            byte_offset, bit_offset = divmod(position * level.width, 8)
            chunk = (
                self._read("u1", level.chunks_at + byte_offset, 1).item() >> bit_offset
            )
            value |= chunk % 2**level.width << shift
            shift += level.width
            position = self._next_position(level, position)
            if position is None:
                break
        return value

    def _next_position(self, level: _Level, position: int) -> int | None:
        if level is self._levels[-1]:
            return None
        block, bit_offset = divmod(position, BLOCK_BITS)
        bitmap = self._file.read_at(BLOCK_BYTES, level.bitmap_at + block * BLOCK_BYTES)
        bits = int.from_bytes(bitmap, "little")
        if not bits >> bit_offset & 1:
            return None
        block_rank = self._read("<u4", level.directory_at + 4 * block, 1).item()
        return block_rank + (bits % 2**bit_offset).bit_count()

    def all_ids(self) -> np.ndarray:
        """Decode all token IDs in order, working from the highest level down."""
        high_bits = None
        for level in reversed(self._levels):
            packed = self._read(
                "u1", level.chunks_at, level.bitmap_at - level.chunks_at
            )
            values = _unpack_chunks(packed, level.width, level.count).astype("<u4")
            if high_bits is not None:
                bitmap = self._read(
                    "u1", level.bitmap_at, level.directory_at - level.bitmap_at
                )
                has_next = np.unpackbits(
                    bitmap, count=level.count, bitorder="little"
                ).view(bool)
                values[np.flatnonzero(has_next)] |= high_bits << level.width
            high_bits = values
        return high_bits
