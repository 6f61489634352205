"""NumPy and Arrow helpers for variable-length sequences stored as a flat array plus offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd 64-bit number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``.

    An item larger than ``limit`` gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = strings.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64, 1, 8 * strings.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(binary: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array. Inverse of :func:`to_binary`."""
    data, offsets = get_string_buffers(binary)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary indices and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    ascii_table = bytes(classify(chr(cp)) for cp in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codepoints = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    indices, distinct = dictionary_encode(pa.array(codepoints))
    lookup = np.array([classify(chr(cp)) for cp in distinct.to_pylist()], np.uint8)
    classes[non_ascii] = np.repeat(
        lookup[indices], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
    )
    return classes


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding past the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)
