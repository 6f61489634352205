"""Word tokenisation and shingling. Texts are split on ASCII whitespace, and A-Z is lowercased."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracktill.llm.arrays import (
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
    hash_strings,
    hash_windows,
)


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``; ``offsets`` delimit texts."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray


def encode_non_empty_parts(parts: pa.ListArray) -> Words:
    """Dictionary-encode the parts of split texts, dropping empty strings."""
    flat_parts = parts.flatten()
    is_non_empty = pc.binary_length(flat_parts).to_numpy() > 0
    original_offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    offsets = original_offsets - np.searchsorted(
        np.flatnonzero(~is_non_empty), original_offsets
    )
    return Words(*dictionary_encode(flat_parts.filter(is_non_empty)), offsets)


def split_words(texts: pa.Array) -> Words:
    return encode_non_empty_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def shingle_hashes(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of the shingles in each text's :func:`shingle_set`."""
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = hash_strings(
        words.distinct
    )[words.codes]
    hashes = hash_windows(padded_hashes, shingle_size)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        run_length_encode(np.sort(hashes[start : start + n]))[0]
        for start, n in zip(starts, shingle_counts)
    ]


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``shingle_size`` consecutive words.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )
