"""Circulant MinHash signatures, and parity sketches that lower-bound symmetric difference size."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from tracktill.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    chunk_slices,
    mix64,
)

# The multipliers are odd so that each step of the second permutation is a bijection.
FIRST_FACTOR = 0x7FEB352D
SECOND_FACTOR = 0x846CA68B

# Sized so that three arrays of 32-bit values stay in the CPU cache across all shifts.
VALUES_PER_BATCH = 1 << 16

SKETCH_BITS_PER_MEMBER = 8


def _shifted_minima(
    positions: np.ndarray, starts: np.ndarray, n_shifts: int
) -> np.ndarray:
    """Return the minimum of the second permutation at ``positions - shift``, per shift and set."""
    minima = np.empty((n_shifts, len(starts)), np.uint32)
    scaled = positions * np.uint32(FIRST_FACTOR)
    permuted = np.empty_like(positions)
    for row in minima:
        # The permutation starts with a multiplication, so each extra shift is one subtraction.
        scaled -= np.uint32(FIRST_FACTOR)
        np.right_shift(scaled, 15, out=permuted)
        permuted ^= scaled
        permuted *= np.uint32(SECOND_FACTOR)
        np.minimum.reduceat(permuted, starts, out=row)
    return minima


def compute_signatures(
    sets: Sequence[np.ndarray], n_hashes: int, seed: int = 0
) -> np.ndarray:
    """Compute a MinHash signature of length ``n_hashes`` for each non-empty set of 64-bit hashes.

    The first permutation maps the members onto a ring of 2**32 positions. Signature value k is the
    minimum over those positions of a second permutation, circularly shifted by k. Two sets agree on
    a signature value with probability equal to their Jaccard similarity (Li and Li, "C-MinHash:
    improving minwise hashing with circulant permutation", 2022).
    """
    lengths = np.array([len(members) for members in sets], np.int64)
    signatures = np.empty((len(sets), n_hashes), np.uint32)
    for chunk in chunk_slices(lengths, VALUES_PER_BATCH):
        positions = mix64(np.concatenate(sets[chunk]) ^ np.uint64(seed)).astype(
            np.uint32
        )
        signatures[chunk] = _shifted_minima(
            positions, lengths_to_offsets(lengths[chunk])[:-1], n_hashes
        ).T
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per signature and band by hashing the band's index and values."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = mix64(keys * GOLDEN_RATIO_64 + values)
    return keys.view(np.int64)


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """Build a bitmap with a power-of-two number of 64-bit words, flipping one bit per member.

    Shared members cancel out, so the Hamming distance between two sketches is at most the size of
    their sets' symmetric difference.
    """
    n_bits = max(64, 1 << (SKETCH_BITS_PER_MEMBER * len(members) - 1).bit_length())
    flip_counts = np.bincount((members % n_bits).astype(np.int64), minlength=n_bits)
    return np.packbits(flip_counts % 2 == 1).view(np.uint64)


def _xor_fold(sketch: np.ndarray, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(sketch.reshape(-1, n_words))


def find_candidate_pairs(
    sketches: Sequence[np.ndarray], sizes: np.ndarray, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index and the indices of later sets that may meet the similarity threshold.

    Sets must be sorted by ascending size. There are no false negatives: every pair with a Jaccard
    similarity of at least ``min_percent`` is included.
    """
    stops = np.searchsorted(sizes * min_percent, sizes * 100, "right")
    for n_words, group in itertools.groupby(
        range(len(sizes)), lambda row: len(sketches[row])
    ):
        rows = list(group)
        first = rows[0]
        folded = np.array(
            [_xor_fold(s, n_words) for s in sketches[first : stops[rows[-1]]]]
        )
        for row in rows:
            candidates = np.arange(row + 1, stops[row])
            diff_bits = (
                folded[row + 1 - first : stops[row] - first] ^ folded[row - first]
            )
            hamming_dist = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            max_dist = (
                (sizes[row] + sizes[candidates])
                * (100 - min_percent)
                // (100 + min_percent)
            )
            yield row, candidates[hamming_dist <= max_dist]
