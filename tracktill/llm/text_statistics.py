"""Language-independent, document-level statistics for separating prose from low-quality text."""

import itertools
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracktill.llm.arrays import (
    classify_bytes,
    get_string_buffers,
    lengths_to_offsets,
    owners,
    run_length_encode,
)
from tracktill.llm.words import (
    Words,
    encode_non_empty_parts,
    shingle_hashes,
    split_words,
)

CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "space",
    "line_break",
    "stop",
    "symbol",
)

# Punctuation that ends a sentence or clause, in Latin and East Asian scripts.
PUNCTUATION = ".,;:?。，、"

STATISTIC_NAMES = (
    "log_bytes",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "byte_entropy",
    "doubled_byte_share",
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "distinct_shingle_share",
    "distinct_line_share",
)


def _classify_character(character: str) -> int:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        class_name = "upper_case" if character.isupper() else "lower_case"
    elif character.isspace():
        class_name = "line_break" if character == "\n" else "space"
    else:
        class_name = (
            "digit"
            if character.isdigit()
            else "stop" if character in PUNCTUATION else "symbol"
        )
    return CHARACTER_CLASSES.index(class_name)


def _relative_frequencies(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the relative frequency of each value from 0 to ``num_bins - 1`` in each sequence."""
    counts = [
        np.bincount(values[start:stop], minlength=num_bins)
        for start, stop in itertools.pairwise(offsets)
    ]
    return np.array(counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = get_string_buffers(texts)
    sizes = np.diff(offsets)
    byte_freqs = _relative_frequencies(data, offsets, 256)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = data[1:] == data[:-1]
    is_repeat[offsets] = False
    return [
        np.log1p(sizes),
        *_relative_frequencies(
            classify_bytes(data, _classify_character), offsets, len(CHARACTER_CLASSES)
        ).T,
        -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(axis=1),
        np.diff(np.searchsorted(np.flatnonzero(is_repeat), offsets))
        / np.maximum(sizes, 1),
    ]


def _diversity_ratios(parts: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of distinct parts and the share of its most frequent part."""
    keys, counts = run_length_encode(np.sort(owners(parts.offsets) << 32 | parts.codes))
    distinct_counts = np.bincount(keys >> 32, minlength=len(parts.offsets) - 1)
    max_counts = np.maximum.reduceat(
        np.append(counts, 0), lengths_to_offsets(distinct_counts)[:-1]
    )
    total_counts = np.maximum(np.diff(parts.offsets), 1)
    return (
        distinct_counts / total_counts,
        max_counts * (distinct_counts > 0) / total_counts,
    )


def _word_statistics(words: Words) -> list[np.ndarray]:
    word_counts = np.diff(words.offsets)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    char_counts = np.diff(lengths_to_offsets(lengths[words.codes])[words.offsets])
    short_share, _, long_share = _relative_frequencies(
        np.digitize(lengths, [4, 16])[words.codes], words.offsets, 3
    ).T
    distinct_shingle_shares = [
        np.array([len(hashes) for hashes in shingle_hashes(words, shingle_size)])
        / np.maximum(word_counts - shingle_size + 1, 1)
        for shingle_size in (2, 5)
    ]
    mean_length = char_counts / np.maximum(word_counts, 1)
    return [
        np.log1p(mean_length),
        short_share,
        long_share,
        *_diversity_ratios(words),
        *distinct_shingle_shares,
    ]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, in :data:`STATISTIC_NAMES` order. An empty text gives all zeros."""
    distinct_line_share, _ = _diversity_ratios(
        encode_non_empty_parts(pc.split_pattern(texts, "\n"))
    )
    columns = [
        *_byte_statistics(texts),
        *_word_statistics(split_words(texts)),
        distinct_line_share,
    ]
    return np.column_stack(columns).astype(np.float32)
