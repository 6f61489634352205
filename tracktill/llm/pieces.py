"""Byte-level pre-tokenization, with a cache to avoid re-encoding repeated pieces (pre-tokens)."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tracktill.llm.arrays import (
    to_binary,
    to_list_array,
    classify_bytes,
    get_string_buffers,
    dictionary_encode,
)

LETTER, NUMBER, OTHER, SPACE = range(4)

# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Larger than other chunk sizes because each chunk requires a pass over all cached pieces.
ENCODING_CHUNK_BYTES = 1 << 21

MAX_CACHED_PIECES = 500_000


def read_tokenizer(path: str | None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")


def byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 is unchanged, the rest start at U+0100."""
    printable = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    non_printable = sorted(set(range(256)) - set(printable.values()))
    return printable | {chr(256 + i): byte for i, byte in enumerate(non_printable)}


def uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether :class:`ByteLevelPreTokenizer` fully reproduces a tokenizer's preprocessing."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len({token["normalized"] for token in added_tokens}) <= 1
    )


class ByteLevelPreTokenizer:
    """Vectorized byte-level pre-tokenizer that finds piece boundaries for a batch of texts.

    A piece is an added token, a contraction, a run of whitespace, or a run of letters, numbers or
    other characters with an optional leading space.
    """

    def __init__(self, tokenizer_json: str):
        added_tokens = [
            token["content"].encode()
            for token in json.loads(tokenizer_json)["added_tokens"]
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile(b"|".join(longest_first)) if added_tokens else None
        self._classes: dict[str, int] = {}

    def _classify(self, character: str) -> int:
        """Classify a character using ``tokenizers``, whose Unicode version may not match Python's."""
        if character not in self._classes:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + character)) == 1
            )
            self._classes[character] = next(matches, SPACE)
        return self._classes[character]

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._added or not self._added.search(data):
            return []
        text_spans = zip(offsets[:-1], offsets[1:])
        return [
            match.span()
            for span in text_spans
            for match in self._added.finditer(data, *span)
        ]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of piece boundaries over all byte offsets, including the end offset."""
        added_spans = self._added_spans(data, offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = True
        hard_boundaries[np.array(added_spans, np.int64).ravel()] = True

        classes = classify_bytes(data, self._classify)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

        # Split off the last character of a whitespace run when more text follows it.
        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~hard_boundaries[1:-1]
        )
        while (is_continuation := (data[last_spaces] & 0xC0) == 0x80).any():
            last_spaces -= is_continuation
        boundaries[last_spaces] = True

        _join_contractions(data, hard_boundaries, boundaries)
        for start, stop in added_spans:
            boundaries[start + 1 : stop] = False
        return boundaries


def _join_contractions(
    data: np.ndarray, hard_boundaries: np.ndarray, boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True


class PieceCache:
    """Per-task cache of token ids by piece, cleared when it exceeds its capacity."""

    def __init__(self, capacity: int = MAX_CACHED_PIECES):
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        boundaries: np.ndarray,
        encode_uncached: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return each text's token ids in order, calling ``encode_uncached`` only on cache misses."""
        if len(self._pieces) > self._capacity:
            self._forget()
        piece_offsets = np.flatnonzero(boundaries)
        num_cached = len(self._pieces)
        codes, self._pieces = dictionary_encode(
            pa.concat_arrays([self._pieces, to_binary(data, piece_offsets)])
        )
        batch_starts = range(num_cached, len(self._pieces), 8192)
        new_ids = [
            encode_uncached(self._pieces[start : start + batch_starts.step])
            for start in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(codes[num_cached:])
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)]
        )


class LibraryEncoder:
    """Encoder backed by the ``tokenizers`` library that caches the model's output for each piece.

    Caching is safe with byte-level pre-tokenization. Other tokenizers encode whole texts instead.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splitter = (
            ByteLevelPreTokenizer(tokenizer_json)
            if uses_byte_level_pretokenizer(config)
            else None
        )
        self._memory = PieceCache()
        self._letters = np.array(
            [ord(x) for x in sorted(alphabet, key=alphabet.get)], "<u2"
        )
        added_tokens = {
            token["content"].encode(): [token["id"]] for token in config["added_tokens"]
        }
        self._added = dict(
            zip(
                self._spelled(pa.array(list(added_tokens), pa.binary())),
                added_tokens.values(),
            )
        )

    def _spelled(self, pieces: pa.Array) -> list[str]:
        """Convert pieces to the byte-level alphabet. It has no space, so space is a safe delimiter."""
        data, offsets = get_string_buffers(pieces)
        code_points = np.insert(self._letters[data], offsets[1:-1], ord(" "))
        return code_points.tobytes().decode("utf-16-le").split(" ")

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for piece in self._spelled(pieces):
            ids += self._added.get(piece) or [token.id for token in tokenize(piece)]
            offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._splitter is None:
            encodings = (
                self._tokenizer.encode(x, add_special_tokens=False)
                for x in texts.to_pylist()
            )
            return pa.array(
                [np.array(x.ids, np.int32) for x in encodings], pa.list_(pa.int32())
            )
        data, offsets = get_string_buffers(texts)
        boundaries = self._splitter.cuts(data, offsets)
        return self._memory.encode(data, offsets, boundaries, self._encode_pieces)
