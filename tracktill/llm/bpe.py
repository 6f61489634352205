"""Byte-level BPE encoding and decoding using forced-boundary splitting.

Every merge produces a vocabulary token. If a pair of adjacent bytes appears in no token, no merge
can join them, so the text can be split there without changing its token IDs. Splitting at these
boundaries and the pre-tokenizer's yields short, highly repetitive fragments. Each task encodes a
distinct fragment once and concatenates the results. No shuffle is required.
"""

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tracktill.llm.arrays import (
    to_list_array,
    to_struct_array,
    get_string_buffers,
    lengths_to_offsets,
    owners,
    index_in,
    chunk_slices,
    run_length_encode,
)
from tracktill.llm.pieces import (
    ENCODING_CHUNK_BYTES,
    PieceCache,
    ByteLevelPreTokenizer,
    byte_alphabet,
    read_tokenizer,
    uses_byte_level_pretokenizer,
)
from tracktill.llm.tasks import PORTION_BYTES, make_text_udf

NO_MERGE = np.iinfo(np.int32).max

UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. ``aaaa``), starting with the first."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]


class BpeCodec:
    """BPE encoder and decoder whose lookup tables (a few megabytes) are serialized to each task."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model, alphabet = config["model"], byte_alphabet()
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, UNSUPPORTED_OPTIONS)
        )
        if not (
            is_plain_bpe
            and uses_byte_level_pretokenizer(config)
            and {*alphabet} <= {*model["vocab"]}
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        vocab = model["vocab"]
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = added_tokens | {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
            if token_id not in added_tokens
        }
        # The trailing empty token is a placeholder for out-of-vocabulary IDs.
        self._tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._added_ids = np.array(list(added_tokens), np.int32)
        self._byte_ids = np.array(
            [vocab[x] for x in sorted(alphabet, key=alphabet.get)], np.int32
        )

        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        self._ranked_pairs = pd.Index(_pair_keys(merges[:, 0], merges[:, 1]))
        self._merged = merges[:, 2].copy()

        data, offsets = get_string_buffers(self._tokens)
        self._forced = np.ones(1 << 16, bool)
        self._forced[_byte_pairs(data)[np.diff(owners(offsets)) == 0]] = False
        self._splitter = ByteLevelPreTokenizer(tokenizer_json)
        self._memory = PieceCache()

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that appear in no token."""
        return self._forced[_byte_pairs(data)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(texts)
        boundaries = self._splitter.cuts(data, offsets)
        boundaries[1:-1] |= self.forced_cuts(data)
        return self._memory.encode(data, offsets, boundaries, self._merge_fragments)

    def _first_symbols(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte or added token) and their fragment IDs."""
        data, offsets = get_string_buffers(fragments)
        symbols = self._byte_ids[data]
        fragment_ids = owners(offsets)
        added_idx = index_in(fragments, self._tokens.take(self._added_ids))
        keep_mask = added_idx[fragment_ids] < 0
        starts = offsets[:-1][added_idx >= 0]
        symbols[starts], keep_mask[starts] = (
            self._added_ids[added_idx[added_idx >= 0]],
            True,
        )
        return symbols[keep_mask], fragment_ids[keep_mask]

    def _ranks(
        self, symbols: np.ndarray, fragment_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging each symbol at ``left`` with the next one in its fragment."""
        right = np.minimum(left + 1, len(symbols) - 1)
        ranks = self._ranked_pairs.get_indexer(
            _pair_keys(symbols[left], symbols[right])
        )
        can_merge = (
            (ranks >= 0) & (left < right) & (fragment_ids[left] == fragment_ids[right])
        )
        return np.where(can_merge, ranks, NO_MERGE)

    def _merge_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Repeatedly apply each fragment's lowest-rank merge until no merges remain."""
        symbols, fragment_ids = self._first_symbols(fragments)
        ranks = self._ranks(symbols, fragment_ids, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            _, lengths = run_length_encode(fragment_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
            )
            active = min_ranks != NO_MERGE
            finished.append((symbols[~active], fragment_ids[~active]))
            left = _select_non_overlapping(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[left], active[left + 1] = self._merged[ranks[left]], False
            changed = np.zeros(len(symbols), bool)
            changed[left] = changed[left - 1] = True
            symbols = symbols[active]
            fragment_ids = fragment_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(changed[active])
            ranks[stale] = self._ranks(symbols, fragment_ids, stale)
        symbols, fragment_ids = map(np.concatenate, zip(*finished))
        sorted_symbols = symbols[np.argsort(fragment_ids, kind="stable")]
        return to_list_array(
            sorted_symbols, lengths_to_offsets(np.bincount(fragment_ids))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unk_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.int64)
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return to_struct_array(
            ids=ids, decoded=pa.concat_arrays(list(self.decode_in_portions(ids)))
        )

    def decode_in_portions(self, ids: pa.ListArray) -> Iterator[pa.Array]:
        for chunk in chunk_slices(
            ids.value_lengths().fill_null(0).to_numpy(), PORTION_BYTES // 4
        ):
            yield self.decode(ids[chunk])


def encode(
    docs: DataFrame, tokenizer: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column matching the tokenizers library's output, without adding BOS/EOS.

    ``tokenizer`` is the path to a tokenizer JSON file; its truncation and padding settings are
    ignored. Special token strings in the text are encoded as those tokens. Null or empty text
    produces no IDs. All rows are preserved, including duplicates, and an existing ``ids`` column
    is replaced.
    """
    codec = BpeCodec(read_tokenizer(tokenizer))
    encode_udf = make_text_udf(codec.encode, "array<int>", ENCODING_CHUNK_BYTES)
    return docs.withColumn("ids", encode_udf(text_col))


def decode(
    df: DataFrame, tokenizer: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode token IDs, including special tokens, and add or replace the ``decoded`` column.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = BpeCodec(read_tokenizer(tokenizer))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from codec.decode_in_portions(ids)

    return df.withColumn("decoded", decode_udf(ids_col))


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode` in a single Python UDF."""
    codec = BpeCodec(read_tokenizer(tokenizer))
    result_type = "ids array<int>, decoded string"
    result = make_text_udf(codec.round_trip, result_type, ENCODING_CHUNK_BYTES)(
        text_col
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
