"""Word-level HMM language model, trained with Baum-Welch on the full corpus.

Each text is encoded as its words followed by one end token. A state emits a *symbol*: the end
token, a frequent word, or a class of rare words with similar spelling. A class then emits one of
its words in proportion to the add-one smoothed count, where unknown words have count zero. Every
corpus word therefore has its own probability, while only the fixed-size matrices need to fit on one
machine. The word counts grow with the corpus, so they stay in a DataFrame and are joined in.
"""

import dataclasses
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from tracktill.llm.arrays import (
    to_binary,
    get_string_buffers,
    from_binary,
    lengths_to_offsets,
    owners,
    index_in,
    mix64,
)
from tracktill.llm.hmm import Hmm, reestimate_hmm, unstack_parameters
from tracktill.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_bytes,
    sum_partition_arrays,
    sanitise_text,
)
from tracktill.llm.words import Words, split_words
from tracktill.scratch import Workspace, materialize, materialize_with_metrics

END = 0
SYMBOL = np.uint16

# Blocks are large because each distinct word is counted and looked up once per block of texts.
BLOCK_BYTES = 1 << 23

# Words below these thresholds are too rare to estimate their own per-state emission probabilities.
MIN_OWN_COUNT = 5
MIN_OWN_SHARE = 1e-6

# Number of texts sampled to initialise the HMM. Baum-Welch then trains on all texts.
STARTING_TEXTS = 128

# A block has one row per rare word, with its code, and one per text. A text's score is
# ``log_counts``, the sum of log10(count + 1) over its tokens, plus ``log_rest``, all other terms.
BLOCK_ROWS = pa.schema(
    {
        "block": pa.int64(),
        "id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "log_rest": pa.float64(),
        "rare_words": pa.binary(),
        "word": pa.string(),
        "code": pa.int32(),
    }
)


@dataclasses.dataclass(frozen=True)
class Alphabet:
    """Symbol vocabulary: the end token (0), the ``frequent`` words, then spelling ``classes``."""

    frequent: pa.Array
    classes: int

    def __len__(self) -> int:
        return 1 + len(self.frequent) + self.classes

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map words to symbols, hashing a rare word's first two and last two bytes into a class."""
        data, offsets = get_string_buffers(words)
        first, last = offsets[:-1], offsets[1:] - 1
        is_multibyte = first < last
        affixes = data[
            np.column_stack([first, first + is_multibyte, last - is_multibyte, last])
        ]
        buckets = mix64(affixes.view("<u4").ravel().astype(np.uint64)) % self.classes
        idx = index_in(words, self.frequent)
        return 1 + np.where(
            idx >= 0, idx, len(self.frequent) + buckets.astype(int)
        ).astype(SYMBOL)


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``word_counts`` covers every training word; ``masses`` sums add-one smoothed counts per symbol.
    """

    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    masses: np.ndarray
    hmm: Hmm


def _encode_with_end_symbols(
    words: Words, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``END``-terminated sequences and their offsets, given each distinct word's symbol."""
    sequences = np.insert(symbols[words.codes], words.offsets[1:], END)
    return sequences, words.offsets + np.arange(len(words.offsets))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_block_words(batches: Batches) -> Batches:
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            words = split_words(block["text"])
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {"word": words.distinct.cast(pa.string()), "count": counts}
            )

    partial_counts = texts.mapInArrow(count_block_words, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _compute_symbol_masses(
    word_counts: DataFrame, alphabet: Alphabet, texts: int
) -> np.ndarray:
    def sum_by_symbol(batches: Batches) -> np.ndarray:
        total = np.zeros(len(alphabet))
        for batch in batches:
            np.add.at(
                total, alphabet.symbols(batch["word"]), batch["count"].to_numpy() + 1.0
            )
        return total

    masses = sum_partition_arrays(word_counts, sum_by_symbol, (len(alphabet),))
    masses[END] = texts + 1
    masses[-alphabet.classes :] += 1
    return masses


def _encode_sequences(texts: DataFrame, alphabet: Alphabet) -> DataFrame:
    def to_symbols(batches: Batches) -> Batches:
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            words = split_words(block["text"])
            sequences = to_binary(
                *_encode_with_end_symbols(words, alphabet.symbols(words.distinct))
            )
            yield pa.record_batch({"symbols": sequences.cast(pa.binary())})

    return texts.mapInArrow(to_symbols, "symbols binary")


def _initialise_hmm(
    sample: list[np.ndarray], n_states: int, prior: np.ndarray, seed: int
) -> Hmm:
    """Initialise each state from the sampled text that best represents those not yet covered.

    The first states have high self-transition probabilities, so they learn languages or topics. The
    last ones transition freely and have noisier emissions, so they learn positions within a phrase.
    """
    rng = np.random.default_rng(seed)
    stickiness = np.geomspace(30, 0.01, n_states)
    counts = np.zeros((1 + n_states + len(prior), n_states))
    _, transitions, emissions = unstack_parameters(counts)
    transitions += n_states * np.diag(stickiness)
    corpus_freqs = prior / prior.sum()
    freqs = np.array(
        [np.bincount(x, minlength=len(prior)) + prior / 10 for x in sample] or [prior]
    )
    freqs /= freqs.sum(axis=1, keepdims=True)
    # Measure similarity on common symbols, where a single text's counts are not dominated by noise.
    features = np.sqrt(freqs[:, np.argsort(-prior)[:200]])
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    similarity = features @ features.T
    coverage = np.zeros(len(freqs))
    for state, gamma_shape in enumerate(0.5 + stickiness):
        exemplar = np.maximum(similarity, coverage).sum(axis=1).argmax()
        coverage = np.maximum(coverage, similarity[exemplar])
        noise = rng.gamma(gamma_shape, 1 / gamma_shape, len(prior))
        emissions[:, state] = (
            10 * prior.sum() * (freqs[exemplar] + corpus_freqs) * noise
        )
    return reestimate_hmm(counts, prior)


def _sample_sequences(sequences: DataFrame, count: int, seed: int) -> list[np.ndarray]:
    row_hash = xxhash64("symbols", lit(seed))
    sample = (
        sequences.where(pmod(row_hash, max(count, 1)) < STARTING_TEXTS)
        .distinct()
        .orderBy(row_hash)
    )
    return [np.frombuffer(row.symbols, SYMBOL) for row in sample.take(STARTING_TEXTS)]


def _run_baum_welch_step(hmm: Hmm, sequences: DataFrame, prior: np.ndarray) -> Hmm:
    shape = hmm.stacked().shape

    def sum_expected_counts(batches: Batches) -> np.ndarray:
        counts = (
            hmm.expected_counts(*from_binary(batch["symbols"], SYMBOL))
            for batch in batches
        )
        return sum(counts, np.zeros(shape))

    return reestimate_hmm(
        sum_partition_arrays(sequences, sum_expected_counts, shape), prior
    )


def train(
    docs: DataFrame,
    text_col: str = "text",
    states: int = 8,
    iterations: int = 5,
    frequent_words: int = 8192,
    spelling_classes: int = 4096,
    prior_tokens: float = 1000.0,
    seed: int = 0,
) -> LanguageModel:
    """Count all words and run ``iterations`` Baum-Welch passes over the full corpus.

    At most ``frequent_words`` words get a dedicated symbol. Each state's emissions are smoothed
    with ``prior_tokens`` pseudo-counts that follow the corpus distribution. A null or empty text is
    a single end token, rows are not deduplicated, and empty input gives an empty vocabulary.
    """
    if (
        1 + frequent_words + spelling_classes > np.iinfo(SYMBOL).max
        or spelling_classes < 1
    ):
        raise ValueError(
            "There must be a spelling class, and fewer than 65,536 symbols"
        )
    texts = docs.select(sanitise_text(text_col).alias("text"))
    word_counts, metrics = materialize_with_metrics(
        _count_words(texts), distinct=F.count("*"), words=zeroifnull(F.sum("count"))
    )
    min_count = max(MIN_OWN_COUNT, math.ceil(metrics["words"] * MIN_OWN_SHARE))
    ranked_words = word_counts.where(col("count") >= min_count).orderBy(
        desc("count"), "word"
    )
    frequent = [row.word for row in ranked_words.take(frequent_words)]
    alphabet = Alphabet(pa.array(frequent, pa.string()), spelling_classes)
    with Workspace(docs.sparkSession) as workspace:
        sequences, n_texts = workspace.keep_and_count(
            _encode_sequences(texts, alphabet)
        )
        masses = _compute_symbol_masses(word_counts, alphabet, n_texts)
        prior = prior_tokens * masses / masses.sum()
        hmm = _initialise_hmm(
            _sample_sequences(sequences, n_texts, seed), states, prior, seed
        )
        for _ in range(iterations):
            hmm = _run_baum_welch_step(hmm, sequences, prior)
    n_tokens = metrics["words"] + n_texts
    n_distinct = metrics["distinct"] + (n_texts > 0)
    return LanguageModel(
        word_counts, n_texts, n_tokens, n_distinct, alphabet, masses, hmm
    )


def _build_block_rows(block: int, **fields) -> pa.RecordBatch:
    n_rows = len(next(iter(fields.values())))
    nulls = {field.name: pa.nulls(n_rows, field.type) for field in BLOCK_ROWS}
    return pa.record_batch(
        nulls | fields | {"block": np.full(n_rows, block)}, schema=BLOCK_ROWS
    )


def _score_blocks(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores that exclude the rare-word counts.

    Each block also emits its distinct rare words, so that their counts can be joined in later.
    """
    alphabet = model.alphabet
    hmm = model.hmm
    log_masses = np.log10(model.masses)
    is_dedicated = np.arange(len(alphabet)) <= len(alphabet.frequent)
    n_unknown_ends = int(not model.texts)

    def score_blocks(batches: Batches) -> Batches:
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for block_id, block in zip(block_ids, rebatch_by_bytes(batches, BLOCK_BYTES)):
            words = split_words(block["text"])
            symbols = alphabet.symbols(words.distinct)
            sequences, offsets = _encode_with_end_symbols(words, symbols)
            is_rare = ~is_dedicated[symbols]
            rare_positions = np.flatnonzero(is_rare[words.codes])
            rare_codes = lengths_to_offsets(is_rare).astype(np.int32)[
                words.codes[rare_positions]
            ]
            rare_offsets = np.searchsorted(rare_positions, words.offsets)
            yield _build_block_rows(
                block_id,
                id=block["id"],
                n_tokens=np.diff(offsets),
                n_known=np.diff(offsets - rare_offsets) - n_unknown_ends,
                log_counts=np.add.reduceat(
                    (log_masses * is_dedicated)[sequences], offsets[:-1]
                ),
                log_rest=hmm.log10_likelihoods(sequences, offsets)
                - np.add.reduceat(log_masses[sequences], offsets[:-1]),
                rare_words=to_binary(rare_codes, rare_offsets).cast(pa.binary()),
            )
            rare = words.distinct.filter(is_rare).cast(pa.string())
            yield _build_block_rows(
                block_id, word=rare, code=np.arange(len(rare), dtype=np.int32)
            )

    return texts.mapInArrow(score_blocks, from_arrow_schema(BLOCK_ROWS))


def _add_rare_words(texts: pa.Table, found: pa.Table) -> pa.Table:
    codes, offsets = from_binary(texts["rare_words"].combine_chunks(), np.int32)
    counts = np.zeros(codes.max(initial=0) + 1, np.int64)
    counts[found["code"].to_numpy()] = found["count"].to_numpy()
    text_idx = owners(offsets)
    n_known = np.bincount(text_idx[counts[codes] > 0], minlength=len(texts))
    log_counts = np.bincount(text_idx, np.log10(counts + 1)[codes], len(texts))
    return pa.table(
        {
            "id": texts["id"],
            "n_tokens": texts["n_tokens"],
            "n_known": texts["n_known"].to_numpy() + n_known,
            "log_counts": texts["log_counts"].to_numpy() + log_counts,
            "log_rest": texts["log_rest"],
        }
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each row.

    ``n_known`` counts tokens seen in training. Both scores are log10 probabilities of the full
    text: ``score`` comes from the HMM's scaled forward algorithm, and ``base_score`` is an add-one
    smoothed unigram baseline. A null or empty text is a single end token. Every row is scored,
    regardless of its id; other columns are ignored.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    blocks = materialize(_score_blocks(texts, model))
    rare_word_counts = blocks.join(model.word_counts, "word").select(
        col("block").alias("asked_by"), "code", "count"
    )
    totals = (
        blocks.where(isnull("word"))
        .drop("word", "code")
        .groupBy("block")
        .cogroup(rare_word_counts.groupBy("asked_by"))
        .applyInArrow(
            _add_rare_words,
            "id long, n_tokens long, n_known long, log_counts double, log_rest double",
        )
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return totals.select(
        col("id").alias(id_col),
        "n_tokens",
        "n_known",
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("log_counts") + col("log_rest")).alias("score"),
    )
