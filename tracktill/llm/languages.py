"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are the TF-IDF weights of a text's hashed 1- to 3-grams. The model is trained using
FTRL-Proximal with an elastic-net penalty, which leaves the weights of uninformative n-grams at
exactly zero (McMahan et al., "Ad click prediction: a view from the trenches", 2013). In each epoch,
every partition trains from the shared optimiser state and the updates are averaged. Probabilities
are calibrated by temperature scaling on a holdout set.
"""

import dataclasses
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, pmod, xxhash64

from tracktill.llm.arrays import (
    to_struct_array,
    get_string_buffers,
    dictionary_encode,
    to_numpy_mask,
    index_in,
    run_length_encode,
)
from tracktill.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    sum_partition_arrays,
    make_text_udf,
    sanitise_text,
)
from tracktill.scratch import Workspace

UNDETERMINED = "und"
LETTER = r"\p{L}"

LONGEST_GRAM = 3
MAX_LANGUAGES = 256

# A text's index within its batch and an n-gram hash are packed into one 32-bit key.
MAX_HASH_BITS = 20

# The odd 32-bit number nearest to 2**32 divided by the golden ratio.
MULTIPLIER = np.uint32(0x9E3779B9)

TEXTS_PER_STEP = 16
TEXTS_PER_LEARNER = 4000
CALIBRATION_FOLDS = 8
TEMPERATURES = np.geomspace(1e-3, 10, 241)


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format. Rows must be non-empty."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, self.offsets[:-1])

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.row_sums(row[self.columns] * self.values) for row in weights]
        )


def count_ngrams(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Count the hashed n-grams in each text, lower-cased and padded with a space on both sides."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    chars = np.frombuffer(
        get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << hash_bits
    prefix = np.repeat(row_prefixes, pc.utf8_length(padded).to_numpy())
    hashes = np.zeros(len(chars) + 1, np.uint32)
    keys = []
    for i in range(LONGEST_GRAM):
        hashes = (hashes[:-1] ^ chars[i:]) * MULTIPLIER
        hashes = (hashes ^ (hashes >> 15)) * MULTIPLIER
        keys.append(
            (prefix[i:] | hashes >> (32 - hash_bits))[
                prefix[i:] == prefix[: len(hashes)]
            ]
        )
    keys, counts = run_length_encode(np.sort(np.concatenate(keys)))
    offsets = np.append(np.searchsorted(keys, row_prefixes), len(keys))
    return SparseRows((keys & (2**hash_bits - 1)).astype(np.int64), counts, offsets)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with logarithmic term frequencies."""
    ngrams = count_ngrams(texts, len(idf).bit_length() - 1)
    values = (1 + np.log(ngrams.values, dtype=np.float32)) * idf[ngrams.columns]
    return ngrams._replace(
        values=values / ngrams.spread(np.sqrt(ngrams.row_sums(values**2)))
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclasses.dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    Its state holds an adjusted gradient sum and a sum of squared gradients for each weight.
    """

    learning_rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.1
    l2: float = 1.0

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(sq_sums)) / self.learning_rate + self.l2
        )

    def step(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place from a mini-batch, for its active features only."""
        local_cols, active_features = dictionary_encode(pa.array(rows.columns))
        grad_sums, sq_sums = active_state = state[:, :, active_features.to_numpy()]
        weights = self.weights(active_state)
        errors = np.exp(_log_softmax(rows._replace(columns=local_cols).logits(weights)))
        errors[np.arange(len(labels)), labels] -= 1
        grad = np.array(
            [np.bincount(local_cols, rows.values * rows.spread(x)) for x in errors.T]
        )
        sigma = (np.sqrt(sq_sums + grad**2) - np.sqrt(sq_sums)) / self.learning_rate
        grad_sums += grad - sigma * weights
        sq_sums += grad**2
        state[:, :, active_features.to_numpy()] = active_state


@dataclasses.dataclass(frozen=True)
class LanguageClassifier:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, texts: pa.Array) -> pa.Array:
        logits = tf_idf(texts, self.idf).logits(self.weights)
        probs = np.exp(_log_softmax(logits / self.temperature))
        predicted = pa.array(self.languages).take(probs.argmax(axis=1))
        language = pc.if_else(
            pc.match_substring_regex(texts, LETTER), predicted, UNDETERMINED
        )
        score = probs.max(axis=1) * to_numpy_mask(pc.not_equal(language, UNDETERMINED))
        return to_struct_array(language=language, score=score)

    def examples(
        self, batches: Batches, batch_size: int
    ) -> Iterator[tuple[SparseRows, np.ndarray]]:
        for batch in rebatch_by_bytes(batches):
            labels = index_in(batch["language"], pa.array(self.languages))
            for start in range(0, len(batch), batch_size):
                rows = slice(start, start + batch_size)
                yield tf_idf(batch["text"][rows], self.idf), labels[rows]


def _compute_idf(examples: DataFrame, count: int, hash_bits: int) -> np.ndarray:
    def compute_doc_freqs(batches: Batches) -> np.ndarray:
        hashes = (
            count_ngrams(b["text"], hash_bits).columns
            for b in rebatch_by_bytes(batches)
        )
        return sum(
            (np.bincount(x, minlength=2**hash_bits) for x in hashes),
            np.zeros(2**hash_bits),
        )

    doc_freqs = sum_partition_arrays(
        examples.select("text"), compute_doc_freqs, (2**hash_bits,)
    )
    return (1 + np.log((1 + count) / (1 + doc_freqs))).astype(np.float32)


def _train_epoch(
    state: np.ndarray,
    model: LanguageClassifier,
    train_df: DataFrame,
    count: int,
    learner: Ftrl,
) -> np.ndarray:
    def compute_update(batches: Batches) -> np.ndarray:
        local_state, n_examples = state.copy(), 0
        for rows, labels in model.examples(batches, TEXTS_PER_STEP):
            learner.step(local_state, rows, labels)
            n_examples += len(labels)
        return (local_state - state) * (n_examples / max(count, 1))

    return state + sum_partition_arrays(train_df, compute_update, state.shape).astype(
        state.dtype
    )


def _fit_temperature(model: LanguageClassifier, holdout_df: DataFrame) -> float:
    """Return the temperature that minimises cross-entropy on the holdout set.

    Label smoothing keeps the temperature from going to zero when every prediction is correct.
    """
    count = holdout_df.count()
    epsilon = 1 / (count + 2)

    def sum_losses(batches: Batches) -> np.ndarray:
        total = np.zeros(len(TEMPERATURES))
        for rows, labels in model.examples(batches, 1024):
            logits = rows.logits(model.weights)
            targets = (1 - epsilon) * np.eye(logits.shape[1])[
                labels
            ] + epsilon / logits.shape[1]
            total -= [(targets * _log_softmax(logits / t)).sum() for t in TEMPERATURES]
        return total

    return (
        TEMPERATURES[
            sum_partition_arrays(holdout_df, sum_losses, TEMPERATURES.shape).argmin()
        ]
        if count
        else 1.0
    )


def fit(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 10_000,
    epochs: int = 3,
    hash_bits: int = 17,
    learner: Ftrl = Ftrl(),
) -> LanguageClassifier:
    """Train a classifier for the languages in ``label_col``.

    Document frequencies cover every labelled text. The weights are fitted on a hash-based sample of
    up to roughly ``texts_per_language`` distinct, untruncated texts per language. For languages
    with enough texts, an eighth of the sample is held out for calibration. Rows with a null label,
    or a text that is null or has no letters, are ignored. With no training examples, the model
    always predicts ``und``.
    """
    if not 1 <= hash_bits <= MAX_HASH_BITS:
        raise ValueError(f"hash_bits must be from 1 to {MAX_HASH_BITS}")
    examples = docs.select(
        sanitise_text(text_col).alias("text"),
        col(label_col).cast("string").alias("language"),
    ).filter(isnotnull("language") & col("text").rlike(LETTER))
    counts = dict(examples.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(examples, sum(counts.values()), hash_bits)
    state = np.zeros((2, max(len(counts), 1), len(idf)), np.float32)
    model = LanguageClassifier(
        sorted(counts) or [UNDETERMINED], idf, learner.weights(state)
    )
    if not counts:
        return model

    count_by_language = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    n_texts = count_by_language[col("language")]
    is_sampled = pmod(xxhash64("text"), n_texts) < texts_per_language
    is_holdout = (pmod(F.hash("text"), CALIBRATION_FOLDS) == 0) & (
        n_texts > CALIBRATION_FOLDS
    )
    shuffle_order = xxhash64("language", "text")
    with Workspace(docs.sparkSession) as workspace:
        sample_df, sample_size = workspace.keep_and_count(
            examples.filter(is_sampled).distinct()
        )
        train_df, train_size = workspace.keep_and_count(
            sample_df.filter(~is_holdout)
            .repartition(max(1, math.ceil(sample_size / TEXTS_PER_LEARNER)))
            .sortWithinPartitions(shuffle_order)
        )
        for _ in range(epochs):
            state = _train_epoch(state, model, train_df, train_size, learner)
        model = dataclasses.replace(model, weights=learner.weights(state))
        temperature = _fit_temperature(model, sample_df.filter(is_holdout))
    return dataclasses.replace(model, temperature=float(temperature))


def _predict_language(model: LanguageClassifier, text_col: str) -> Column:
    return make_text_udf(model.identify, "language string, score double")(text_col)


def with_language(
    docs: DataFrame, model: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, the predicted language of each full text, and its ``score``.

    Every row is kept. A text that is null or has no letters gets ``und`` with score 0. Ties between
    languages are broken alphabetically.
    """
    prediction = _predict_language(model, text_col)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageClassifier,
    wanted: list[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all languages the model was trained on. Rows are returned unchanged.
    """
    prediction = _predict_language(model, text_col)
    allowed = [lang for lang in wanted or model.languages if lang != UNDETERMINED]
    return docs.filter(
        prediction["language"].isin(allowed) & (prediction["score"] >= min_score)
    )
