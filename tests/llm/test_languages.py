"""Test language identification on held-out texts, and FTRL against the published update rule."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    generate_long_text,
    with_conflicting_columns,
)
from tracktill.llm import languages, queries
from tracktill.scratch import create_local_dataframe


def make_labelled_texts(seed: int, num_texts: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (generate_text(rng, rng.randint(8, 60), language), language)
        for language in rng.choices(list(SYLLABLES), k=num_texts)
    ]


def fit_classifier(spark, rows, **options):
    docs = create_local_dataframe(spark, rows, "text string, lang string").coalesce(2)
    return languages.fit(with_conflicting_columns(docs), hash_bits=14, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(
        spark,
        [*make_labelled_texts(1, 400), (None, "xx"), ("123", "yy"), ("text", None)],
    )


def test_counts_ngrams_per_text():
    texts = ["AbAb é", "", "b"]
    rows = languages.count_ngrams(pa.array(texts), 20)
    for text, start, stop in zip(texts, rows.offsets, rows.offsets[1:]):
        padded = f" {text.lower()} "
        ngram_counts = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(rows.values[start:stop]) == sorted(ngram_counts.values())


def test_ftrl_steps_match_published_update_rule():
    optimizer = languages.Ftrl(learning_rate=0.5, smoothing=1, l1=0.2, l2=0.3)
    state = np.zeros((2, 2, 3))
    linear_sums = [0, 0]
    grad_sq_sums = [0, 0]
    for value, label in [(1.0, 0), (0.5, 0), (2.0, 1), (0.1, 1)]:
        row = languages.SparseRows(np.array([1]), np.array([value]), np.array([0, 1]))
        optimizer.step(state, row, np.array([label]))
        weights = [
            (
                0
                if abs(z) <= 0.2
                else -(z - math.copysign(0.2, z)) / ((1 + n**0.5) / 0.5 + 0.3)
            )
            for z, n in zip(linear_sums, grad_sq_sums)
        ]
        exp_logits = [math.exp(weight * value) for weight in weights]
        for k in (0, 1):
            gradient = (exp_logits[k] / sum(exp_logits) - (k == label)) * value
            sigma = (
                (grad_sq_sums[k] + gradient**2) ** 0.5 - grad_sq_sums[k] ** 0.5
            ) / 0.5
            linear_sums[k], grad_sq_sums[k] = (
                linear_sums[k] + gradient - sigma * weights[k],
                grad_sq_sums[k] + gradient**2,
            )
    assert state[:, :, 1] == pytest.approx(np.array([linear_sums, grad_sq_sums]))
    assert not state[:, :, [0, 2]].any()


def test_l1_penalty_zeroes_some_observed_ngram_weights(model):
    observed_mask = model.idf < model.idf.max()
    assert model.languages == sorted(SYLLABLES)
    assert 0 < (model.weights[:, observed_mask] != 0).mean() < 0.9


def test_classifies_edge_case_long_and_duplicate_rows(spark, model):
    texts = [None, "", "12 + 3 😀", generate_long_text("de"), "тони ско", "тони ско"]
    docs = with_conflicting_columns(documents(spark, zip([1, 2, 3, None, 5, 5], texts)))
    predictions = collect_rows(
        languages.with_language(docs, model), "lang_pred", "score"
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [language for language, score in predictions[3:] if 0.5 < score <= 1] == [
        "de",
        "ru",
        "ru",
    ]
    filtered_df = languages.filter_by_language(docs, model, wanted=["ru"])
    assert (filtered_df.schema, collect_rows(filtered_df, "doc_id")) == (
        docs.schema,
        [(5,), (5,)],
    )


def test_scores_are_calibrated_when_labels_are_noisy(spark, monkeypatch):
    monkeypatch.setattr(languages, "TEXTS_PER_LEARNER", 700)
    rng = random.Random(3)
    noisy_rows = [
        (text, language if rng.random() < 0.7 else rng.choice(list(SYLLABLES)))
        for text, language in make_labelled_texts(3, 3000)
    ]
    model = fit_classifier(
        spark, noisy_rows + noisy_rows[:1] * 1500, texts_per_language=900
    )
    texts, true_labels = zip(*make_labelled_texts(4, 300))
    predictions = model.identify(pa.array(texts))
    assert np.mean(np.array(predictions.field("language")) == true_labels) > 0.98
    assert np.mean(predictions.field("score")) == pytest.approx(0.8, abs=0.07)


def test_empty_training_set_gives_undetermined_language(spark):
    model = fit_classifier(spark, [])
    docs = documents(spark, [(1, "some text")])
    assert collect_rows(languages.with_language(docs, model), "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert languages.filter_by_language(docs, model).isEmpty()
    assert languages.with_language(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    predictions = queries.document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
