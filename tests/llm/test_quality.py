"""Test the quality classifier on held-out labels, and its components against NumPy references."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_long_text,
    with_conflicting_columns,
)
from tracktill.llm import quality, queries
from tracktill.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tracktill.scratch import create_local_dataframe


def make_labelled_texts(seed: int, num_texts: int) -> list[tuple[str, int]]:
    """Generate synthetic clean texts (label 1) and three kinds of corrupted texts (label 0)."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:2] * 80),
    ]
    texts = (
        generate_text(rng, rng.randint(40, 400), rng.choice(["en", "de"]))
        for _ in range(num_texts)
    )
    return [
        (text, 1) if i % 3 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts, train_labels = zip(*make_labelled_texts(1, 300))
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "x"), (300, None)])
    )
    invalid_labels = [(None, 1), (300, None), (300, 7), (999, 0)]
    return quality.fit(
        quality.with_statistics(docs),
        labels(spark, [*enumerate(train_labels)] * 2 + invalid_labels),
    )


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats, _ = compute_text_statistics(
        pa.array(["", "aa B1\naa B1\n#.", ".."])
    )
    actual = dict(zip(STATISTIC_NAMES, stats))
    expected = {
        "lower_case_share": 4 / 14,
        "upper_case_share": 2 / 14,
        "symbol_share": 1 / 14,
        "doubled_byte_share": 2 / 14,
        "distinct_word_share": 3 / 5,
        "top_word_share": 2 / 5,
        "distinct_pair_share": 3 / 4,
        "distinct_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    feature_map = quality.FourierFeatures.drawn(np.zeros(4), np.full(4, 2.0), 20_000, 0)
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_aggregated_normal_equations_give_ridge_solution(model):
    texts, train_labels = zip(*make_labelled_texts(1, 300))
    design_matrix = model.features(compute_text_statistics(pa.array(texts)))
    gradient = (
        design_matrix.T @ (design_matrix @ model.weights - train_labels)
        + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-8


def test_isotonic_regression_pools_adjacent_violators():
    bins = np.array([[2, 0, 0], [1, 1, 1], [0, 0, 0], [3, 6, 1], [1, 3, 1]], float)
    knots, probabilities = quality.fit_isotonic_curve(bins)
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_filter_classifies_unseen_texts_and_preserves_schema(spark, model):
    texts, true_labels = zip(*make_labelled_texts(2, 90))
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.schema == docs.schema
    assert (
        sorted(row.doc_id for row in filtered_df.collect())
        == np.flatnonzero(true_labels).tolist()
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "one"), (4, "one")])
    )
    scored_rows = collect_rows(
        quality.with_scores(quality.with_statistics(docs), model), "text", "score"
    )
    assert len(scored_rows) == len(texts) + 2
    for text, score in scored_rows:
        assert 0 <= score <= 1
        assert score == pytest.approx(
            model.scores(compute_text_statistics(pa.array([text or ""])))[0]
        )


def test_empty_training_set_gives_neutral_scores(spark):
    empty_df = quality.with_statistics(documents(spark, []))
    model = quality.fit(empty_df, labels(spark, []))
    assert quality.with_scores(empty_df, model).isEmpty()
    assert model.scores(
        compute_text_statistics(pa.array(["", "some text"]))
    ).tolist() == [0.5, 0.5]


def test_held_out_accuracy_and_brier_score_on_sample_corpus(spark, sample):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    assert len(predictions) == pq.read_metadata(f"{sample}/documents.parquet").num_rows
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    label_rows = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    held_out_pairs = [
        (predictions[x["doc_id"]], x["quality"])
        for x in label_rows
        if predictions[x["doc_id"]].held_out
    ]
    assert np.mean([row.predicted == label for row, label in held_out_pairs]) >= 0.95
    assert np.mean([(row.score - label) ** 2 for row, label in held_out_pairs]) < 0.04
