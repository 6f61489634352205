"""Test the hidden Markov model against path enumeration, and its word counts against a Counter."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_long_text,
    with_conflicting_columns,
    extract_words,
)
from tracktill.llm import hmm, language_model, queries
from tracktill.llm.arrays import lengths_to_offsets

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)
END_TOKEN = " end "


@pytest.fixture(params=[100, 2], ids=["whole", "in pieces"])
def small_model(request, monkeypatch):
    monkeypatch.setattr(hmm, "LONGEST_UNCUT", request.param)
    monkeypatch.setattr(hmm, "PIECE_SYMBOLS", 2)
    monkeypatch.setattr(hmm, "SYMBOLS_AT_ONCE", 8)
    return hmm.reestimate_hmm(
        9 * np.random.default_rng(1).random((8, 3)), np.full(4, 0.1)
    )


def enumerate_state_paths(model, sequence):
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transition[transition] for transition in itertools.pairwise(path)
        )
        yield path, model.start[path[0]] * transition_prob * model.emission[
            sequence, path
        ].prod()


def counted(texts, train_texts) -> list[tuple]:
    """Return each text's token count, known token count and add-one unigram log10 likelihood."""
    counts = Counter(
        token for text in train_texts for token in [*extract_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[token] for token in [*extract_words(text), END_TOKEN]] for text in texts
    ]
    return [
        (
            len(x),
            sum(map(bool, x)),
            sum(math.log10((c + 1) / smoothed_total) for c in x),
        )
        for x in counts_per_text
    ]


def test_forward_algorithm_matches_path_enumeration(small_model):
    expected = [
        math.log10(
            sum(prob for _, prob in enumerate_state_paths(small_model, sequence))
        )
        for sequence in SEQUENCES
    ]
    assert small_model.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_path_enumeration(small_model):
    expected = np.zeros((8, 3))
    start_counts, transition_counts, emission_counts = hmm.unstack_parameters(expected)
    for sequence in SEQUENCES:
        likelihood = sum(
            prob for _, prob in enumerate_state_paths(small_model, sequence)
        )
        for path, prob in enumerate_state_paths(small_model, sequence):
            start_counts[path[0]] += prob / likelihood
            np.add.at(emission_counts, (sequence, path), prob / likelihood)
            for transition in itertools.pairwise(path):
                transition_counts[transition] += prob / likelihood
    assert small_model.expected_counts(*FLAT_SEQUENCES) == pytest.approx(
        expected, rel=1e-4
    )


def test_learns_word_order(spark):
    rng = random.Random(1)
    grammar = [["the", "a"], ["cat", "dog", "owl"], ["sees", "hears"]]
    texts = [" ".join(map(rng.choice, grammar * 10)) for _ in range(150)]
    model = language_model.train(
        documents(spark, enumerate(texts)).coalesce(1), iterations=20, prior_tokens=5
    )
    shuffled_text = " ".join(rng.sample(texts[0].split(), 30))
    scores_df = language_model.score(
        documents(spark, enumerate([texts[0], shuffled_text])), model
    )
    in_order, out_of_order = sorted(scores_df.collect())
    assert in_order.base_score == pytest.approx(out_of_order.base_score)
    assert in_order.score > in_order.base_score + 5 > out_of_order.score


def test_scores_edge_case_long_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 80) for _ in range(30)),
        "one",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(train_texts)))
    model = language_model.train(
        docs, iterations=1, frequent_words=20, spelling_classes=7
    )

    texts = [*train_texts, generate_long_text(), "wholly unseen"]
    docs = documents(spark, [*enumerate(texts), (4, "one"), (None, "one")])
    scored_rows = language_model.score(with_conflicting_columns(docs), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        [*range(len(texts)), 4, None]
    )
    expected = counted(texts, train_texts)
    counts = Counter(dict(model.word_counts.collect()))
    for doc_id, *unigram_stats, score in scored_rows:
        text_index = 4 if doc_id is None else doc_id
        assert unigram_stats == pytest.approx(expected[text_index], rel=1e-9)
        words = extract_words(texts[text_index])
        symbols = np.append(model.alphabet.symbols(pa.array(words, pa.string())), 0)
        within_class_score = sum(
            math.log10((counts[w] + 1) / model.masses[s])
            for w, s in zip(words, symbols)
        )
        hmm_score = model.hmm.log10_likelihoods(symbols, np.array([0, len(symbols)]))[0]
        assert score == pytest.approx(hmm_score + within_class_score, rel=1e-9)
    assert model.masses.sum() == model.tokens + model.distinct_tokens + 7


def test_empty_training_set_gives_finite_scores(spark):
    model = language_model.train(documents(spark, []), iterations=1)
    assert language_model.score(documents(spark, []), model).isEmpty()
    (row,) = language_model.score(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0)
    assert -math.inf < row.score < 0


def test_sample_corpus_counts_are_exact_and_held_out_scores_beat_baseline(
    spark, sample
):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in table["doc_id"]
    ]
    train_texts = [
        text
        for text, is_held_out in zip(table["text"], held_out_mask)
        if not is_held_out
    ]
    scored_rows = sorted(queries.text_likelihoods(spark, sample).collect())
    assert [(row.doc_id, row.held_out) for row in scored_rows] == list(
        zip(table["doc_id"], held_out_mask)
    )
    unigram_stats = np.array(
        [(row.n_tokens, row.n_known, row.base_score) for row in scored_rows]
    )
    assert unigram_stats == pytest.approx(
        np.array(counted(table["text"], train_texts)), rel=1e-9
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(extract_words(text)) + 1 for text in train_texts)
    }
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )
