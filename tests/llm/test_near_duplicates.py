"""Test near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_long_text,
    with_conflicting_columns,
    extract_words,
)
from tracktill.llm import minhash, near_duplicates, queries, queries_sql
from tracktill.llm.components import connected_components, label_by_min_id
from tracktill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tracktill.scratch import Workspace, create_local_dataframe


def brute_force_duplicate_groups(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = extract_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_shingles), (right_id, right_shingles) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 75 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_id, max_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_cases() -> list[tuple]:
    """Build duplicates, an edit chain, shared boilerplate, and texts near or at 75% similarity."""
    rng = random.Random(1)
    base_text = generate_text(rng, 110)
    boilerplate = generate_text(rng, 70)
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 100),
    )
    unique_words = [f"w{i}" for i in range(105)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["ONE", "one  two", "One\ttwo", "é", "É"],
        *(" ".join(unique_words[:size]) for size in (104, 79, 60)),
        *edit_chain,
        *[generate_text(rng, 50)] * 60,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(90)),
        *(f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(50)),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_minhash_signatures_estimate_jaccard_similarity():
    shingle_hashes = np.random.default_rng(1).integers(
        0, 2**64, (3000, 80), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        minhash.compute_signatures(list(subset), 240)
        for subset in (shingle_hashes[:, :70], shingle_hashes[:, 10:])
    )
    agreement = (left_signatures == right_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.003)
    assert agreement.std() < 1.05 * (0.75 * 0.25 / 240) ** 0.5
    shared_bands = minhash.compute_band_keys(
        left_signatures, 48
    ) == minhash.compute_band_keys(right_signatures, 48)
    assert shared_bands.mean() == pytest.approx(0.75**5, abs=0.005)
    assert shared_bands.any(axis=1).all()


def test_parity_sketches_give_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(2)
    hash_pool = rng.integers(0, 2**64, 90, dtype=np.uint64)
    shingle_sets = sorted(
        (hash_pool[rng.random(90) < rng.uniform(0.3, 0.95)] for _ in range(120)),
        key=len,
    )
    sketches = list(map(minhash.parity_sketch, shingle_sets))
    sizes = np.array(list(map(len, shingle_sets)))
    candidate_pairs = {
        (a, b)
        for a, candidates in minhash.find_candidate_pairs(sketches, sizes, 75)
        for b in candidates
    }
    all_pairs = itertools.combinations(enumerate(map(set, shingle_sets)), 2)
    similar_pairs = {
        (a, b) for (a, x), (b, y) in all_pairs if 4 * len(x & y) >= 3 * len(x | y)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.3 * len(similar_pairs)


def test_finds_connected_components_across_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [*itertools.pairwise(chain), *((2000, leaf) for leaf in range(1000, 1100))]
    with Workspace(spark) as workspace:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "left long, right long"), workspace, 50
        )
        expected = [(node, -100) for node in chain]
        expected += [(node, 1000) for node in [2000, *range(1000, 1100)]]
        assert_same_rows(collect_rows(label_by_min_id(components_df)), expected)


# Single-row LSH bands bucket dissimilar texts together, so the tiled comparison must find most edges.
@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=10, rows_per_band=1, block_members=8)],
)
def test_groups_match_brute_force(spark, similarity):
    rows = make_edge_cases()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), similarity
    )
    assert_same_rows(collect_rows(groups_df), brute_force_duplicate_groups(rows))


def test_comparison_count_is_linear_for_large_group_with_partial_copies(
    spark, monkeypatch
):
    rng = random.Random(3)
    page_words = generate_text(rng, 150).split()
    texts = [" ".join([*page_words, f"visitor{i}"]) for i in range(600)]
    texts += [
        " ".join(page_words[:gap_start] + page_words[gap_start + 45 :])
        for gap_start in range(106)
    ]
    pair_counts = []
    original_confirm = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert_same_rows(
        collect_rows(groups_df), brute_force_duplicate_groups(list(enumerate(texts)))
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_long_text()
    rows = [
        (3, long_text),
        (2, f"{long_text} and more"),
        (5, "a b"),
        (5, "a b"),
        (6, "A b"),
    ]
    rows += [(None, "a b"), (7, None), (8, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id"), [(2,), (5,), (None,), (7,), (8,)]
    )
    assert len(deduplicated_df.collect()) == 5


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample):
    groups_df = queries.near_duplicate_groups(spark, sample)
    assert_matches_sql(
        groups_df, sample, "documents", queries_sql.NEAR_DUPLICATE_GROUPS
    )
