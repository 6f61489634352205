"""Compare tiled top-k search with a brute-force reference using Python integers."""

import math
import random

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.comparison import assert_matches_sql
from tests.llm.corpora import with_conflicting_columns
from tracktill.llm import queries, queries_sql
from tracktill.llm.search import top_k
from tracktill.scratch import create_local_dataframe

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf], [-math.inf]]


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(rows, k: int, skip_own: bool = True) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in sorted(rows)
    }

    def score(a: int, b: int) -> int:
        return max(
            1 - 2**63,
            min(2**63 - 1, sum(x * y for x, y in zip(quantized[a], quantized[b]))),
        )

    expected = []
    for a in quantized:
        ranked = sorted(
            (-score(a, b), b) for b in quantized if not (skip_own and a == b)
        )
        expected += [
            (a, rank, b, -neg_score)
            for rank, (neg_score, b) in enumerate(ranked[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("tiling", [{}, {"tile_rows": 16, "fan_in": 3}])
def test_top_k_handles_ties_duplicates_and_edge_case_vectors(spark, tiling):
    rng = random.Random(1)
    valid_vectors = [
        [rng.choice([-0.501, 0.0, 0.25, 0.999]) for _ in range(3)] for _ in range(80)
    ]
    valid_vectors += [[0.9] * 3] * 40 + [
        [],
        [1.0],
        [0.1] * 900,
        [1e12 + 1, -1e12, 7.3],
        [-1e30, 1e30],
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(valid_vectors)), valid_vectors))
    rows += [*rows[:10], (rows[0][0], [-5.0])]
    embeddings = make_embeddings(
        spark, [*rows, *enumerate(INVALID_VECTORS, 1000), (None, [9.0])]
    )
    assert_same_rows(
        collect_rows(top_k(embeddings, embeddings, 4, **tiling)),
        brute_force_top_k(rows, 4),
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_top_k_handles_fewer_than_k_candidates(spark, skip_own):
    rows = [(1, [1.0]), (2, [-1.0])]
    result = top_k(
        make_embeddings(spark, rows), make_embeddings(spark, rows), skip_own=skip_own
    )
    assert_same_rows(collect_rows(result), brute_force_top_k(rows, 5, skip_own))


def test_top_k_is_empty_without_queries_or_candidates(spark):
    single_df = make_embeddings(spark, [(1, [1.0])])
    empty_df = make_embeddings(spark, [])
    assert [
        top_k(*inputs).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_nearest_embeddings_matches_sql(spark, sample):
    result = queries.nearest_embeddings(spark, sample)
    assert_matches_sql(result, sample, "embeddings", queries_sql.NEAREST_EMBEDDINGS)
