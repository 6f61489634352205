"""Compare every code path of the basket operators with brute-force results."""

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.comparison import assert_same_rows, collect_rows
from tracktill.operators import layout
from tracktill.operators.baskets import Baskets
from tracktill.operators.similarity import generate_candidate_pairs, find_similar_sets
from tracktill.scratch import create_local_dataframe

_rng = random.Random(7)
BASKET_SIZES = [45, 40, 38, 22, 15, 14, 12, 11, 10, 9, 9] + [
    _rng.randint(1, 4) for _ in range(60)
]
BASKET_ITEMS = {
    basket: _rng.sample(range(-5, 55), size) for basket, size in enumerate(BASKET_SIZES)
}


def together(itemset_size: int) -> Counter:
    return Counter(
        itemset
        for items in BASKET_ITEMS.values()
        for itemset in itertools.combinations(sorted(items), itemset_size)
    )


@pytest.fixture(
    scope="module", params=[1000, 30, 6], ids=["ordinary", "giants", "giants and wide"]
)
def baskets(request, spark):
    rows = [
        (basket, item)
        for basket, items in BASKET_ITEMS.items()
        for item in items + items[:2]
    ]
    rows += rows[-1:] * 40
    items_df = create_local_dataframe(spark, rows, "basket long, item long")
    return Baskets.of(items_df, block_size=request.param)


def test_basket_and_item_counts(baskets):
    assert baskets.count == len(BASKET_ITEMS)
    assert_same_rows(
        collect_rows(baskets.item_counts()),
        [(*key, n) for key, n in together(1).items()],
    )


@pytest.mark.parametrize("least", [1, 2, 5])
def test_pair_counts(baskets, least):
    expected = [(*pair, n) for pair, n in together(2).items() if n >= least]
    assert expected
    assert_same_rows(collect_rows(baskets.pair_counts(least)), expected)


@pytest.mark.parametrize("least", [2, 4])
def test_trio_counts(baskets, least):
    expected = [(*trio, n) for trio, n in together(3).items() if n >= least]
    assert expected
    assert_same_rows(collect_rows(baskets.trio_counts(least)), expected)


@pytest.mark.parametrize(
    "block_size", [1000, 30, 6], ids=["ordinary", "wide", "many followers"]
)
def test_trio_counts_with_many_pairs_and_skewed_items(spark, monkeypatch, block_size):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 60)
    rows = [
        (basket, item) for basket, items in BASKET_ITEMS.items() for item in items * 2
    ]
    items_df = create_local_dataframe(spark, rows, "basket long, item long")
    materialized = Baskets.of(items_df, block_size=block_size).materialized()
    baskets = replace(materialized, tasks=spark.sparkContext.defaultParallelism + 1)
    expected = [(*trio, n) for trio, n in together(3).items() if n >= 3]
    assert_same_rows(collect_rows(baskets.trio_counts(3)), expected)


@pytest.mark.parametrize("k", [1, 5])
def test_top_partners(baskets, k):
    partners = defaultdict(list)
    for (item1, item2), n in together(2).items():
        partners[item1].append((-n, item2))
        partners[item2].append((-n, item1))
    expected = [
        (item, partner, -neg_count, rank)
        for item, candidates in partners.items()
        for rank, (neg_count, partner) in enumerate(sorted(candidates)[:k], 1)
    ]
    assert_same_rows(collect_rows(baskets.top_partners(k)), expected)


@pytest.mark.parametrize("block_size", [1000, 6])
def test_preserves_owners_without_affecting_counts(spark, block_size):
    owners = {
        basket: [[None], [basket % 5], [1, None, 2]][basket % 3]
        for basket in BASKET_ITEMS
    }
    rows = [
        (basket, item, owner)
        for basket in BASKET_ITEMS
        for item in BASKET_ITEMS[basket]
        for owner in owners[basket]
    ]
    items_df = create_local_dataframe(
        spark, rows * 2, "basket long, item long, owner long"
    )
    baskets = Baskets.of(items_df, block_size=block_size).materialized()
    item_owners_df = baskets.owned().select(explode("items"), "owner")
    assert_same_rows(
        collect_rows(item_owners_df), [row[1:] for row in rows if row[2] is not None]
    )
    assert_same_rows(
        collect_rows(baskets.pair_counts()),
        [(*key, n) for key, n in together(2).items()],
    )


def test_counts_oversized_basket_without_enumerating_pairs(spark):
    """Enumerating all pairs in this basket would produce 20 billion rows."""
    oversized_df = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_basket_rows = [(basket, item) for basket in (1, 2) for item in (70, 80, 90)]
    baskets = Baskets.of(
        oversized_df.union(
            create_local_dataframe(spark, small_basket_rows, oversized_df.schema)
        )
    )
    assert sorted(collect_rows(baskets.pair_counts(3))) == [
        (70, 80, 3),
        (70, 90, 3),
        (80, 90, 3),
    ]
    assert collect_rows(baskets.trio_counts(3)) == [(70, 80, 90, 3)]
    top_partner_counts = baskets.top_partners(1).groupBy("partner", "together").count()
    assert sorted(collect_rows(top_partner_counts)) == [
        (0, 1, 199_996),
        (1, 1, 1),
        (70, 3, 2),
        (80, 3, 1),
    ]


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(0.3, 3), (0.5, 3), (0.5, 10), (1.0, 3)]
)
def test_find_similar_sets_returns_all_matching_pairs(spark, threshold, min_size):
    rng = random.Random(3)
    sets = [{0, *rng.sample(range(22), rng.randint(1, 16))} for _ in range(70)]
    sets += sets[:5]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    expected = [
        (owner1, owner2, len(a & b), len(a & b) / len(a | b))
        for (owner1, a), (owner2, b) in itertools.combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) / len(a | b) >= threshold
    ]
    assert expected
    items_df = create_local_dataframe(spark, rows * 2, "owner long, item long")
    result = find_similar_sets(items_df, threshold, min_size)
    assert_same_rows(collect_rows(result), expected)


def test_prunes_candidates_when_all_items_are_frequent(spark):
    rng = random.Random(5)
    sets = [set(rng.sample(range(40), 10)) for _ in range(2000)]
    all_pairs = itertools.combinations(enumerate(sets), 2)
    similar_pairs = {
        (owner1, owner2) for (owner1, a), (owner2, b) in all_pairs if len(a & b) >= 7
    }
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    result = generate_candidate_pairs(
        create_local_dataframe(spark, rows, "owner long, item long"), Fraction(1, 2), 10
    )
    candidates = set(collect_rows(result, "owner1", "owner2"))
    assert similar_pairs <= candidates
    assert len(candidates) <= 3 * len(similar_pairs)
