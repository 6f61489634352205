"""The code paths for large stores keep tasks small and produce the same results."""

import random
import re
from fractions import Fraction

import pytest

from tests.comparison import assert_matches_sql, get_query_plan, get_reference_sql
from tests.stores import make_artist_catalogue, invoice, make_invoice_line, write_store
from tracktill.jobs.ledger_close import sales_ledger_close
from tracktill.lookups.matches import described_lines
from tracktill.lookups.rows import line_discounts
from tracktill.operators import layout
from tracktill.operators.similarity import filter_pairs_by_sketch, find_similar_sets
from tracktill.scratch import create_local_dataframe
from tracktill.sources.store import Store

LINE_COUNT = 900


def has_fixed_repartition(key: str, plans: str) -> bool:
    return bool(
        re.search(rf"hashpartitioning\({key}#\w+, \d+\), REPARTITION_BY_NUM", plans)
    )


def has_adaptive_shuffle(key: str, plans: str) -> bool:
    """Return whether a shuffle whose keys include ``key`` leaves partition sizing to Spark."""
    return bool(
        re.search(
            rf"hashpartitioning\([^)]*\b{key}#[^)]*\), ENSURE_REQUIREMENTS", plans
        )
    )


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism + 4
    monkeypatch.setattr(layout, "ROWS_PER_TASK", LINE_COUNT // num_tasks)


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """A synthetic store with skewed invoice, track and customer keys, nulls and duplicates."""
    rng = random.Random(11)

    def sample_skewed_id(count: int) -> int | None:
        return rng.choices([1, None, rng.randrange(count + 2)], [25, 3, 72])[0]

    invoices = [
        invoice(
            n,
            sample_skewed_id(20),
            f"{2016 + n % 5}-0{1 + n % 2}-01",
            rng.choice(["USA", "Peru", None]),
        )
        for n in range(120)
    ]
    lines = [
        make_invoice_line(
            n, sample_skewed_id(120), sample_skewed_id(60), rng.choice(["0.50", "1.00"])
        )
        for n in range(LINE_COUNT)
    ]
    tables = make_artist_catalogue(30) | {
        "genre": [(0, "Rock"), (1, "Jazz")],
        "track": [
            (n, f"Song {n}", n // 2, 1, n % 3, None, 1, 1, "1.00") for n in range(62)
        ],
        "store_customer": [(n, "Ash", f"Elm {n}", "USA") for n in range(20)],
        "invoice": invoices + invoices[:9],
        "invoice_line": lines + lines[:40],
    }
    tables["track"] += [
        (100 + n, "Unsold", n, 1, n % 2, None, 1, 1, "2.00") for n in range(6)
    ]
    return write_store(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(scope="module")
def even(tmp_path_factory):
    """A synthetic store with duplicate rows and no skew on invoice or track keys."""
    countries = ["USA", "Peru", "Chad"]
    invoices = [
        invoice(n, n % 20, f"{2016 + n % 3}-01-01", countries[n % 3])
        for n in range(120)
    ]
    lines = [make_invoice_line(n, n % 120, n % 53) for n in range(LINE_COUNT)]
    tables = make_artist_catalogue(30) | {
        "genre": [(0, "Rock"), (1, "Jazz")],
        "track": [
            (n, f"Song {n}", n // 2, 1, n % 3, None, 1, 1, "1.00") for n in range(60)
        ],
        "store_customer": [(n, "Ash", f"Elm {n}", "USA") for n in range(20)],
        "invoice": invoices + invoices[:9],
        "invoice_line": lines + lines[:40],
    }
    return write_store(tmp_path_factory.mktemp("even"), **tables)


@pytest.fixture
def checked_plans(spark, lopsided, written_plans):
    """Check a report against its reference SQL and return the query plans of all its steps."""

    def run_report(report, store=lopsided) -> str:
        result_df = report(spark, store)
        plans = "\n".join([*written_plans, get_query_plan(result_df)])
        assert assert_matches_sql(result_df, store, get_reference_sql(report)) > 0
        return plans

    return run_report


def test_ledger_corrections_use_shuffled_hash_anti_join(checked_plans):
    plans = checked_plans(sales_ledger_close)
    assert re.search(r"ShuffledHashJoin \[invoice_id.* LeftAnti", plans)


def test_partition_plan_scales_with_row_count_and_isolates_hot_keys(spark):
    df = spark.range(2 * LINE_COUNT).selectExpr("IF(id % 3 = 0, -1, id DIV 2) AS key")
    partition_plan = layout.PartitionPlan.of(df, "key")
    assert (partition_plan.tasks, partition_plan.hot) == (
        layout.estimate_num_partitions(2 * LINE_COUNT),
        [-1],
    )
    counts_df = partition_plan.apply(
        lambda subset_df: subset_df.groupBy("key").count(), df
    )
    assert sorted(counts_df.collect()) == sorted(df.groupBy("key").count().collect())


def test_described_lines_use_shuffled_hash_join_on_track_id(checked_plans):
    plans = checked_plans(described_lines)
    assert has_fixed_repartition("invoice_id", plans)
    assert "ShuffledHashJoin [track_id" in plans


def test_line_discounts_avoid_sort_merge_join(checked_plans):
    plans = checked_plans(line_discounts)
    assert "SortMergeJoin" not in plans


def test_sketch_prunes_pairs_sharing_only_one_rare_item(spark):
    sets = [
        range(200),
        [*range(190), 900],
        [0, *range(300, 330)],
        [0, *range(400, 430)],
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    owner_items_df = create_local_dataframe(spark, rows, "owner long, item long")
    pair_schema = "owner1 long, owner2 long, size1 long, size2 long"
    pairs_df = create_local_dataframe(
        spark, [(0, 1, 200, 191), (2, 3, 31, 31)], pair_schema
    )
    assert filter_pairs_by_sketch(
        pairs_df, owner_items_df, Fraction(1, 2)
    ).collect() == [(0, 1, 200, 191)]
    assert find_similar_sets(owner_items_df, 0.5).collect() == [(0, 1, 190, 190 / 201)]


@pytest.mark.parametrize("second_country", ["USA", "Peru"])
def test_shared_invoice_stage_keeps_distinct_rows_and_null_ids(
    spark, make_store, second_country
):
    rows = [(1, "USA"), (1, second_country), (None, "USA"), (None, "USA")]
    store_dir = make_store(
        invoice=[
            invoice(invoice_id, 7, "2020-01-01", country)
            for invoice_id, country in rows
        ],
        invoice_line=[make_invoice_line(n, 1, 1) for n in range(LINE_COUNT)],
    )
    store = Store.open(spark, store_dir).sharing_stages()
    assert sorted(store.invoices("customer_id").collect(), key=str) == [
        (1, 7),
        (None, 7),
    ]
    assert {*store.invoices("billing_country").collect()} == {*rows}


def test_heavily_duplicated_invoice_is_treated_as_hot_key(spark, make_store):
    invoices = [invoice(n, 7, "2020-01-01") for n in [1] * LINE_COUNT + [2]]
    lines = [make_invoice_line(n, n, 1) for n in range(LINE_COUNT)]
    store = Store.open(spark, make_store(invoice=invoices, invoice_line=lines))
    assert store.line_layout.hot == [1]
    assert sorted(store.headers("customer_id").collect()) == [(1, 7), (2, 7)]
