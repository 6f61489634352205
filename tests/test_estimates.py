"""Compare sketch-based estimates with exact results."""

import itertools
from collections import defaultdict

import pytest

from tests.comparison import collect_rows, fetch_sql_rows
from tracktill import StoredTable
from tracktill.plans import estimates
from tracktill.plans.segments_sql import PROFILES
from tracktill.plans.stages_sql import GENRE_SALES, INVOICES


@pytest.fixture(params=["sample", "messy", "empty"])
def store(request):
    return request.getfixturevalue(request.param)


def test_approx_buyer_counts(spark, store):
    exact = fetch_sql_rows(
        store,
        f"""SELECT billing_country, invoice_month, COUNT(DISTINCT customer_id) AS n FROM {INVOICES}
            WHERE billing_country IS NOT NULL AND invoice_date IS NOT NULL
            GROUP BY CUBE (billing_country, invoice_month) HAVING n > 0""",
    )
    actual = collect_rows(estimates.approx_buyer_counts(spark, store))
    assert len(actual) == len(exact)
    expected = pytest.approx({row[:2]: row[2] for row in exact}, rel=0.03, abs=1)
    assert {row[:2]: row[2] for row in actual} == expected


def test_stored_sketches_merge_without_double_counting(spark, messy, output):
    expected = collect_rows(estimates.approx_buyer_counts(spark, messy, output))
    sketches = StoredTable(spark, f"{output}/buyer_sketches").read()
    assert set(
        collect_rows(estimates.estimate_buyers_from_sketches(sketches.union(sketches)))
    ) == set(expected)


def test_approx_best_sellers(spark, store):
    counts_sql = "SELECT track_id, COUNT(*) FROM invoice_line WHERE track_id IS NOT NULL GROUP BY ALL"
    exact = dict(fetch_sql_rows(store, counts_sql))
    line_count = sum(exact.values())
    actual = dict(collect_rows(estimates.approx_best_sellers(spark, store)))
    assert actual.keys() >= {
        track for track, n in exact.items() if n >= line_count / 1000
    }
    for track, estimate in actual.items():
        assert exact[track] >= line_count / 2000
        assert abs(estimate - exact[track]) <= line_count / 4000


def test_approx_best_sellers_with_more_tracks_than_counters(spark, make_store):
    tracks = [1] * 201 + [2] * 99 + list(range(10, 199_710))
    store = make_store(
        invoice_line=[(n, None, track) for n, track in enumerate(tracks)]
    )
    assert collect_rows(estimates.approx_best_sellers(spark, store)) == [
        (1, pytest.approx(201, abs=50))
    ]


def test_approx_genre_audience_overlap(spark, store):
    audiences = defaultdict(set)
    audience_sql = (
        f"SELECT genre_id, customer_id FROM {GENRE_SALES} WHERE customer_id IS NOT NULL"
    )
    for genre, customer in fetch_sql_rows(store, audience_sql):
        audiences[genre].add(customer)
    actual = sorted(collect_rows(estimates.approx_genre_audience_overlap(spark, store)))
    assert [row[:2] for row in actual] == list(
        itertools.combinations(sorted(audiences), 2)
    )
    for genre1, genre2, intersection_size, union_size in actual:
        a, b = audiences[genre1], audiences[genre2]
        assert (intersection_size, union_size) == pytest.approx(
            (len(a & b), len(a | b)), abs=0.03 * len(a | b)
        )


def test_approx_segment_cutoffs(spark, store):
    cutoffs = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_segment_cutoffs(spark, store))
    }
    for measure, boundary in itertools.product(estimates.SEGMENT_MEASURES, (1, 2)):
        non_null_rows = fetch_sql_rows(
            store, f"SELECT {measure} FROM {PROFILES} WHERE {measure} IS NOT NULL"
        )
        values = sorted(value for (value,) in non_null_rows)
        if values:
            index = len(values) * boundary // 3
            assert (
                cutoffs.pop((measure, boundary))
                in values[max(index - 2, 0) : index + 2]
            )
    assert not cutoffs
