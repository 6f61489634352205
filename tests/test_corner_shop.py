"""Compare reports with hand-computed results, including row order."""

import pytest

from tests.comparison import format_rows
from tests.stores import invoice, make_invoice_line
from tracktill.lookups.rankings import price_list
from tracktill.plans import (
    retention,
)

PAIR_COUNT_COLUMNS = "together_occur_in_invoices percent_invoices_where_pair_occurs"


def test_price_list_sorts_by_price_then_album_and_omits_album_id(spark, make_store):
    # (track_id, album_id, list price)
    tracks = [
        (1, 2, "1"),
        (2, 1, None),
        (3, 1, "1"),
        (4, None, "1"),
        (5, 9, "2"),
        (0, 2, "1"),
    ]
    rows = [
        (track, "T", album, 1, 1, "C", 1, 1, price) for track, album, price in tracks
    ]
    result = price_list(spark, make_store(track=rows))
    assert "album_id" not in result.columns
    assert [row.track_id for row in result.collect()] == [5, 4, 3, 0, 1, 2]


def test_revenue_bridge_classifies_each_movement_type(spark, make_store):
    # customer_id: spend in 2018, 2019 and 2020, one character per year ("-" means no purchase)
    spend = {
        1: "--5",
        2: "1-6",
        3: "-7-",
        4: "-13",
        5: "-84",
        6: "-22",
        7: "9--",
        None: "-12",
    }
    sales = [
        (c, 2018 + n, amount)
        for c in spend
        for n, amount in enumerate(spend[c])
        if amount != "-"
    ]
    invoices = [
        invoice(n, c, f"{year}-06-01", total=amount)
        for n, (c, year, amount) in enumerate(sales)
    ]
    bridge = retention.revenue_bridge(spark, make_store(invoice=invoices)).drop(
        "billing_country"
    )
    assert sorted(format_rows(bridge)) == [
        "anonymous | 0 | 1.00 | 2.00 | 1.00",
        "lost | 1 | 7.00 | 0.00 | -7.00",
        "new | 1 | 0.00 | 5.00 | 5.00",
        "spent less | 1 | 8.00 | 4.00 | -4.00",
        "spent more | 1 | 1.00 | 3.00 | 2.00",
        "steady | 1 | 2.00 | 2.00 | 0.00",
        "won back | 1 | 0.00 | 6.00 | 6.00",
    ]


def test_customer_survival_censors_active_customers(spark, make_store):
    # Two customers churn, at 0 and 3 months. Two are right-censored, at 1 and 18 months:
    # they count as at risk but not as churned. One is too recent to include.
    purchase_dates = {
        1: ["2019-01-05"],
        2: ["2019-01-05", "2019-04-05"],
        3: ["2020-06-05", "2020-12-05"],
        4: ["2019-01-05", "2020-12-05"],
        5: ["2020-11-05"],
    }
    invoices = [
        invoice(10 * c + n, c, day)
        for c in purchase_dates
        for n, day in enumerate(purchase_dates[c])
    ]
    assert format_rows(
        retention.customer_survival(spark, make_store(invoice=invoices))
    ) == [
        "0 | 4 | 1 | 0.75",
        "1 | 3 | 0 | 0.75",
        "3 | 2 | 1 | 0.375",
        "18 | 1 | 0 | 0.375",
    ]
