import math
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tracktill.functions.dates import add_months
from tracktill.functions.money import count_percent, ratio
from tracktill.scratch import create_local_dataframe

CENTS = st.integers(-(10**17), 10**17) | st.integers(-500, 500)


def reference_ratio(numerator: int, denominator: int, places: int) -> Decimal | None:
    if denominator == 0:
        return None
    exact = Fraction(numerator, denominator) * 10**places
    rounded = math.floor(abs(exact) + Fraction(1, 2))
    return Decimal(rounded if exact >= 0 else -rounded).scaleb(-places)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=40, max_size=80))
@example([(41, 40), (-41, 40), (41, -40), (1, 0), (0, 5), (10**17 - 1, 2 * 10**19)])
def test_ratio_avoids_double_rounding(spark, cents):
    amounts = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in cents]
    df = create_local_dataframe(spark, amounts, "n decimal(20,2), d decimal(20,2)")
    actual = collect_rows(df.select(ratio("n", "d"), ratio("n", "d", places=6)))
    assert actual == [
        (reference_ratio(n, d, 2), reference_ratio(n, d, 6)) for n, d in cents
    ]


def test_count_percent_is_exact(spark):
    totals = (0, 3, 800, 8 * 10**13)
    counts = [(part, total) for total in totals for part in (0, 1, total // 7, total)]
    df = create_local_dataframe(spark, counts, "part bigint, whole bigint")
    actual = collect_rows(df.select(count_percent("part", "whole")))
    assert actual == [
        (reference_ratio(100 * part, total, 2),) for part, total in counts
    ]


def test_add_months_matches_spark(spark):
    cases = [
        (date(2019, 12, 25) + timedelta(n), months)
        for n in range(250)
        for months in (-12, -6, 1)
    ]
    spark_rows = collect_rows(
        create_local_dataframe(spark, cases, "day date, n int").select(
            F.add_months("day", "n")
        )
    )
    assert spark_rows == [(add_months(day, months),) for day, months in cases]
