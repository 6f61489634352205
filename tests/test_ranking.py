"""The distributed ranking operators match Spark's built-in single-partition window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    lit,
    ntile,
    rank,
    row_number,
    zeroifnull,
)

from tests.comparison import assert_same_rows, collect_rows
from tracktill.operators.counting import partial_id_counts
from tracktill.operators.ranking import (
    get_tile_start_positions,
    with_rank,
    with_running_sums,
    with_ntiles,
)
from tracktill.scratch import create_local_dataframe


def make_tied_rows(spark, count):
    rng = random.Random(count)
    rows = [
        (
            i // 3,
            [None, "Ａ", "\U0001f30d"][i % 3],
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            rng.choice([None, 1, 1, 1, 1, 2]),
            rng.randrange(-50, 50),
        )
        for i in range(count)
    ]
    return create_local_dataframe(
        spark, rows, "id long, tag string, team string, few long, many long"
    )


@pytest.mark.parametrize(
    ("count", "tiles"),
    [(0, 3), (1, 3), (2, 3), (8, 3), (301, 3), (103, 10), (40_001, 3)],
)
def test_with_ntiles_matches_builtin_ntile(spark, count, tiles):
    df = make_tied_rows(spark, count)
    measures = {"few_tile": "few", "many_tile": "many"}
    expected_columns = {
        name: ntile(tiles).over(Window.orderBy(measure, "id", "tag"))
        for name, measure in measures.items()
    }
    actual_df = with_ntiles(df, measures, ["id", "tag"], tiles)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(df.withColumns(expected_columns))
    )


def test_remainder_rows_are_assigned_to_first_tiles():
    assert get_tile_start_positions(8, 3) == [3, 6]
    assert get_tile_start_positions(2, 3) == [1]


@pytest.mark.parametrize("group", [[], ["team"], ["team", "few"], ["id"]])
def test_running_sums_accumulate_across_range_partitions(spark, settings, group):
    settings({"spark.sql.shuffle.partitions": 17})
    df = make_tied_rows(spark, 300)
    order_by = [desc("many"), "id", "tag"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    running_sum = F.sum(zeroifnull("few")).over(window)
    expected_df = df.select("*", row_number().over(window), running_sum)
    actual_df = with_running_sums(df, order_by, group, place=lit(1), so_far=col("few"))
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("measure", ["few", "many"])
@pytest.mark.parametrize("dense", [False, True])
def test_tied_rows_get_same_rank(spark, measure, dense):
    df = make_tied_rows(spark, 200)
    expected_rank = (dense_rank() if dense else rank()).over(
        Window.orderBy(desc(measure))
    )
    assert_same_rows(
        collect_rows(with_rank(df, measure, dense)),
        collect_rows(df.select("*", expected_rank)),
    )


def test_id_counts_ignore_duplicates_across_bigint_range(spark):
    ids = [-(2**63), 2**63 - 1, *range(-130, 130)]
    df = create_local_dataframe(
        spark, [(row_id % 2, row_id) for row_id in ids * 2], "parity long, id long"
    )
    counts_df = partial_id_counts(df, ["parity"], "id").groupBy("parity").sum("n")
    assert dict(collect_rows(counts_df)) == {0: 131, 1: 131}
