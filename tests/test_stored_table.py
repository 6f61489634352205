from pathlib import Path

import pytest
from pyspark.sql.types import IntegerType, StringType

from tests.comparison import assert_same_rows, collect_rows
from tests.interruptions import stopped_before_commit
from tracktill import StoredTable
from tracktill.scratch import create_local_dataframe
from tracktill.sources import stored_table


@pytest.fixture
def table(spark, output):
    return StoredTable(spark, f"{output}/stock", key=["name"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "name string, n bigint"
    )


def test_reading_missing_table_raises(table):
    assert not table.exists
    with pytest.raises(FileNotFoundError):
        table.read()


def test_interrupted_write_preserves_previous_rows_and_metadata(table, rows):
    table.replace(rows(("a", 1)), step=1)
    with stopped_before_commit("stock", 2):
        table.replace(rows(("b", 2)), step=2)
    assert (collect_rows(table.read()), table.notes) == ([("a", 1)], {"step": 1})

    table.replace(rows(("c", 3)))
    assert collect_rows(table.read()) == [("c", 3)]
    assert collect_rows(table.read(1)) == [("a", 1)]
    assert [Path(folder).name for folder in table.stale_folders([1])] == ["write_no=2"]


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_INCREMENTS", 2)
    expected = []
    for batch in (
        [("a", 1), ("a", 2), (None, 1), ("kept", 0)],
        [("a", 3), ("b", 1)],
        [(None, 2), ("b", 2), ("b", 3)],
        [("a", 4)],
        [],
    ):
        table.upsert(rows(*batch))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_same_rows(collect_rows(table.read()), expected)
    assert len(table.stale_folders()) == 3


def test_compaction_preserves_appended_rows(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_INCREMENTS", 1)
    table.create("name string, n bigint")
    assert table.read().isEmpty()
    for n in range(4):
        table.append(rows(("a", n)))
    assert sorted(collect_rows(table.read())) == [("a", n) for n in range(4)]


def make_bulk_rows(spark, count: int, n: int):
    return spark.range(count, numPartitions=1).selectExpr(
        "string(id) AS name", f"{n}L AS n"
    )


@pytest.mark.parametrize("method", ["append", "upsert"])
def test_small_batches_are_compacted_without_rewriting_large_files(
    spark, table, rows, monkeypatch, method
):
    monkeypatch.setattr(stored_table, "MAX_INCREMENTS", 3)
    write = getattr(table, method)
    expected = []

    def write_and_verify(batch_df) -> set[str]:
        write(batch_df)
        new_rows = collect_rows(batch_df)
        replaced_keys = dict(new_rows) if method == "upsert" else {}
        expected[:] = [
            row for row in expected if row[0] not in replaced_keys
        ] + new_rows
        assert_same_rows(collect_rows(table.read()), expected)
        return {Path(file).parent.name for file in table.read().inputFiles()}

    large_dirs = write_and_verify(make_bulk_rows(spark, 20_000, 0)) | write_and_verify(
        make_bulk_rows(spark, 5_000, 1)
    )
    for n in range(2, 8):
        active_dirs = write_and_verify(
            rows(("0", n), (str(n), n), (None, n)).coalesce(1)
        )
        assert large_dirs < active_dirs and len(active_dirs) <= 4

    write_and_verify(make_bulk_rows(spark, 30_000, 8))
    for n in range(9, 12):
        active_dirs = write_and_verify(rows(("0", n)))
    assert not large_dirs & active_dirs


def test_interrupted_compaction_does_not_lose_data(spark, table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_INCREMENTS", 1)
    table.upsert(make_bulk_rows(spark, 5_000, 0))
    table.upsert(rows(("1", 1)))
    with stopped_before_commit("stock", 3):
        table.upsert(rows(("2", 2)))
    assert collect_rows(table.read().filter("n > 0")) == [("1", 1)]
    table.upsert(rows(("2", 2)))
    assert sorted(collect_rows(table.read().filter("n > 0"))) == [("1", 1), ("2", 2)]
    assert table.read().count() == 5_000


def test_accumulate_ignores_null_values(table, rows):
    table.accumulate(rows(("a", 1), (None, 5), ("b", None)))
    table.accumulate(rows(("a", None), (None, 5), ("c", 2)))
    assert dict(collect_rows(table.read())) == {"a": 1, None: 10, "b": None, "c": 2}


def test_add_column_does_not_rewrite_data_files(table, rows, output):
    table.replace(rows(("a", 1)))
    original_files = sorted(Path(output).rglob("*.parquet"))
    table.add_column("year", IntegerType())
    table.add_column("year", IntegerType())
    assert collect_rows(table.read()) == [("a", 1, None)]
    assert sorted(Path(output).rglob("*.parquet")) == original_files
    with pytest.raises(ValueError, match="year exists as int"):
        table.add_column("YEAR", StringType())


def test_conflicting_concurrent_write_is_rejected(table, rows):
    def commit_concurrent_write(_):
        table.replace(rows(("other", 1)))
        return {}

    with pytest.raises(FileExistsError):
        table.replace(rows(("mine", 1)), inspect=commit_concurrent_write)
    assert collect_rows(table.read()) == [("other", 1)]
