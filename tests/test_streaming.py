"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
import threading
import time
from pathlib import Path

import pytest

from tests import stores
from tests.comparison import (
    assert_matches_sql,
    get_query_plan,
    format_rows,
    get_reference_sql,
)
from tests.interruptions import stopped_before_commit
from tests.stores import invoice, make_invoice_line
from tracktill import Store, StoredTable
from tracktill.sources import stored_table
from tracktill.streaming.invoices import (
    stream_customer_activity,
    stream_daily_revenue,
    stream_invoice_ingest,
    stream_purchase_spells,
)
from tracktill.streaming.lines import (
    stream_genre_affinity,
    stream_genre_sales,
    stream_track_chart,
)
from tracktill.streaming.ranged_table import RangePartitionedTable
from tracktill.streaming.runner import deduplicate_stream

STREAMED_TABLES = ("invoice", "invoice_line")


class Feed:
    """A test store whose invoices and invoice lines arrive incrementally as batches of files."""

    def __init__(self, folder: Path, tables: dict):
        self.folder = folder
        self.deliveries = 0
        for table in ("track", "genre"):
            stores.write_rows(folder / f"{table}.parquet", table, tables[table])

    def deliver(self, **tables) -> None:
        self.deliveries += 1
        for table, rows in tables.items():
            staging_path = self.folder / f"{table}.parquet" / "_arriving"
            stores.write_rows(staging_path, table, rows)
            staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))


@pytest.fixture
def feed(tmp_path):
    return Feed(tmp_path / "feed", stores.messy())


def make_shuffled_batches(num_batches: int) -> list[dict]:
    """Randomly split the messy store so that duplicates and an invoice's lines span batches."""
    rng = random.Random(num_batches)
    tables = stores.messy()
    shuffled = {
        table: rng.sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES
    }
    return [
        {table: rows[i::num_batches] for table, rows in shuffled.items()}
        for i in range(num_batches)
    ]


@pytest.mark.parametrize(
    ("job", "stop_at"),
    [
        (stream_daily_revenue, "daily_revenue"),
        (stream_customer_activity, "customer_activity"),
        (stream_purchase_spells, "spells"),
        (stream_genre_sales, "genre_sales"),
        (stream_genre_sales, "waiting_lines"),
        (stream_track_chart, "chart"),
        (stream_genre_affinity, "baskets"),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, messy, feed, output, job, stop_at
):
    first_batch, second_batch, third_batch = make_shuffled_batches(3)
    store = Store.from_folder(spark, feed.folder, files_per_batch=1)
    feed.deliver(**first_batch)
    feed.deliver(**second_batch)
    # Version 1 is the empty table, so this interrupts the second micro-batch.
    with stopped_before_commit(stop_at, 3):
        job(spark, store, output)
    feed.deliver(**third_batch)
    assert_matches_sql(job(spark, store, output), messy, get_reference_sql(job))
    assert StoredTable(spark, f"{output}/{stop_at}").notes == {"batch": 2}


@pytest.mark.parametrize(
    "job", [stream_purchase_spells, stream_genre_sales, stream_genre_affinity]
)
def test_mid_stream_compaction_preserves_results(
    spark, messy, feed, output, monkeypatch, job
):
    monkeypatch.setattr(stored_table, "MAX_INCREMENTS", 1)
    for batch in make_shuffled_batches(4):
        feed.deliver(**batch)
    store = Store.from_folder(spark, feed.folder, files_per_batch=1).thinning_copies()
    assert_matches_sql(
        job(spark, store, output, ids_per_range=40), messy, get_reference_sql(job)
    )


@pytest.mark.parametrize(
    "job", [stream_purchase_spells, stream_genre_sales, stream_genre_affinity]
)
def test_late_data_reads_and_writes_only_affected_partitions(
    spark, tmp_path, output, job
):
    feed = Feed(tmp_path / "shop", stores.corner_shop())
    invoice_ids = range(0, 50, 2)
    feed.deliver(
        invoice=[invoice(n, n) for n in invoice_ids],
        invoice_line=[make_invoice_line(n, n) for n in range(50)],
    )
    job(spark, feed.folder, output, ids_per_range=10)
    original_contents = {
        path: path.read_bytes() for path in Path(output).rglob("id_range=*/*.parquet")
    }
    unaffected_files = [
        path for path in original_contents if path.parent.name != "id_range=0"
    ]
    assert len(unaffected_files) >= 4
    # Deliberately corrupt these files so that reading any of them would fail.
    for path in unaffected_files:
        path.write_bytes(bytes(len(original_contents[path])))

    late_lines = [make_invoice_line(n, n // 100, track=3) for n in (100, 5000)]
    feed.deliver(invoice=[invoice(1, 1), invoice(50, 50)], invoice_line=late_lines)
    result_df = job(spark, feed.folder, output, ids_per_range=10)
    new_files = set(Path(output).rglob("id_range=*/*.parquet")) - set(original_contents)
    assert {path.parent.name for path in new_files} == {"id_range=0", "id_range=5"}
    for path in unaffected_files:
        path.write_bytes(original_contents[path])
    assert_matches_sql(result_df, feed.folder, get_reference_sql(job))
    with pytest.raises(ValueError, match="was started with"):
        job(spark, feed.folder, output, ids_per_range=20)


def test_ingest_respects_files_per_month(spark, feed, output):
    feed.deliver(invoice=[invoice(n, when=f"2020-0{1 + n % 3}-01") for n in range(90)])
    assert (
        stream_invoice_ingest(spark, feed.folder, output, files_per_month=1).count()
        == 90
    )
    assert len(list(Path(output, "invoice").rglob("*.parquet"))) == 3


def test_stream_deduplication_uses_map_in_arrow_only_when_enabled(spark, messy):
    store = Store.open(spark, messy)
    for source, expect_map_in_arrow in (
        (store, False),
        (store.thinning_copies(), True),
    ):
        plan = get_query_plan(
            deduplicate_stream(source.stream("invoice"), "invoice_id")
        )
        assert ("MapInArrow" in plan) == expect_map_in_arrow


def test_ingest_writes_each_invoice_once_across_restarts(spark, messy, feed, output):
    for batch in make_shuffled_batches(2):
        feed.deliver(**batch)
        valid_df = stream_invoice_ingest(spark, feed.folder, output)
    assert_matches_sql(valid_df, messy, get_reference_sql(stream_invoice_ingest))
    quarantine_sql = """SELECT DISTINCT * FROM invoice
        WHERE customer_id IS NULL OR invoice_date IS NULL OR total IS NULL"""
    assert_matches_sql(
        spark.read.parquet(f"{output}/quarantine"), messy, quarantine_sql
    )
    assert Path(output, "invoice", "invoice_month=2020-12-01").is_dir()


def test_late_invoice_merges_two_purchase_spells(spark, feed, output):
    feed.deliver(
        invoice=[invoice(1, when="2019-01-01"), invoice(2, when="2019-12-27 23:00")]
    )
    assert sorted(format_rows(stream_purchase_spells(spark, feed.folder, output))) == [
        "1 | 2019-01-01 | 2019-01-01 | 1 | 1.00 | False",
        "1 | 2019-12-27 | 2019-12-27 | 1 | 1.00 | True",
    ]
    feed.deliver(invoice=[invoice(3, when="2019-06-30", total=None)])
    merged_df = stream_purchase_spells(spark, feed.folder, output)
    assert format_rows(merged_df) == ["1 | 2019-01-01 | 2019-12-27 | 3 | 2.00 | False"]


def test_unmatched_line_is_buffered_until_invoice_arrives(spark, tmp_path, output):
    feed = Feed(tmp_path / "shop", stores.corner_shop())
    pending_table = StoredTable(spark, f"{output}/waiting_lines")
    feed.deliver(invoice_line=[make_invoice_line(1, 7, quantity=2)])
    assert stream_genre_sales(spark, feed.folder, output).isEmpty()
    assert pending_table.read().count() == 1
    feed.deliver(invoice=[invoice(7, country=None)])
    assert format_rows(stream_genre_sales(spark, feed.folder, output)) == [
        "None | 1 | 1 | 2 | 2.00"
    ]
    assert pending_table.read().isEmpty()


def test_range_lookup_does_not_rescan_lines(spark, corner_shop, output, monkeypatch):
    scanned_columns = []
    original_ranges_of = RangePartitionedTable.ranges_of

    def spy_ranges_of(table, rows):
        scanned_columns.extend(rows.columns)
        return original_ranges_of(table, rows)

    monkeypatch.setattr(RangePartitionedTable, "ranges_of", spy_ranges_of)
    result_df = stream_genre_sales(spark, corner_shop, output)
    assert (
        assert_matches_sql(
            result_df, corner_shop, get_reference_sql(stream_genre_sales)
        )
        > 0
    )
    assert "track_id" not in scanned_columns


def test_dirty_lines_are_buffered_unchanged_and_counted_once(spark, tmp_path, output):
    feed = Feed(tmp_path / "shop", stores.corner_shop())
    pending_table = StoredTable(spark, f"{output}/waiting_lines")
    buffered_lines = [
        make_invoice_line(1, 7),
        make_invoice_line(2, 7),
        make_invoice_line(3, 7, None),
        make_invoice_line(4, 7, 999),
        make_invoice_line(5, 7, 3, None, None),
    ]
    unbuffered_lines = [
        make_invoice_line(6, 8),
        make_invoice_line(7, 8, None),
        make_invoice_line(8, 8, 999),
        make_invoice_line(9, None),
    ]
    feed.deliver(
        invoice=[invoice(8, country=None), invoice(None)],
        invoice_line=(buffered_lines + unbuffered_lines) * 2,
    )
    assert format_rows(stream_genre_sales(spark, feed.folder, output)) == [
        "None | 1 | 1 | 1 | 1.00"
    ]
    assert sorted(format_rows(pending_table.read().drop("id_range"))) == [
        "1 | 7 | 1 | 1.00 | 1",
        "2 | 7 | 1 | 1.00 | 1",
        "3 | 7 | None | 1.00 | 1",
        "4 | 7 | 999 | 1.00 | 1",
        "5 | 7 | 3 | None | None",
    ]
    for batch in ({"invoice_line": buffered_lines}, {"invoice": [invoice(7)] * 2}):
        feed.deliver(**batch)
        result_df = stream_genre_sales(spark, feed.folder, output)
    assert (
        assert_matches_sql(
            result_df, feed.folder, get_reference_sql(stream_genre_sales)
        )
        > 1
    )
    assert pending_table.read().isEmpty()


def test_refund_restores_previous_top_track_to_chart(spark, tmp_path, output):
    feed = Feed(tmp_path / "shop", stores.corner_shop())
    for line_id, (track_id, quantity, top_track_id) in enumerate(
        [(1, 2, 1), (2, 3, 2), (2, -2, 1)]
    ):
        feed.deliver(
            invoice_line=[make_invoice_line(line_id, 7, track_id, quantity=quantity)]
        )
        chart_df = stream_track_chart(spark, feed.folder, output, n=1)
        assert format_rows(chart_df, "track_id") == [str(top_track_id)]


def test_running_stream_updates_table_as_files_arrive(spark, feed, output):
    table = StoredTable(spark, f"{output}/daily_revenue")
    job_args = (spark, feed.folder, output, "200 milliseconds")
    job_thread = threading.Thread(target=stream_daily_revenue, args=job_args)
    job_thread.start()
    try:
        for batch_id, booked_at in enumerate(["2020-01-08", "2020-01-08 00:00:01"]):
            feed.deliver(invoice=[invoice(batch_id, booked=booked_at)])
            deadline = time.monotonic() + 120
            while table.notes.get("batch") != batch_id and time.monotonic() < deadline:
                time.sleep(0.1)
        assert format_rows(table.read()) == ["2020-01-01 | USA | 1 | 1.00 | 1 | 1.00"]
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join()
