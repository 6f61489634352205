"""Tests for batch job output, failure recovery and idempotency."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import stores
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    format_rows,
    get_reference_sql,
    fetch_sql_rows,
)
from tests.interruptions import stopped_before_commit
from tests.stores import invoice
from tracktill import Editions, SchemaError, Store, StoredTable
from tracktill.cli import discover_commands
from tracktill.jobs.address_history import customer_address_history
from tracktill.jobs.branch_invoices import invoice_dump_load
from tracktill.jobs.corrections import invoice_change_merge, revenue_restatement
from tracktill.jobs.customer_profiles import customer_profile_refresh
from tracktill.jobs.database_load import store_database_load
from tracktill.jobs.ledger_close import sales_ledger_close
from tracktill.jobs.repairs import invoice_repair
from tracktill.jobs.report_run import REPORTS, store_report_run
from tracktill.sources.schemas import INVOICE_COLUMNS, TABLES

REPORT_SQL = {
    name: get_reference_sql(function)
    for name, function in discover_commands().items()
    if name in REPORTS
}


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def stored(spark, output, table_name):
    return StoredTable(spark, f"{output}/{table_name}").read()


def change(
    change_id,
    change_kind,
    changed_at,
    invoice_id,
    invoice_date="2020-01-01",
    country="USA",
    total="1.00",
):
    return (
        change_id,
        change_kind,
        changed_at,
        invoice_id,
        1,
        invoice_date,
        country,
        None,
        None,
        total,
    )


@pytest.mark.parametrize("job", [store_report_run, store_database_load])
def test_reports_invalid_columns_before_writing(spark, corner_shop, output, job):
    tables = {
        table: Store.open(spark, corner_shop).delivered(table) for table in TABLES
    }
    tables["album"] = tables["album"].drop("title")
    tables["invoice"] = tables["invoice"].withColumn(
        "total", col("total").cast("double")
    )
    with pytest.raises(
        SchemaError, match=r"invoice.total is double.*album.title is missing"
    ):
        job(spark, Store.from_frames(spark, **tables), output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("invoices", "message"),
    [
        ([invoice(1), invoice(1, total="2.00")], "rows that differ"),
        ([invoice(None)], "is null"),
    ],
)
def test_primary_key_violation_prevents_publishing(
    spark, corner_shop, make_store, output, invoices, message
):
    store_database_load(spark, corner_shop, output, "guarded")
    with pytest.raises(SchemaError, match=message):
        store_database_load(spark, make_store(invoice=invoices), output, "guarded")
    for store in (Store.from_catalog(spark, "guarded"), Store.from_load(spark, output)):
        for table in TABLES:
            assert (
                assert_matches_sql(store.delivered(table), corner_shop, f"FROM {table}")
                > 0
            )


def test_dump_load_assigns_status_to_each_csv_line(spark, make_store, output):
    # Synthetic records, most of them intentionally invalid.
    cases = [
        ("invoice_id,customer_id,invoice_date,a,b,c,total", "header"),
        ('"007",\\N,2020-02-29," A, ""B""",,"x\ny",-1.5', "loaded"),
        ("7,1,2020-01-01 23:59:59,USA,,,2", "repeat"),
        ('8,,,"' + 'long ""text"", ' * 50_000 + '",,,', "loaded"),
        (None, "malformed"),
        ("", "malformed"),
        ("9,,,,,", "malformed"),
        ("9,,,,,,,", "malformed"),
        ('9,,,"open,,,', "malformed"),
        ('9,,,a"b,,,', "malformed"),
        ('9,,,"a" ,,,', "malformed"),
        (",,,,,,", "bad_value"),
        (" 9,,,,,,", "bad_value"),
        ("٩,,,,,,", "bad_value"),
        ("1234567890123456789,,,,,,", "bad_value"),
        ("9,,2019-02-29,,,,", "bad_value"),
        ("9,,0000-01-01,,,,", "bad_value"),
        ("9,,2020-1-1,,,,", "bad_value"),
        ("9,,2020-01-01 24:00:00,,,,", "bad_value"),
        ("9,,2020-01-01 23:59:60,,,,", "bad_value"),
        ("9,,,,,,1.234", "bad_value"),
        ("9,,,,,,123456789", "bad_value"),
        ("9,,,,,,1.00\n", "bad_value"),
        ("9,,,,,,", "loaded"),
    ]
    dump = [(line_id, "shop.csv", text) for line_id, (text, _) in enumerate(cases)]
    store = make_store(invoice_dump=dump)
    invoice_dump_load(spark, store, output)
    result = invoice_dump_load(spark, store, output)
    assert format_rows(result.orderBy("dump_line_id"), "status") == [
        status for _, status in cases
    ]

    loaded = sorted(collect_rows(stored(spark, output, "invoice"), *INVOICE_COLUMNS))
    assert [row[0] for row in loaded] == [7, 8, 9]
    assert loaded[0] == (
        7,
        None,
        datetime(2020, 2, 29),
        ' A, "B"',
        None,
        "x\ny",
        Decimal("-1.5"),
    )
    assert loaded[1][3] == 'long "text", ' * 50_000
    assert sorted(collect_rows(stored(spark, output, "quarantine"))) == [
        (*row, status)
        for row, (_, status) in zip(dump, cases)
        if status not in ("loaded", "header")
    ]


def test_dump_load_appends_incrementally(spark, make_store, output):
    # Synthetic records; line 2 of each file is intentionally malformed.
    first = make_store(invoice_dump=[(1, "a.csv", "1,,,,,,1"), (2, "a.csv", None)])
    lines = ["1,,,,,,9", None, "2,,,,,,2"]
    second = make_store(
        invoice_dump=[(n, "b.csv", text) for n, text in enumerate(lines, 1)]
    )
    for dump in (first, second, first, second):
        result = invoice_dump_load(spark, dump, output)
    assert format_rows(result.orderBy("dump_line_id"), "status") == [
        "repeat",
        "malformed",
        "loaded",
    ]
    loaded = format_rows(
        stored(spark, output, "invoice"), "invoice_id", "total", "file_name"
    )
    assert sorted(loaded) == ["1 | 1.00 | a.csv", "2 | 2.00 | b.csv"]
    rejected = collect_rows(
        stored(spark, output, "quarantine"), "file_name", "dump_line_id"
    )
    assert sorted(rejected) == [("a.csv", 2), ("b.csv", 1), ("b.csv", 2)]


def test_correction_results_are_independent_of_batching(
    spark, messy, make_store, output
):
    tables = stores.messy()
    changes = random.Random(5).sample(
        tables["invoice_change"], len(tables["invoice_change"])
    )
    batches = [
        make_store(**tables | {"invoice_change": changes[offset::2]})
        for offset in (0, 1)
    ]
    invoice_change_merge(spark, batches[0], output)
    with stopped_before_commit("monthly_revenue", 2):
        revenue_restatement(spark, batches[1], output)

    for folder in (batches[0], messy):
        restated_df = revenue_restatement(spark, folder, output)
        assert_matches_sql(restated_df, messy, get_reference_sql(revenue_restatement))
    merged_df = invoice_change_merge(spark, batches[1], output)
    assert_matches_sql(merged_df, messy, get_reference_sql(invoice_change_merge))
    invalid_changes_sql = """SELECT DISTINCT change_id FROM invoice_change WHERE invoice_id IS NULL
        OR changed_at IS NULL OR IFNULL(change_kind, '') NOT IN ('upsert', 'delete')"""
    quarantined = collect_rows(stored(spark, output, "quarantine"), "change_id")
    assert_same_rows(quarantined, fetch_sql_rows(messy, invalid_changes_sql))


def test_stale_upsert_does_not_restore_deleted_invoice(spark, make_store, output):
    def make_store_with_change(*values):
        invoices = [invoice(1), invoice(2, country="Zet")]
        return make_store(invoice=invoices, invoice_change=[change(*values)])

    delete_batch = make_store_with_change(1, "delete", "2021-02-01", 2)
    with stopped_before_commit("invoice", 2):
        invoice_change_merge(spark, delete_batch, output)
    assert stored(spark, output, "invoice").filter("NOT deleted").count() == 2

    invoice_change_merge(spark, delete_batch, output)
    restated_df = revenue_restatement(
        spark, make_store_with_change(2, "upsert", "2021-01-01", 2), output
    )
    assert format_rows(restated_df) == ["2020-01-01 | Zet | 1 | 0 | 1.00 | 0.00"]
    assert format_rows(stored(spark, output, "monthly_revenue")) == [
        "2020-01-01 | USA | 1 | 1.00"
    ]


def test_profile_refresh_resumes_from_first_uncommitted_batch(spark, messy, output):
    profiles = StoredTable(spark, f"{output}/profiles")
    # Version 1 is the empty table, so this interrupts the second batch.
    with stopped_before_commit("profiles", 3):
        customer_profile_refresh(spark, messy, output)
    assert profiles.notes == {"batches": 1}
    for _ in range(2):
        result = customer_profile_refresh(spark, messy, output)
        assert_matches_sql(result, messy, get_reference_sql(customer_profile_refresh))
        assert (profiles.version, profiles.notes["batches"]) == (4, 3)


def test_profile_refresh_includes_new_invoices_with_any_batch_boundaries(
    spark, messy, make_store, output
):
    tables = stores.messy()
    early_invoices = [
        row for row in tables["invoice"] if row[-1] < datetime(2018, 6, 1)
    ]
    customer_profile_refresh(
        spark, make_store(**tables | {"invoice": early_invoices}), output
    )
    result = customer_profile_refresh(
        spark, messy, output, [date(2017, 1, 1), date(2019, 3, 3)]
    )
    assert_matches_sql(result, messy, get_reference_sql(customer_profile_refresh))


def test_profile_refresh_handles_random_splits_tied_timestamps_and_replays(
    spark, messy, make_store, output
):
    tables = stores.messy()
    invoices = random.Random(4).sample(tables["invoice"], len(tables["invoice"]))
    assert len({row[-1] for row in invoices}) < len({row[0] for row in invoices})
    exports = [
        make_store(**tables | {"invoice": invoices[offset::3]}) for offset in range(3)
    ]
    for export in exports:
        customer_profile_refresh(spark, export, output)
    files_before = list_data_files(output)
    result = customer_profile_refresh(spark, exports[1], output)
    assert list_data_files(output) == files_before
    assert_matches_sql(result, messy, get_reference_sql(customer_profile_refresh))


def test_returning_to_previous_address_opens_new_period(spark, make_store, output):
    sales = [
        (4, "01", "USA"),
        (2, "02", "USA"),
        (3, "02", "Zet"),
        (1, "03", "USA"),
        (5, "04", None),
    ]
    invoices = [
        invoice(invoice_id, when=f"2020-{month}-01", country=country)
        for invoice_id, month, country in sales
    ]
    customer_address_history(spark, make_store(invoice=invoices * 2), output)
    history = stored(spark, output, "address_history").orderBy("period_no")
    months = [F.month("valid_from"), F.month("valid_to")]
    expected = [("USA", 1, 2, 2), ("Zet", 2, 3, 1), ("USA", 3, None, 1)]
    assert collect_rows(history, "billing_country", *months, "invoices") == expected


def test_every_repair_is_logged(spark, make_store, output):
    store = make_store(
        store_customer=[
            (1, "Al", "Oak", "usa", None, "Alm"),
            (2, "AL", "oak", " USA", None, "Alm"),
        ],
        invoice=[
            invoice(1),
            invoice(2, customer=2, when=None, country=" ", total=None),
            invoice(3, country="usa "),
            invoice(4, total=None),
        ],
        invoice_line=[stores.make_invoice_line(1, 2, quantity=3)] * 2
        + [stores.make_invoice_line(2, 4), stores.make_invoice_line(3, 4, price=None)],
    )
    repaired_df = invoice_repair(spark, store, output)
    assert dict(collect_rows(repaired_df, "invoice_id", "repairs")) == {
        1: 0,
        2: 4,
        3: 1,
        4: 0,
    }
    assert sorted(format_rows(Editions(spark, output).read("change_log"))) == [
        "2 | billing_country |   | USA",
        "2 | customer_id | 2 | 1",
        "2 | invoice_date | None | 2020-01-01 00:00:00",
        "2 | total | None | 3.00",
        "3 | billing_country | usa  | USA",
    ]
    assert format_rows(Editions(spark, output).read("unresolved"), "invoice_id") == [
        "4"
    ]


def test_collation_ignores_case_and_accents_in_locations(
    spark, corner_shop, make_store, output
):
    tables = stores.corner_shop()
    tables["invoice"] = [
        (*row[:3], row[3].lower().replace("a", "á"), *row[4:]) if row[0] % 2 else row
        for row in tables["invoice"]
    ]
    store_report_run(spark, Store.open(spark, make_store(**tables)).collated(), output)

    def normalize_rows(rows):
        return [
            tuple(
                value.lower().replace("á", "a") if isinstance(value, str) else value
                for value in row
            )
            for row in rows
        ]

    for name, sql in REPORT_SQL.items():
        actual = collect_rows(stored(spark, output, name))
        assert_same_rows(
            normalize_rows(actual), normalize_rows(fetch_sql_rows(corner_shop, sql))
        )
