"""Tests for how Store exposes tables to reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import format_rows
from tracktill import Store
from tracktill.session import run_concurrently
from tracktill.sources.schemas import TABLES
from tracktill.sources.store import shared_stage


def test_create_views_registers_all_tables(spark, messy):
    session = spark.newSession()
    Store.open(session, messy).create_views()
    assert {table.name for table in session.catalog.listTables()} == set(TABLES)
    assert format_rows(session.sql("SELECT COUNT(*) FROM invoice")) == ["260"]


def test_shared_stage_is_built_once_for_concurrent_reports(spark, corner_shop):
    build_calls = []

    @shared_stage
    def invoice_ids(store):
        build_calls.append(store)
        return store.invoices()

    store = Store.open(spark, corner_shop).sharing_stages()
    assert (
        run_concurrently(spark, lambda _: invoice_ids(store).count(), range(4))
        == [10] * 4
    )
    assert len(build_calls) == 1
