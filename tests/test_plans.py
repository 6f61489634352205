"""Tests for the physical plan properties that determine whether a report scales."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, max_by, when

from tests.comparison import get_query_plan
from tests.stores import make_invoice_line
from tracktill import Store, scratch
from tracktill.jobs.database_load import store_database_load
from tracktill.operators import joins
from tracktill.plans.stages import track_sales
from tracktill.session import JOIN_SETTINGS, tune_joins


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and lower the skew threshold to a few kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": 40,
        }
    )


def make_skewed_df(spark, key: str):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997)
    return spark.range(0, 90_000, 1, 6).withColumn(key, skewed_key)


def test_line_join_and_deduplication_share_one_shuffle(spark, corner_shop):
    plan = get_query_plan(track_sales(Store.open(spark, corner_shop)))
    assert not re.search(r"Exchange hashpartitioning\([^)]*invoice_line_id", plan)


def test_skew_join_splits_hot_invoice_key(spark, as_if_large):
    lines_df = make_skewed_df(spark, "invoice_id").selectExpr(
        "*",
        "id AS invoice_line_id",
        "id % 7 AS track_id",
        "0.5 AS unit_price",
        "1 AS quantity",
    )
    invoices_df = spark.range(997).selectExpr(
        "id AS invoice_id", "STRING(id % 2) AS billing_country"
    )
    result_df = track_sales(
        Store.from_frames(spark, invoice=invoices_df, invoice_line=lines_df)
    )
    assert sum(row.units for row in result_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(result_df)


def test_bucketed_load_rejects_skewed_invoice_key(spark, make_store, output):
    store = make_store(
        invoice_line=[
            make_invoice_line(line_id, max(line_id, 30)) for line_id in range(90)
        ]
    )
    with pytest.raises(
        ValueError, match="31 of the 90 lines; ask for at most 2 buckets"
    ):
        store_database_load(spark, store, output, "lopsided", buckets=4)
    assert not spark.catalog.databaseExists("lopsided")


def test_bucket_skew_check_ignores_null_invoice_ids(spark, make_store, output):
    store = make_store(
        invoice_line=[make_invoice_line(n, n if n > 30 else None) for n in range(90)]
    )
    store_database_load(spark, store, output, "gappy", buckets=4)
    assert any(
        column.isBucket for column in spark.catalog.listColumns("gappy.invoice_line")
    )


def test_join_summary_splits_hot_key(spark, as_if_large):
    df = make_skewed_df(spark, "key")
    joined_df = joins.join_summary(df, df.groupBy("key").count(), "key")
    result_df = joined_df.agg(max_by("count", "id"))
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_broadcast_if_small_respects_row_limit(spark, as_if_large):
    df = spark.range(10)
    for row_count, expect_broadcast in (
        (10, True),
        (joins.MAX_BROADCAST_ROWS + 1, False),
    ):
        plan = get_query_plan(df.join(joins.broadcast_if_small(df, row_count), "id"))
        assert ("Broadcast" in plan) == expect_broadcast


def test_tune_joins_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tune_joins(session)
    assert [session.conf.get(key, None) for key in JOIN_SETTINGS] == [
        "true",
        "-1",
        None,
        "64m",
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
