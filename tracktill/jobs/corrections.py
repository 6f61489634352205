"""Apply the invoice change feed and restate the affected monthly revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from tracktill.functions.dates import month_start
from tracktill.functions.money import money_sum_or_zero
from tracktill.operators.changes import get_latest_changes
from tracktill.operators.joins import union_all
from tracktill.scratch import materialize, new_scratch_path
from tracktill.sources.schemas import INVOICE_COLUMNS
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]
MONTH_COUNTRY_KEY = ["invoice_month", "billing_country"]


def _get_or_create_ledger(store: Store, output: str) -> StoredTable:
    """Return the job's invoice table, initializing it from the export if it does not exist.

    Each row records the last change applied to it, and deleted invoices are kept as tombstones.
    This lets any later run detect stale, out-of-order changes.
    """
    ledger = StoredTable(store.spark, f"{output}/invoice", key=["invoice_id"])
    if not ledger.exists:
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
        ledger.replace(
            store.invoices(*INVOICE_COLUMNS[1:]).withColumns(initial_metadata)
        )
    return ledger


def validate_changes(store: Store) -> DataFrame:
    """Return all changes, including duplicates, with a rejection ``reason`` (null if valid)."""
    reason = (
        when(isnull("invoice_id"), "no_invoice_id")
        .when(isnull("changed_at"), "no_time")
        .when(col("change_kind").isin("upsert", "delete"), None)
        .otherwise("unknown_kind")
    )
    return store.delivered("invoice_change").withColumn("reason", reason)


def _merge_changes(store: Store, output: str) -> StoredTable:
    ledger = _get_or_create_ledger(store, output)
    changes = validate_changes(store)
    quarantine = StoredTable(store.spark, f"{output}/quarantine", key=["change_id"])
    quarantine.upsert(changes.filter(isnotnull("reason")).distinct())

    valid_changes = changes.filter(isnull("reason")).select(
        *INVOICE_COLUMNS,
        *CHANGE_ORDER_COLUMNS,
        (col("change_kind") == "delete").alias("deleted"),
    )
    ledger.upsert(
        get_latest_changes(
            valid_changes, ledger.read(), "invoice_id", CHANGE_ORDER_COLUMNS
        )
    )
    return ledger


def _get_active_invoices(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.filter(~col("deleted")).select(*INVOICE_COLUMNS)


def invoice_change_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the job's invoice table and return the active invoices.

    The latest ``upsert`` or ``delete`` per invoice applies, regardless of run or arrival order.
    Only changed invoices are written. Invalid changes go to ``quarantine`` with a ``reason``.
    """
    output = output or new_scratch_path(spark, "corrections")
    return _get_active_invoices(
        _merge_changes(Store.open(spark, source), output).read()
    )


def _compute_revenue_deltas(ledger_df: DataFrame, sign: int) -> DataFrame:
    """Return each active invoice's delta to its monthly totals; ``sign=-1`` retracts it."""
    return _get_active_invoices(ledger_df).select(
        month_start("invoice_date").alias("invoice_month"),
        "billing_country",
        lit(sign).alias("invoices"),
        (col("total") * sign).alias("revenue"),
    )


def _aggregate_monthly_totals(*dfs: DataFrame) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*MONTH_COUNTRY_KEY)
        .agg(
            F.sum("invoices").alias("invoices"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
        .filter(col("invoices") > 0)
    )


def _refresh_totals(totals: StoredTable, ledger: StoredTable) -> None:
    """Incrementally update ``totals`` from its last processed ledger version to the latest."""
    if not totals.exists:
        totals.replace(
            _aggregate_monthly_totals(_compute_revenue_deltas(ledger.read(1), 1)),
            ledger_version=1,
        )
    latest_version = ledger.version
    previous = ledger.read(totals.notes["ledger_version"])
    current = ledger.read(latest_version)
    is_corrected = isnotnull("change_id")
    changed = materialize(
        current.filter(is_corrected).join(
            previous.filter(is_corrected), "change_id", "left_anti"
        )
    )
    replaced = previous.join(changed, "invoice_id", "left_semi")
    restated = _aggregate_monthly_totals(
        totals.read(),
        _compute_revenue_deltas(replaced, -1),
        _compute_revenue_deltas(changed, 1),
    )
    totals.replace(restated, ledger_version=latest_version)


def revenue_restatement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change feed, update the ``monthly_revenue`` table and return the restated totals.

    The result lists each month and country whose invoice count or revenue differs from its
    original value, before any corrections.
    """
    output = output or new_scratch_path(spark, "corrections")
    totals = StoredTable(spark, f"{output}/monthly_revenue")
    _refresh_totals(totals, _merge_changes(Store.open(spark, source), output))

    before = totals.read(1).toDF(
        *MONTH_COUNTRY_KEY, "invoices_before", "revenue_before"
    )
    after = totals.read().toDF(*MONTH_COUNTRY_KEY, "invoices_after", "revenue_after")
    count_columns = ["invoices_before", "invoices_after"]
    revenue_columns = ["revenue_before", "revenue_after"]
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*MONTH_COUNTRY_KEY)
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            *[money_sum_or_zero(name).alias(name) for name in revenue_columns],
        )
        .filter("invoices_before != invoices_after OR revenue_before != revenue_after")
    )
