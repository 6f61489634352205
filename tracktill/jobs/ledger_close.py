"""Consolidate sales from all sources into one ledger and build its downstream reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from tracktill.defaults import AS_OF
from tracktill.functions.money import MONEY_TYPE, money_sum_or_zero
from tracktill.jobs.branch_invoices import validate_dump_lines, rejected_lines
from tracktill.jobs.corrections import CHANGE_ORDER_COLUMNS, validate_changes
from tracktill.operators.changes import get_latest_changes
from tracktill.operators.joins import hint_shuffle_hash, null_safe_join, union_all
from tracktill.plans import churn, geography
from tracktill.scratch import Workspace, new_scratch_path
from tracktill.session import run_concurrently
from tracktill.sources.editions import Editions
from tracktill.sources.schemas import INVOICE_COLUMNS
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

COUNT_COLUMNS_BY_SOURCE = {
    "store": "store_invoices",
    "branch": "branch_invoices",
    "correction": "corrected_invoices",
}


def _build_ledger(
    store: Store, lines: DataFrame, changes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge store invoices with the branch and change feeds, using hash joins to avoid a sort."""

    def with_source(df: DataFrame, source: str) -> DataFrame:
        return df.select(*INVOICE_COLUMNS, lit(source).alias("source"))

    store_invoices = store.invoices(*INVOICE_COLUMNS[1:])
    loaded = workspace.keep(
        lines.filter(col("status") == "loaded").select(*INVOICE_COLUMNS)
    )
    matched = store.delivered("invoice").join(
        hint_shuffle_hash(loaded), "invoice_id", "left_semi"
    )
    branch_only = loaded.join(
        workspace.keep(matched.select("invoice_id").distinct()),
        "invoice_id",
        "left_anti",
    )
    valid_changes = changes.filter(isnull("reason"))
    latest_changes = workspace.keep(
        get_latest_changes(valid_changes, None, "invoice_id", CHANGE_ORDER_COLUMNS)
    )
    return (
        union_all(
            [with_source(store_invoices, "store"), with_source(branch_only, "branch")]
        )
        .join(hint_shuffle_hash(latest_changes), "invoice_id", "left_anti")
        .unionByName(
            with_source(
                latest_changes.filter(col("change_kind") == "upsert"), "correction"
            )
        )
    )


def _build_reports(
    spark: SparkSession, ledger: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    ledger_store = Store(spark, {"invoice": ledger}.__getitem__, repeats=False)
    return {
        "revenue_by_location": geography.revenue_by_location(spark, ledger_store),
        "monthly_revenue_trend": geography.monthly_revenue_trend(spark, ledger_store),
        "churn_rate": churn.churn_rate(spark, ledger_store, as_of),
        "regional_churn": churn.regional_churn(spark, ledger_store, as_of),
    }


def _build_summary(
    store: Store, ledger: DataFrame, regional_churn: DataFrame
) -> DataFrame:
    exported = store.invoices("billing_country", "total").withColumnRenamed(
        "total", "exported"
    )
    revenue = money_sum_or_zero("total")
    country_totals = (
        ledger.unionByName(exported, allowMissingColumns=True)
        .groupBy("billing_country")
        .agg(
            *[
                count_if(col("source") == source).alias(name)
                for source, name in COUNT_COLUMNS_BY_SOURCE.items()
            ],
            revenue.alias("total_revenue"),
            (revenue - money_sum_or_zero("exported"))
            .cast(MONEY_TYPE)
            .alias("revenue_change"),
        )
    )
    churn_rates = regional_churn.select("billing_country", "churn_rate")
    return null_safe_join(country_totals, churn_rates, ["billing_country"], "left")


def sales_ledger_close(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Close the ledger and return counts by source, revenue, revenue change and churn per country.

    The ``ledger`` combines store invoices, branch-only invoices and the latest corrections to both.
    It is committed in one edition with its revenue and churn reports, ``rejected_lines`` and
    ``unusable_changes``, so an interrupted run never leaves them inconsistent.
    """
    store = Store.open(spark, source)
    editions = Editions(spark, output or new_scratch_path(spark, "ledger"))
    with Workspace(spark) as workspace, editions.new() as edition_dir:
        lines = validate_dump_lines(store, workspace)
        changes = validate_changes(store)
        ledger = StoredTable(spark, f"{edition_dir}/ledger")
        ledger.replace(_build_ledger(store, lines, changes, workspace))
        tables = _build_reports(spark, ledger.read(), as_of) | {
            "rejected_lines": rejected_lines(lines),
            "unusable_changes": changes.filter(isnotnull("reason")).distinct(),
        }

        def write_table(name: str) -> None:
            StoredTable(spark, f"{edition_dir}/{name}").replace(tables[name])

        run_concurrently(spark, write_table, tables)
    return _build_summary(
        store, editions.read("ledger"), editions.read("regional_churn")
    )
