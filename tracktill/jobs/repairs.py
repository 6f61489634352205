"""Repair the invoice data quality issues found by the audits and log every change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    lower,
    nullif,
    size,
    struct,
    trim,
    when,
)

from tracktill.functions.money import MONEY_TYPE, line_revenue, money_sum
from tracktill.operators.joins import join_summary
from tracktill.operators.ranking import first_per_group
from tracktill.plans.quality import duplicate_accounts
from tracktill.scratch import Workspace, new_scratch_path
from tracktill.sources.editions import Editions
from tracktill.sources.schemas import TABLES
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

REPAIRABLE_COLUMNS = ["customer_id", "invoice_date", "billing_country", "total"]


def _trim_to_null(column: str) -> Column:
    return nullif(trim(column), lit(""))


def _compute_line_totals(store: Store) -> DataFrame:
    """Sum line revenue for invoices with a null total; the sum is null if any line's amount is."""
    null_total_ids = (
        store.delivered("invoice")
        .filter(isnull("total"))
        .select("invoice_id")
        .distinct()
    )
    lines = store.delivered("invoice_line").join(
        null_total_ids, "invoice_id", "left_semi"
    )
    has_all_amounts = count(line_revenue()) == count("*")
    return (
        store.without_repeats("invoice_line", lines)
        .groupBy("invoice_id")
        .agg(when(has_all_amounts, money_sum(line_revenue())).alias("line_total"))
    )


def _fill_missing_values(store: Store) -> DataFrame:
    """Fill missing values and merge duplicate accounts, keeping the original values in ``old``."""
    account_mapping = duplicate_accounts(store.spark, store).drop("group_size")
    customers = store.customers("country").join(account_mapping, "customer_id", "left")
    invoices = store.whole("invoice").join(
        _compute_line_totals(store), "invoice_id", "left"
    )
    repair_exprs = {
        "old": struct(*REPAIRABLE_COLUMNS),
        "customer_id": coalesce("main_customer_id", "customer_id"),
        "invoice_date": coalesce("invoice_date", "booked_at"),
        "billing_country": coalesce(
            _trim_to_null("billing_country"), _trim_to_null("country")
        ),
        "total": coalesce("total", "line_total").cast(MONEY_TYPE),
    }
    joined = join_summary(invoices, customers, "customer_id", "left")
    return joined.withColumns(repair_exprs).select(*TABLES["invoice"].names, "old")


def _standardise_spellings(invoices: DataFrame) -> DataFrame:
    keyed = invoices.withColumn("lowered", lower("billing_country"))
    counts = keyed.groupBy("lowered", "billing_country").count()
    canonical = first_per_group(counts, ["lowered"], [desc("count"), "billing_country"])
    standardised = join_summary(
        keyed.drop("billing_country"), canonical, "lowered", "left"
    )
    return standardised.select(*invoices.columns)


def _build_change_log() -> Column:
    entries = [
        when(
            ~col(name).eqNullSafe(col(f"old.{name}")),
            struct(
                lit(name).alias("column_name"),
                col(f"old.{name}").cast("string").alias("old_value"),
                col(name).cast("string").alias("new_value"),
            ),
        )
        for name in REPAIRABLE_COLUMNS
    ]
    return array_compact(array(*entries))


def invoice_repair(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write repaired invoices and return each invoice's four repairable columns and repair count.

    Duplicate accounts are mapped to their main account. A missing date is filled from the booking
    time, a missing total from the sum of the lines if all have an amount, and a missing country
    from the customer. Countries are trimmed, and case variants take the most frequent spelling.

    One edition contains ``invoice``, a ``change_log`` of old and new values, and the ``unresolved``
    invoices that still have a null customer, country or total.
    """
    editions = Editions(spark, output or new_scratch_path(spark, "repairs"))
    with Workspace(spark) as workspace, editions.new() as edition_dir:
        filled = workspace.keep(_fill_missing_values(Store.open(spark, source)))
        repaired = workspace.keep(
            _standardise_spellings(filled)
            .withColumn("changes", _build_change_log())
            .drop("old")
        )
        invoices = repaired.withColumn("repairs", size("changes").cast("bigint")).drop(
            "changes"
        )
        is_unresolved = (
            isnull("customer_id") | isnull("billing_country") | isnull("total")
        )
        tables = {
            "invoice": invoices,
            "change_log": repaired.select("invoice_id", inline("changes")),
            "unresolved": invoices.filter(is_unresolved),
        }
        for name, df in tables.items():
            StoredTable(spark, f"{edition_dir}/{name}").replace(df)
    return editions.read("invoice").select("invoice_id", *REPAIRABLE_COLUMNS, "repairs")
