"""Maintain a table of customer purchase profiles with incremental batch updates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tracktill.functions.dates import midnight
from tracktill.functions.money import money_sum, ratio
from tracktill.plans.stages import get_purchases
from tracktill.scratch import Workspace, new_scratch_path
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

BATCH_ENDS = (date(2020, 1, 1), date(2020, 12, 1))

# Store average basket size as a sum and a count so batches merge without rereading older invoices.
PROFILE_SCHEMA = """customer_id bigint, total_purchases bigint, total_spent decimal(20,2),
    first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, lines bigint,
    baskets bigint"""
NON_ADDITIVE_AGGREGATES = {"first_purchase_date": F.min, "last_purchase_date": F.max}

JOURNAL_SCHEMA = """invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, total decimal(10,2),
    n_lines bigint, batch bigint"""


def _record_new_invoices(
    store: Store, journal: StoredTable, batch_ends: Sequence[date]
) -> None:
    """Append invoices not yet in the journal, assigning new batch ids by booking time."""
    cutoffs = sorted(set(batch_ends))
    last_batch_id = journal.notes.get("batches", 0)
    past_cutoff_flags = [
        (col("booked_at") >= midnight(cutoff)).cast("int") for cutoff in cutoffs
    ]
    batch_id = sum(past_cutoff_flags, lit(last_batch_id + 1))
    invoices = store.invoices("customer_id", "invoice_date", "total", "booked_at")
    with Workspace(store.spark) as workspace:
        new_invoices, metrics = workspace.keep_and_measure(
            invoices.dropna(subset="customer_id").join(
                journal.read(), "invoice_id", "left_anti"
            ),
            low=F.min("invoice_id"),
            high=F.max("invoice_id"),
            batches=F.max(batch_id),
        )
        if metrics["batches"]:
            # Filter on the id range so the scan skips files that contain only older invoice lines.
            in_range = col("invoice_id").between(metrics["low"], metrics["high"])
            lines = store.delivered("invoice_line").filter(in_range)
            new_purchases = get_purchases(
                store.with_tables(invoice=new_invoices, invoice_line=lines), "booked_at"
            )
            journal.append(
                new_purchases.withColumn("batch", batch_id), batches=metrics["batches"]
            )


def _apply_missing_batches(journal: StoredTable, profiles: StoredTable) -> None:
    for batch_id in range(
        profiles.notes.get("batches", 0) + 1, journal.notes.get("batches", 0) + 1
    ):
        invoices = journal.read().filter(col("batch") == batch_id)
        if not invoices.isEmpty():
            increments = invoices.groupBy("customer_id").agg(
                count("*").alias("total_purchases"),
                money_sum("total").alias("total_spent"),
                F.min("invoice_date").alias("first_purchase_date"),
                F.max("invoice_date").alias("last_purchase_date"),
                F.sum("n_lines").alias("lines"),
                count("n_lines").alias("baskets"),
            )
            profiles.accumulate(increments, NON_ADDITIVE_AGGREGATES, batches=batch_id)


def customer_profile_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_ends: Sequence[date] = BATCH_ENDS,
) -> DataFrame:
    """Merge new invoices into the stored profiles and return all profiles.

    New invoices are detected by id, regardless of booking time, and must arrive with their lines.
    They are first appended to a ``journal``, batched by ``booked_at``: one batch before each cutoff
    in ``batch_ends`` and one for the remainder. Each batch id is then committed atomically with its
    profile updates, so a rerun resumes at the first unapplied batch and exports may overlap.
    """
    output = output or new_scratch_path(spark, "profiles")
    profiles = StoredTable(spark, f"{output}/profiles", key=["customer_id"])
    profiles.create(PROFILE_SCHEMA)
    journal = StoredTable(spark, f"{output}/journal")
    journal.create(JOURNAL_SCHEMA)
    _record_new_invoices(Store.open(spark, source), journal, batch_ends)
    _apply_missing_batches(journal, profiles)
    avg_basket_size = ratio("lines", "baskets")
    return (
        profiles.read()
        .withColumn("average_basket_size", avg_basket_size)
        .drop("lines", "baskets")
    )
