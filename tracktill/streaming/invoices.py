"""Streaming jobs that consume invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
    when,
)

from tracktill.defaults import AS_OF, INACTIVE_DAYS
from tracktill.functions.dates import to_day, days_until, month_start
from tracktill.functions.money import money_sum, money_sum_or_zero
from tracktill.operators.changes import merge_periods
from tracktill.plans.segments import activity_status
from tracktill.scratch import new_scratch_path
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable
from tracktill.streaming.ranged_table import RangePartitionedTable
from tracktill.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    is_batch_uncommitted,
    run_streams,
    upsert_updates,
)

PURCHASE_SESSIONS_SCHEMA = """customer_id bigint, first_day date, last_day date, invoices bigint,
    revenue decimal(20,2), came_back boolean"""


def _deduplicate_invoices(invoices: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        invoices.select("invoice_id", "invoice_date", "total", *columns), "invoice_id"
    )


def stream_invoice_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_month: int = 4,
) -> DataFrame:
    """Ingest deduplicated invoices into ``invoice``, partitioned by month, and return that table.

    Invoices with a null customer, date or total are deduplicated and written to ``quarantine``
    instead. A batch adds at most ``files_per_month`` files to a partition, each from its own task;
    increase it for a large backfill.
    """
    output = output or new_scratch_path(spark, "ingest")
    invoices = Store.open(spark, source).stream("invoice")
    is_valid = isnotnull("customer_id") & isnotnull("invoice_date") & isnotnull("total")
    accepted = deduplicate_stream(invoices.filter(is_valid), "invoice_id")
    accepted = accepted.withColumn("invoice_month", month_start("invoice_date"))
    accepted = accepted.repartition(
        "invoice_month", pmod(F.hash("invoice_id"), files_per_month)
    )
    rejected = deduplicate_stream(invoices.filter(~is_valid), "invoice_id")

    def build_writer(table_name: str, df: DataFrame):
        return df.writeStream.format("parquet").option("path", f"{output}/{table_name}")

    run_streams(
        spark,
        output,
        every,
        invoice=build_writer("invoice", accepted).partitionBy("invoice_month"),
        quarantine=build_writer("quarantine", rejected),
    )
    return spark.read.schema(accepted.schema).parquet(f"{output}/invoice")


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    late_after_hours: int = 7 * 24,
) -> DataFrame:
    """Maintain invoice counts and revenue per sale date and country, split by late booking."""
    output = output or new_scratch_path(spark, "daily-revenue")
    table = StoredTable(
        spark, f"{output}/daily_revenue", key=["sale_day", "billing_country"]
    )
    invoices = (
        Store.open(spark, source).stream("invoice").filter(isnotnull("invoice_date"))
    )
    late_threshold = make_dt_interval(hours=lit(late_after_hours))
    is_late = col("booked_at") > col("invoice_date") + late_threshold
    totals = (
        _deduplicate_invoices(invoices, "billing_country", "booked_at")
        .groupBy(to_day("invoice_date").alias("sale_day"), "billing_country")
        .agg(
            count_if(~is_late).alias("on_time_invoices"),
            money_sum_or_zero(when(~is_late, col("total"))).alias("on_time_revenue"),
            count_if(is_late).alias("late_invoices"),
            money_sum_or_zero(when(is_late, col("total"))).alias("late_revenue"),
        )
    )
    upsert_updates(totals, table, output, every)
    return table.read()


def stream_customer_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    as_of: date = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Maintain each customer's purchase count, invoiced spend and last purchase date.

    Activity status is computed at read time, since a customer becomes inactive without new input.
    """
    output = output or new_scratch_path(spark, "customer-activity")
    table = StoredTable(spark, f"{output}/customer_activity", key=["customer_id"])
    invoices = (
        Store.open(spark, source).stream("invoice").filter(isnotnull("customer_id"))
    )
    customer_totals = (
        _deduplicate_invoices(invoices, "customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_purchases"),
            money_sum("total").alias("total_spent"),
            F.max("invoice_date").alias("last_purchase_date"),
        )
    )
    upsert_updates(customer_totals, table, output, every)
    status = activity_status(days_until("last_purchase_date", as_of), inactive_days)
    return table.read().withColumn("activity_status", status)


def stream_purchase_spells(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    inactive_days: int = INACTIVE_DAYS,
    ids_per_range: int = 100_000,
) -> DataFrame:
    """Sessionize each customer's purchases, splitting on gaps longer than ``inactive_days``.

    New purchases are merged with the customer's existing sessions, so a late invoice can extend a
    session or merge two. ``came_back`` flags every session after a customer's first. A batch reads
    and rewrites only the partitions containing its customers (``ids_per_range`` customer IDs each).
    """
    output = output or new_scratch_path(spark, "purchase-spells")
    sessions = RangePartitionedTable(
        spark,
        f"{output}/spells",
        PURCHASE_SESSIONS_SCHEMA,
        "customer_id",
        ids_per_range,
    )

    def process_batch(invoices: DataFrame, batch_id: int) -> None:
        if not is_batch_uncommitted(sessions, batch_id):
            return
        # Pre-aggregate to limit skew: even the busiest customer has at most one row per day.
        daily_totals = (
            invoices.groupBy("customer_id", to_day("invoice_date").alias("first_day"))
            .agg(
                count("*").alias("invoices"),
                money_sum_or_zero("total").alias("revenue"),
            )
            .withColumn("last_day", col("first_day"))
        )
        affected_ranges = sessions.ranges_of(invoices)
        periods = (
            sessions.read(affected_ranges).drop("came_back").unionByName(daily_totals)
        )
        merged = merge_periods(periods, "customer_id", inactive_days)
        sessions.replace(
            affected_ranges,
            merged.withColumn("came_back", col("period_no") > 1),
            batch=batch_id,
        )

    stream = Store.open(spark, source).stream("invoice")
    valid_invoices = stream.filter(isnotnull("customer_id") & isnotnull("invoice_date"))
    for_each_batch(
        _deduplicate_invoices(valid_invoices, "customer_id"),
        process_batch,
        output,
        every,
    )
    return sessions.read()
