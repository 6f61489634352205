"""Lookups that filter rows and derive columns."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from tracktill.defaults import AS_OF, CHURN_MONTHS, HOME_COUNTRY
from tracktill.functions.dates import Lookback, to_day, days_between, midnight
from tracktill.functions.money import MONEY_TYPE, line_revenue, percent, ratio
from tracktill.plans.stages import get_customers_with_names
from tracktill.sources.store import Source, Store

MS_PER_MINUTE = 60_000


def all_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated invoices with all columns."""
    return Store.open(spark, source).whole("invoice")


def line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity and revenue of each invoice line."""
    lines = Store.open(spark, source).lines("invoice_id", "unit_price", "quantity")
    return lines.select(
        "invoice_line_id",
        "invoice_id",
        col("quantity").alias("units"),
        line_revenue().cast(MONEY_TYPE).alias("amount"),
    )


def large_foreign_invoices(
    spark: SparkSession,
    source: Source,
    min_total: Decimal = Decimal(10),
    country: str = HOME_COUNTRY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return invoices of at least ``min_total`` billed outside ``country`` before ``as_of``."""
    return (
        Store.open(spark, source)
        .invoices("invoice_date", "billing_country", "total")
        .filter(col("total") >= min_total)
        .filter(col("billing_country") != country)
        .filter(col("invoice_date") < midnight(as_of))
    )


def unpaid_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice lines for free, cancelled or returned tracks."""
    lines = Store.open(spark, source).whole("invoice_line")
    is_unpaid = (col("unit_price") == 0) | (col("quantity") <= 0)
    return lines.filter(is_unpaid & isnotnull("track_id"))


def anonymous_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices with a null ``customer_id``."""
    invoices = Store.open(spark, source).invoices(
        "customer_id", "invoice_date", "total"
    )
    return invoices.filter(isnull("customer_id")).drop("customer_id")


def recent_invoices(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return invoices from the last ``months``, with both bounds inclusive."""
    invoices = Store.open(spark, source).invoices(
        "customer_id", "invoice_date", "total"
    )
    return invoices.filter(Lookback(as_of, months).recent)


def track_length_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each track as short (under three minutes), regular (under six), long or unknown."""
    duration_ms = col("milliseconds")
    length_class = (
        when(duration_ms.isNull(), "unknown")
        .when(duration_ms < 3 * MS_PER_MINUTE, "short")
        .when(duration_ms < 6 * MS_PER_MINUTE, "regular")
        .otherwise("long")
    )
    return (
        Store.open(spark, source)
        .tracks("milliseconds")
        .withColumn("length_class", length_class)
    )


def track_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each track's duration in minutes, to two decimal places."""
    tracks = Store.open(spark, source).tracks("milliseconds")
    return tracks.select(
        "track_id", ratio("milliseconds", lit(MS_PER_MINUTE)).alias("minutes")
    )


def customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's full name, or null if any part of it is missing."""
    return get_customers_with_names(Store.open(spark, source))


def billing_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Every invoice's billing place ready for print, with gaps shown as ``Not Available``."""
    address_cols = ["billing_country", "billing_state", "billing_city"]
    filled_cols = {
        column: coalesce(column, lit("Not Available")) for column in address_cols
    }
    return Store.open(spark, source).invoices(*address_cols).withColumns(filled_cols)


def line_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice lines sold below list price, with the discount amount and percentage."""
    store = Store.open(spark, source)
    unit_discount = col("list_price") - col("unit_price")
    list_prices = store.tracks("unit_price").withColumnRenamed(
        "unit_price", "list_price"
    )
    priced_lines = store.delivered("invoice_line").join(
        store.lookup(list_prices), "track_id"
    )
    return store.without_repeats(
        "invoice_line", priced_lines.filter(unit_discount > 0)
    ).select(
        "invoice_line_id",
        (unit_discount * col("quantity")).cast(MONEY_TYPE).alias("forgone"),
        percent(unit_discount, "list_price").alias("discount_percent"),
    )


def booking_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar days between ``invoice_date`` and ``booked_at`` for each invoice."""
    invoices = Store.open(spark, source).invoices("invoice_date", "booked_at")
    return invoices.select(
        "invoice_id", days_between("invoice_date", "booked_at").alias("days")
    )


def lookback_starts(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return each distinct sale date with the start date of its churn lookback window."""
    invoices = (
        Store.open(spark, source).delivered("invoice").filter(isnotnull("invoice_date"))
    )
    sale_days = invoices.select(to_day("invoice_date").alias("sale_day")).distinct()
    return sale_days.withColumn("lookback_start", add_months("sale_day", -months))
