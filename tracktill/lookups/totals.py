"""Aggregate lookups: counts, sums and averages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull

from tracktill.defaults import TENURE_CUTOFF
from tracktill.functions.dates import midnight
from tracktill.functions.money import exact_mean, line_revenue, money_sum, percent
from tracktill.functions.text import full_name
from tracktill.operators.joins import join_summary
from tracktill.plans.stages import invoiced_revenue
from tracktill.sources.store import Source, Store


def store_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the customer, invoice and track counts."""
    store = Store.open(spark, source)
    tables = {
        "customers": store.customers(),
        "invoices": store.invoices(),
        "tracks": store.tracks(),
    }
    return spark.range(1).select(
        *[df.agg(count("*")).scalar().alias(name) for name, df in tables.items()]
    )


def invoice_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the invoice count, total revenue and highest invoice total."""
    invoices = Store.open(spark, source).invoices("total")
    return invoices.agg(
        count("*").alias("invoices"),
        money_sum("total").alias("revenue"),
        F.max("total").alias("highest"),
    )


def invoices_around_cutoff(
    spark: SparkSession, source: Source, cutoff: date = TENURE_CUTOFF
) -> DataFrame:
    """Return a single row counting invoices before, exactly at and after 00:00 on ``cutoff``."""
    invoices = Store.open(spark, source).invoices("invoice_date")
    invoice_date = col("invoice_date")
    cutoff_ts = midnight(cutoff)
    return invoices.agg(
        count_if(invoice_date < cutoff_ts).alias("before_cutoff"),
        count_if(invoice_date == cutoff_ts).alias("at_cutoff"),
        count_if(invoice_date > cutoff_ts).alias("after_cutoff"),
    )


def country_revenue_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each billing country's invoiced revenue and its percentage of global revenue."""
    store = Store.open(spark, source)
    return (
        store.invoices("billing_country", "total")
        .groupBy("billing_country")
        .agg(money_sum("total").alias("revenue"))
        .withColumn("world", invoiced_revenue(store, None))
        .select(
            "billing_country",
            "revenue",
            percent("revenue", "world").alias("percentage"),
        )
    )


def above_average_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose spend in a billing country exceeds its mean spend per customer."""
    customer_spend = (
        Store.open(spark, source)
        .invoices("billing_country", "customer_id", "total")
        .filter(isnotnull("customer_id") & isnotnull("billing_country"))
        .groupBy("billing_country", "customer_id")
        .agg(money_sum("total").alias("total_spent"))
    )
    country_means = customer_spend.groupBy("billing_country").agg(
        exact_mean("total_spent").alias("country_mean")
    )
    spend_with_mean = join_summary(customer_spend, country_means, "billing_country")
    return spend_with_mean.filter(col("total_spent") > col("country_mean"))


def catalogue_by_genre_and_format(spark: SparkSession, source: Source) -> DataFrame:
    """Count tracks per genre and media type, keeping null keys as separate groups."""
    tracks = Store.open(spark, source).tracks("genre_id", "media_type_id")
    return tracks.groupBy("genre_id", "media_type_id").agg(count("*").alias("tracks"))


def customers_per_name(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per full name."""
    customers = Store.open(spark, source).customers("first_name", "last_name")
    return customers.groupBy(full_name().alias("full_name")).agg(
        count("*").alias("customers")
    )


def album_track_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count tracks per album. Titles are joined last to keep text out of the shuffle."""
    store = Store.open(spark, source)
    counts = (
        store.tracks("album_id").groupBy("album_id").agg(count("*").alias("tracks"))
    )
    return store.albums("title").join(counts, "album_id")


def composer_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count all tracks and tracks with a non-null composer per genre."""
    tracks = Store.open(spark, source).tracks("genre_id", "composer")
    return tracks.groupBy("genre_id").agg(
        count("*").alias("tracks"), count("composer").alias("with_composer")
    )


def market_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact distinct counts of customers and cities per billing country."""
    invoices = Store.open(spark, source).delivered("invoice")
    return invoices.groupBy("billing_country").agg(
        count_distinct("customer_id").alias("buyers"),
        count_distinct("billing_city").alias("cities"),
    )


def track_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum invoice line units and revenue per track ID."""
    lines = Store.open(spark, source).lines("track_id", "unit_price", "quantity")
    return lines.groupBy("track_id").agg(
        F.sum("quantity").alias("units"), money_sum(line_revenue()).alias("revenue")
    )


def mean_invoice_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean invoice total per billing country, ignoring null totals."""
    invoices = Store.open(spark, source).invoices("billing_country", "total")
    return invoices.groupBy("billing_country").agg(
        exact_mean("total").alias("mean_total")
    )


def first_and_last_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's first and last invoice timestamps."""
    invoices = Store.open(spark, source).delivered("invoice")
    return invoices.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def frequent_buyers(
    spark: SparkSession, source: Source, min_invoices: int = 12
) -> DataFrame:
    """Return customers with at least ``min_invoices`` invoices."""
    return (
        Store.open(spark, source)
        .invoices("customer_id")
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(count("*").alias("invoices"))
        .filter(col("invoices") >= min_invoices)
    )


def buyers_by_invoice_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of purchasing customers by invoice count."""
    buyers = frequent_buyers(spark, source, min_invoices=1)
    return buyers.groupBy("invoices").agg(count("*").alias("customers"))


def billing_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct combinations of billing country, state and city."""
    invoices = Store.open(spark, source).delivered("invoice")
    return invoices.select(
        "billing_country", "billing_state", "billing_city"
    ).distinct()
