"""Lookups that join tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracktill.defaults import AS_OF, CHURN_MONTHS
from tracktill.functions.dates import Lookback
from tracktill.functions.money import money_sum
from tracktill.plans.stages import (
    get_artist_names,
    join_invoice_lines,
    get_genre_names,
    build_invoice_baskets,
    get_customers_with_names,
)
from tracktill.sources.store import Source, Store


def _get_distinct_buyers(
    store: Store, condition: Column, *group_cols: str
) -> DataFrame:
    return (
        store.delivered("invoice")
        .filter(condition)
        .select(*group_cols, "customer_id")
        .distinct()
    )


def invoices_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoices of registered customers, with the customer's name and home country."""
    store = Store.open(spark, source)
    invoices = store.invoices("customer_id", "total")
    return invoices.join(get_customers_with_names(store, "country"), "customer_id")


def described_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich invoice lines with billing country, track, album, artist and genre.

    Lines that fail to match in any of the joins are dropped.
    """
    store = Store.open(spark, source)
    catalogue = (
        store.tracks("name", "album_id", "genre_id")
        .join(store.albums("title", "artist_id"), "album_id")
        .join(get_artist_names(store), "artist_id")
        .join(get_genre_names(store), "genre_id")
    )
    return (
        join_invoice_lines(store, store.headers("billing_country"), "track_id")
        .join(store.lookup(catalogue), "track_id")
        .select(
            "invoice_line_id",
            "billing_country",
            "name",
            "title",
            "artist_name",
            "genre_name",
        )
    )


def customers_with_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return every customer with their total spend, or null if they have no invoices."""
    store = Store.open(spark, source)
    customer_spend = (
        store.invoices("customer_id", "total")
        .groupBy("customer_id")
        .agg(money_sum("total").alias("total_spent"))
    )
    return store.customers().join(customer_spend, "customer_id", "left")


def customers_without_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with no invoices."""
    store = Store.open(spark, source)
    return get_customers_with_names(store).join(
        _get_distinct_buyers(store, lit(True)), "customer_id", "left_anti"
    )


def customers_without_recent_invoices(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return customers with no invoice in the last ``months``, including those who never bought."""
    store = Store.open(spark, source)
    recent_buyers = _get_distinct_buyers(store, Lookback(as_of, months).recent)
    return get_customers_with_names(store).join(
        recent_buyers, "customer_id", "left_anti"
    )


def new_market_buyers(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return the buyers who are new to each billing country in the last ``months``.

    Null join keys never match, so a null customer or country always counts as new.
    """
    store = Store.open(spark, source)
    lookback = Lookback(as_of, months)
    recent_buyers = _get_distinct_buyers(store, lookback.recent, "billing_country")
    earlier_buyers = _get_distinct_buyers(store, lookback.earlier, "billing_country")
    return recent_buyers.join(earlier_buyers, recent_buyers.columns, "left_anti")


def retained_customers(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return customers with purchases both before and during the last ``months``."""
    store = Store.open(spark, source)
    lookback = Lookback(as_of, months)
    earlier_buyers = _get_distinct_buyers(store, lookback.earlier)
    recent_buyers = _get_distinct_buyers(store, lookback.recent)
    return earlier_buyers.join(recent_buyers, "customer_id", "left_semi")


def media_type_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count the invoices on which each pair of media types co-occurs."""
    store = Store.open(spark, source)
    baskets = build_invoice_baskets(
        store, store.tracks("media_type_id"), "media_type_id"
    )
    return baskets.pair_counts().toDF("media_type1_id", "media_type2_id", "invoices")
