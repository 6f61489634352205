"""Ranking, ntile, sorting and top-N lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, dense_rank, desc, isnotnull, rank, row_number

from tracktill.functions.dates import month_start
from tracktill.functions.money import money_sum
from tracktill.lookups.totals import album_track_counts, catalogue_by_genre_and_format
from tracktill.operators.ranking import (
    top_n_per_group,
    with_rank,
    with_row_number,
    with_ntiles,
)
from tracktill.plans.stages import get_tracks_with_artist_and_genre
from tracktill.sources.store import Source, Store


def best_months_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each billing country's months by descending invoice count, with gaps after ties."""
    country_window = Window.partitionBy("billing_country").orderBy(desc("invoices"))
    return (
        Store.open(spark, source)
        .invoices("billing_country", "invoice_date")
        .filter(isnotnull("invoice_date"))
        .groupBy("billing_country", month_start("invoice_date").alias("invoice_month"))
        .agg(count("*").alias("invoices"))
        .withColumn("rnk", rank().over(country_window).cast("bigint"))
    )


def genre_order_per_artist(spark: SparkSession, source: Source) -> DataFrame:
    """Assign row numbers to each artist's genres by descending track count."""
    artist_window = Window.partitionBy("artist_id").orderBy(desc("tracks"), "genre_id")
    return (
        get_tracks_with_artist_and_genre(Store.open(spark, source))
        .groupBy("artist_id", "genre_id")
        .agg(count("*").alias("tracks"))
        .withColumn("rnk", row_number().over(artist_window).cast("bigint"))
    )


def format_ranks_per_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Dense-rank each genre's media types by descending track count."""
    format_rank = dense_rank().over(
        Window.partitionBy("genre_id").orderBy(desc("tracks"))
    )
    return catalogue_by_genre_and_format(spark, source).withColumn(
        "rnk", format_rank.cast("bigint")
    )


def customer_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Assign row numbers to all buyers by descending total spend."""
    customer_spend = (
        Store.open(spark, source)
        .invoices("customer_id", "total")
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(money_sum("total").alias("total_spent"))
    )
    return with_row_number(customer_spend, [desc("total_spent"), "customer_id"])


def album_length_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Dense-rank albums by descending track count, excluding albums with no tracks."""
    return with_rank(album_track_counts(spark, source), "tracks", dense=True)


def invoice_size_thirds(spark: SparkSession, source: Source) -> DataFrame:
    """Bucket invoices into tertiles by total, with the smallest totals in the first."""
    invoices = Store.open(spark, source).invoices("total")
    return with_ntiles(invoices, {"third": "total"}, ["invoice_id"])


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all tracks sorted by descending price, then by album id and track id."""
    tracks = Store.open(spark, source).tracks("name", "unit_price", "album_id")
    return tracks.orderBy(desc("unit_price"), "album_id", "track_id").drop("album_id")


def largest_invoices(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top ``n`` invoices by total."""
    invoices = Store.open(spark, source).invoices("customer_id", "total")
    return invoices.orderBy(desc("total"), "invoice_id").limit(n)


def largest_invoices_per_country(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Return the top ``n`` invoices by total for each billing country."""
    invoices = Store.open(spark, source).invoices("billing_country", "total")
    return top_n_per_group(
        invoices, ["billing_country"], [desc("total"), "invoice_id"], n
    )
