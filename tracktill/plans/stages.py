"""Common transformation stages used by many reports.

There are two revenue measures, which may differ: the invoice ``total`` and the sum of its line
amounts. Each report states which one it uses, and totals are never summed after joining lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tracktill.functions.money import line_revenue, money_sum
from tracktill.functions.text import full_name
from tracktill.operators.baskets import Baskets
from tracktill.operators.counting import partial_id_counts
from tracktill.operators.joins import hint_shuffle_hash
from tracktill.sources.store import Store, shared_stage


def get_customers_with_names(store: Store, *columns: str) -> DataFrame:
    """Return one row per customer with ``customer_id``, ``full_name`` and ``columns``."""
    customers = store.customers("first_name", "last_name", *columns)
    return customers.select("customer_id", full_name().alias("full_name"), *columns)


def get_tracks_with_genre(store: Store, *columns: str) -> DataFrame:
    """Return ``track_id``, ``genre_id`` and ``columns`` for tracks whose genre exists."""
    return store.tracks("genre_id", *columns).join(
        store.genres(), "genre_id", "left_semi"
    )


def album_tracks(store: Store) -> DataFrame:
    """Return ``track_id`` and ``album_id`` for tracks whose album exists."""
    return store.tracks("album_id").join(store.albums(), "album_id", "left_semi")


def get_tracks_with_artist(store: Store, *columns: str) -> DataFrame:
    """Return tracks whose album and artist exist, with ``artist_id`` and ``columns``."""
    albums = store.albums("artist_id").join(store.artists(), "artist_id", "left_semi")
    return store.tracks("album_id", *columns).join(albums, "album_id")


def get_tracks_with_artist_and_genre(store: Store, *columns: str) -> DataFrame:
    """Return tracks whose album, artist and genre all exist."""
    return get_tracks_with_artist(store, "genre_id", *columns).join(
        store.genres(), "genre_id", "left_semi"
    )


def get_artist_names(store: Store) -> DataFrame:
    return store.artists("name").withColumnRenamed("name", "artist_name")


def get_genre_names(store: Store) -> DataFrame:
    return store.genres("name").withColumnRenamed("name", "genre_name")


def join_invoice_lines(
    store: Store, invoices: DataFrame, *line_columns: str
) -> DataFrame:
    """Join ``invoices`` to their lines and deduplicate the result.

    Deduplicating after the join reuses its partitioning, which avoids shuffling the largest table
    twice. If one invoice is heavily skewed, Spark splits its partition and shuffles again anyway.
    """
    lines = store.delivered("invoice_line").select(
        "invoice_line_id", "invoice_id", *line_columns
    )

    def join_and_deduplicate(lines_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
        # Broadcasting the invoices would save nothing, as the lines are shuffled once anyway.
        return store.without_repeats(
            "invoice_line", lines_df.join(hint_shuffle_hash(invoices_df), "invoice_id")
        )

    plan = store.line_layout
    return (
        plan.apply(join_and_deduplicate, lines, invoices)
        if plan
        else join_and_deduplicate(lines, invoices)
    )


def get_purchased_tracks(store: Store, *invoice_columns: str) -> DataFrame:
    """Return ``invoice_id``, ``track_id`` and ``customer_id`` for duplicate-insensitive reports."""
    lines = store.delivered("invoice_line").select("invoice_id", "track_id")
    invoices = store.headers("customer_id", *invoice_columns)

    def join_invoices(lines_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
        return lines_df.join(store.lookup(invoices_df), "invoice_id")

    plan = store.line_layout
    return (
        plan.apply(join_invoices, lines, invoices)
        if plan
        else join_invoices(lines, invoices)
    )


@shared_stage
def track_sales(store: Store) -> DataFrame:
    """Aggregate line ``revenue`` and ``units`` by ``billing_country`` and ``track_id``.

    Reports join the catalogue to this aggregate, where even a hot track has one row per country.
    """
    invoices = store.headers("billing_country")
    lines = join_invoice_lines(store, invoices, "track_id", "unit_price", "quantity")
    sales = lines.withColumns({"revenue": line_revenue(), "units": col("quantity")})

    def aggregate_sales(df: DataFrame, *salt_columns: str) -> DataFrame:
        return df.groupBy("billing_country", "track_id", *salt_columns).agg(
            money_sum("revenue").alias("revenue"), F.sum("units").alias("units")
        )

    plan = store.track_layout
    if not plan:
        return aggregate_sales(sales)
    if plan.hot:
        # Salt and pre-aggregate hot keys so that no single task reads all lines of a track.
        salt = when(
            col("track_id").isin(*plan.hot), col("invoice_line_id") % plan.tasks
        )
        salted_sales = sales.withColumn("part", salt).repartition(
            plan.tasks, "track_id", "part"
        )
        sales = aggregate_sales(salted_sales, "part")
    return aggregate_sales(sales.repartition(plan.tasks, "track_id"))


def join_by_track(store: Store, sales: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join :func:`track_sales` rows to ``tracks``, keeping each partition of tracks bounded."""
    if plan := store.track_layout:
        sales, tracks = (
            df.repartition(plan.tasks, "track_id") for df in (sales, tracks)
        )
    return sales.join(store.lookup(tracks), "track_id")


@shared_stage
def genre_sales(store: Store) -> DataFrame:
    """Aggregate line ``revenue`` by ``billing_country`` and ``genre_id``, for existing genres."""
    return (
        join_by_track(store, track_sales(store), get_tracks_with_genre(store))
        .groupBy("billing_country", "genre_id")
        .agg(money_sum("revenue").alias("revenue"))
    )


def invoiced_revenue(store: Store, country: str | None) -> Column:
    """Return a scalar subquery summing invoice totals for one billing country, or all if None."""
    invoices = store.invoices("billing_country", "total")
    if country is not None:
        invoices = invoices.filter(col("billing_country") == country)
    return invoices.agg(money_sum("total")).scalar()


def _get_lines_with_invoice_id(store: Store) -> DataFrame:
    return store.delivered("invoice_line").filter(isnotnull("invoice_id"))


@shared_stage
def basket_sizes(store: Store) -> DataFrame:
    """Return ``n_lines`` for each ``invoice_id`` that has lines."""
    partial_counts = partial_id_counts(
        _get_lines_with_invoice_id(store), ["invoice_id"], "invoice_line_id"
    )
    return partial_counts.groupBy("invoice_id").agg(F.sum("n").alias("n_lines"))


@shared_stage
def basket_totals(store: Store) -> DataFrame:
    """Return ``n_lines``, ``with_track`` and ``line_total`` for each ``invoice_id`` with lines."""
    group_keys = [
        "invoice_id",
        "unit_price",
        "quantity",
        isnotnull("track_id").alias("has_track"),
    ]
    partial_counts = partial_id_counts(
        _get_lines_with_invoice_id(store), group_keys, "invoice_line_id"
    )
    return partial_counts.groupBy("invoice_id").agg(
        F.sum("n").alias("n_lines"),
        F.sum(when(col("has_track"), col("n")).otherwise(0)).alias("with_track"),
        money_sum(line_revenue() * col("n")).alias("line_total"),
    )


def get_purchases(store: Store, *invoice_columns: str) -> DataFrame:
    """Return invoices that have a customer ID, with date, total and ``n_lines`` (null if none)."""
    invoices = store.keyed(
        "invoice", "customer_id", "invoice_date", "total", *invoice_columns
    )
    customer_invoices = invoices.filter(isnotnull("customer_id"))
    return customer_invoices.join(basket_sizes(store), "invoice_id", "left")


@shared_stage
def rows_per_basket(store: Store) -> DataFrame:
    """Return the raw line ``count`` per ``basket``, an upper bound on its number of items."""
    return (
        _get_lines_with_invoice_id(store)
        .groupBy(col("invoice_id").alias("basket"))
        .count()
    )


def build_invoice_baskets(store: Store, tracks: DataFrame, item_column: str) -> Baskets:
    """Group lines into one basket per invoice ID, with ``item_column`` of ``tracks`` as items."""
    lines = _get_lines_with_invoice_id(store).select(
        col("invoice_id").alias("basket"), "track_id"
    )
    items = tracks.select("track_id", col(item_column).alias("item")).dropna()
    basket_items = lines.join(store.lookup(items), "track_id").select("basket", "item")
    return Baskets.of(basket_items, rows_per_basket(store))
