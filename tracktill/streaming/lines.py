"""Streaming jobs that consume invoice lines. The track catalogue is read as of job start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    isnull,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tracktill.functions.money import line_revenue, money_sum, money_sum_or_zero
from tracktill.operators.baskets import explode_item_pairs
from tracktill.operators.ranking import top_n_per_group
from tracktill.plans.stages import get_tracks_with_genre
from tracktill.scratch import materialized, new_scratch_path
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable
from tracktill.streaming.ranged_table import RangePartitionedTable
from tracktill.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    is_batch_uncommitted,
)

GENRE_SALES_SCHEMA = """billing_country string, genre_id bigint, n_lines bigint, units bigint,
    genre_sales decimal(20,2)"""
TRACK_TOTALS_SCHEMA = (
    "genre_id bigint, track_id bigint, total_rev decimal(20,2), units bigint"
)
CHART_SCHEMA = "genre_id bigint, rnk bigint, track_id bigint, total_rev decimal(20,2), units bigint"
GENRE_PAIRS_SCHEMA = (
    "genre1_id bigint, genre2_id bigint, together_occur_in_invoices bigint"
)
BASKETS_SCHEMA = "invoice_id bigint, items array<bigint>"

INVOICES_PER_RANGE = 1_000_000


def stream_genre_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    ids_per_range: int = INVOICES_PER_RANGE,
) -> DataFrame:
    """Maintain line counts, units and line revenue per billing country and genre.

    Reads both the invoice and invoice line streams. Unmatched lines are buffered in
    ``waiting_lines`` until their invoice arrives, with no timeout. A stream-stream join would keep
    every line in state indefinitely and process a huge invoice in a single task. A batch reads and
    rewrites only the affected partitions (``ids_per_range`` invoice IDs each).
    """
    store = Store.open(spark, source)
    output = output or new_scratch_path(spark, "genre-sales")
    totals = StoredTable(
        spark, f"{output}/genre_sales", key=["billing_country", "genre_id"]
    )
    totals.create(GENRE_SALES_SCHEMA)
    invoices = store.stream("invoice").select("invoice_id", "billing_country")
    lines = store.stream("invoice_line").filter(isnotnull("invoice_id"))
    invoice_countries, pending_lines = (
        RangePartitionedTable(
            spark, f"{output}/{name}", df.schema.toDDL(), "invoice_id", ids_per_range
        )
        for name, df in (("invoice_countries", invoices), ("waiting_lines", lines))
    )

    def process_batch(batch_df: DataFrame, batch_id: int, touched: list[int]) -> None:
        new_invoices = batch_df.filter(isnull("invoice_line_id")).select(
            *invoices.columns
        )
        new_lines = batch_df.filter(isnotnull("invoice_line_id")).select(*lines.columns)
        if is_batch_uncommitted(invoice_countries, batch_id):
            invoice_ranges = invoice_countries.ranges_of(new_invoices)
            invoice_countries.replace(
                invoice_ranges,
                invoice_countries.read(invoice_ranges).unionByName(new_invoices),
                batch=batch_id,
            )

        known_invoices = invoice_countries.read(touched)
        candidate_lines = pending_lines.read(touched).unionByName(new_lines)
        # Commit the totals first, so a replayed batch still finds the pending lines it must count.
        if is_batch_uncommitted(totals, batch_id):
            sales = (
                candidate_lines.join(known_invoices, "invoice_id")
                .join(get_tracks_with_genre(store), "track_id")
                .groupBy(*totals.key)
                .agg(
                    count("*").alias("n_lines"),
                    F.sum("quantity").alias("units"),
                    money_sum(line_revenue()).alias("genre_sales"),
                )
            )
            totals.accumulate(sales, batch=batch_id)
        if is_batch_uncommitted(pending_lines, batch_id):
            pending_lines.replace(
                touched,
                candidate_lines.join(known_invoices, "invoice_id", "left_anti"),
                batch=batch_id,
            )

    combined_stream = deduplicate_stream(invoices, "invoice_id").unionByName(
        deduplicate_stream(lines, "invoice_line_id"), allowMissingColumns=True
    )
    for_each_batch(
        combined_stream,
        process_batch,
        output,
        every,
        touched=pending_lines.ranges_seen(),
    )
    return totals.read()


def _any_charted_track_declined(current_chart: DataFrame, updates: DataFrame) -> bool:
    rank_key = struct("total_rev", "units")
    previous = current_chart.select("track_id", rank_key.alias("before"))
    return (
        not previous.join(updates, "track_id")
        .filter(rank_key < col("before"))
        .isEmpty()
    )


def stream_track_chart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Maintain a ``chart`` of the top ``n`` tracks per genre, ranked by line revenue, then units.

    Usually only tracks updated in a batch can enter the chart. If a refund lowers a charted track's
    totals, any other track could replace it, so totals for all tracks are stored for re-ranking.
    """
    store = Store.open(spark, source)
    output = output or new_scratch_path(spark, "track-chart")
    totals = StoredTable(spark, f"{output}/track_totals", key=["track_id"])
    chart = StoredTable(spark, f"{output}/chart")
    totals.create(TRACK_TOTALS_SCHEMA)
    chart.create(CHART_SCHEMA)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        updates = updates.join(get_tracks_with_genre(store), "track_id")
        if is_batch_uncommitted(totals, batch_id):
            totals.upsert(updates, batch=batch_id)
        if is_batch_uncommitted(chart, batch_id):
            current_chart = chart.read()
            if _any_charted_track_declined(current_chart, updates):
                candidates = totals.read()
            else:
                unchanged = current_chart.drop("rnk").join(
                    updates, "track_id", "left_anti"
                )
                candidates = unchanged.unionByName(updates)
            order_by = [desc("total_rev"), desc("units"), "track_id"]
            top_tracks = top_n_per_group(candidates, ["genre_id"], order_by, n)
            chart.replace(top_tracks.select(*current_chart.columns), batch=batch_id)

    track_totals = (
        deduplicate_stream(
            store.stream("invoice_line").filter(isnotnull("track_id")),
            "invoice_line_id",
        )
        .groupBy("track_id")
        .agg(
            money_sum_or_zero(line_revenue()).alias("total_rev"),
            zeroifnull(F.sum("quantity")).alias("units"),
        )
    )
    for_each_batch(track_totals, process_batch, output, every)
    return chart.read()


def stream_genre_affinity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    ids_per_range: int = INVOICES_PER_RANGE,
) -> DataFrame:
    """Maintain the number of invoices in which each pair of genres co-occurs.

    ``baskets`` stores the genres seen on each invoice so far. When a line adds a genre, only the
    new pairs are counted, so lines need no separate deduplication. A batch reads and rewrites only
    the affected partitions (``ids_per_range`` invoice IDs each).
    """
    store = Store.open(spark, source)
    output = output or new_scratch_path(spark, "genre-affinity")
    pairs = StoredTable(spark, f"{output}/genre_pairs", key=["genre1_id", "genre2_id"])
    baskets = RangePartitionedTable(
        spark, f"{output}/baskets", BASKETS_SCHEMA, "invoice_id", ids_per_range
    )
    pairs.create(GENRE_PAIRS_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if not is_batch_uncommitted(baskets, batch_id):
            return
        existing_baskets = baskets.read(baskets.ranges_of(lines)).toDF(
            "invoice_id", "counted"
        )
        # Each set is bounded by the number of genres, however many lines the invoice has.
        updated_baskets = (
            lines.join(get_tracks_with_genre(store), "track_id")
            .groupBy("invoice_id")
            .agg(collect_set("genre_id").alias("items"))
            .join(existing_baskets, "invoice_id", "left")
            .withColumn("counted", coalesce("counted", array()))
            .withColumn("items", sort_array(array_union("items", "counted")))
            .filter(size("items") > size("counted"))
        )
        already_counted = array_contains("counted", col("item1"))
        already_counted &= array_contains("counted", col("item2"))
        with materialized(spark, updated_baskets) as updated_baskets:
            # Commit the counts before the baskets, so a replayed batch still detects its new pairs.
            if is_batch_uncommitted(pairs, batch_id):
                new_pair_counts = (
                    explode_item_pairs(updated_baskets)
                    .filter(~already_counted)
                    .groupBy("item1", "item2")
                    .count()
                )
                pairs.accumulate(
                    new_pair_counts.toDF(*pairs.read().columns), batch=batch_id
                )
            affected_ranges = baskets.ranges_of(updated_baskets)
            unchanged = baskets.read(affected_ranges).join(
                updated_baskets, "invoice_id", "left_anti"
            )
            baskets.replace(
                affected_ranges,
                unchanged.unionByName(updated_baskets.drop("counted")),
                batch=batch_id,
            )

    line_stream = store.stream("invoice_line").select("invoice_id", "track_id").dropna()
    for_each_batch(line_stream, process_batch, output, every)
    return pairs.read()
