"""Approximate reports built on bounded-size sketches, for when exact counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    posexplode,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tracktill.functions.dates import month_start
from tracktill.functions.money import MONEY_TYPE
from tracktill.operators.baskets import explode_item_pairs
from tracktill.operators.sketches import heavy_hitters, rough_quantiles
from tracktill.plans.segments import profiles
from tracktill.plans.stages import get_tracks_with_genre, get_purchased_tracks
from tracktill.scratch import materialize, new_scratch_path
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

# Sketches of 2**14 entries count distinct values with a standard error of about 0.8%.
SKETCH_BITS = 14

SEGMENT_MEASURES = (
    "total_spent",
    "total_purchases",
    "avg_spend_per_transaction",
    "average_basket_size",
)


def buyer_sketches(invoices: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers per ``billing_country`` and ``invoice_month``."""
    return (
        invoices.dropna(subset=["customer_id", "invoice_date", "billing_country"])
        .groupBy("billing_country", month_start("invoice_date").alias("invoice_month"))
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate ``buyers`` with all subtotals. The sketches may come from overlapping exports."""
    buyer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("billing_country", "invoice_month").agg(
        buyer_count.alias("buyers")
    )


def approx_buyer_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per country and month; a null in either column marks a subtotal.

    The sketches are saved under ``output`` so later queries can reuse them without the invoices.
    """
    sketches = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'buyers')}/buyer_sketches"
    )
    sketches.replace(buyer_sketches(Store.open(spark, source).delivered("invoice")))
    return estimate_buyers_from_sketches(sketches.read())


def approx_segment_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the tertile cutoffs of customer profiles, to label new customers without a rerun.

    Each cutoff is an observed value with a rank error of at most 0.2% of the profile count.
    """
    measures = {name: col(name) for name in SEGMENT_MEASURES}
    return (
        rough_quantiles(profiles(Store.open(spark, source)), measures, [1 / 3, 2 / 3])
        .select("measure", posexplode("quantiles").alias("place", "value"))
        .select(
            "measure",
            (col("place") + 1).cast("bigint").alias("boundary"),
            col("value").cast(MONEY_TYPE).alias("cutoff"),
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find tracks that appear on at least ``min_share`` of all raw invoice lines, in one pass.

    There are no false negatives, and no track below ``min_share / 2`` is returned. The error in
    ``estimated_lines`` is less than ``min_share / 4`` of the total line count.
    """
    lines = Store.open(spark, source).delivered("invoice_line")
    return heavy_hitters(lines, "track_id", min_share).toDF(
        "track_id", "estimated_lines"
    )


def approx_genre_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """For each genre pair, estimate how many customers bought both and how many bought either.

    Each genre's buyers are aggregated into one theta sketch, so no per-customer pairs are needed.
    """
    store = Store.open(spark, source)
    audience_sketches = materialize(
        get_purchased_tracks(store)
        .filter(isnotnull("customer_id"))
        .join(get_tracks_with_genre(store), "track_id")
        .groupBy("genre_id")
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("audience"))
    )
    genres = audience_sketches.agg(sort_array(collect_list("genre_id")).alias("items"))
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience1", "audience2")
    )
    union_size = theta_sketch_estimate(
        theta_union("audience1", "audience2", SKETCH_BITS)
    )
    return (
        explode_item_pairs(genres)
        .join(audience_sketches.toDF("item1", "audience1"), "item1")
        .join(audience_sketches.toDF("item2", "audience2"), "item2")
        .select(
            col("item1").alias("genre1_id"),
            col("item2").alias("genre2_id"),
            least(intersection_size, union_size).alias("shared_buyers"),
            union_size.alias("either_buyers"),
        )
    )
