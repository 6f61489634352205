"""Run and write all of the store's standard reports in a single job."""

import functools
import inspect
import itertools
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracktill.defaults import AS_OF, HOME_COUNTRY
from tracktill.jobs.release_years import add_column
from tracktill.plans import (
    affinity,
    churn,
    customers,
    genres,
    geography,
    quality,
    recommendations,
    sales,
    segments,
)
from tracktill.scratch import new_scratch_path, create_local_dataframe
from tracktill.session import run_concurrently
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

REPORTS = {
    "duplicate_keys": quality.duplicate_keys,
    "rows_with_nulls": quality.rows_with_nulls,
    "top_tracks": sales.top_tracks,
    "customer_geography": geography.customer_geography,
    "revenue_by_location": geography.revenue_by_location,
    "top_customers_per_country": sales.top_customers_per_country,
    "top_track_per_customer": sales.top_track_per_customer,
    "purchase_patterns": customers.purchase_patterns,
    "churn_rate": churn.churn_rate,
    "genre_sales_share": genres.genre_sales_share,
    "artist_sales_share": sales.artist_sales_share,
    "multi_genre_customers": customers.multi_genre_customers,
    "genre_rank": genres.genre_rank,
    "lapsed_customers": churn.lapsed_customers,
    "album_recommendations": recommendations.album_recommendations,
    "genre_sales_outside": genres.genre_sales_outside,
    "genre_sales_within": genres.genre_sales_within,
    "genre_leadership": genres.genre_leadership,
    "tenure_cohorts": customers.tenure_cohorts,
    "genre_affinity": affinity.genre_affinity,
    "album_affinity": affinity.album_affinity,
    "artist_affinity": affinity.artist_affinity,
    "regional_behavior": geography.regional_behavior,
    "regional_churn": churn.regional_churn,
    "risk_profiles": segments.risk_profiles,
    "customer_value_segments": segments.customer_value_segments,
    "add_column": functools.partial(add_column, database=None),
    "country_customer_spend": geography.country_customer_spend,
}


def store_report_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    as_of: date = AS_OF,
    at_once: int = 6,
) -> DataFrame:
    """Write each standard report to ``<output>/<report>`` and return the row counts.

    A report is complete only once it is committed along with its arguments and a fingerprint of
    the input rows, so a rerun recomputes only missing or stale reports. Reports reuse expensive
    joins, and up to ``at_once`` run concurrently. If one fails, the others still run to completion
    before the error is raised.
    """
    store = Store.open(spark, source).sharing_stages()
    store.check()
    output = output or new_scratch_path(spark, "reports")
    options = {"country": country, "as_of": as_of}
    fingerprint = store.fingerprint()

    def run_report(name: str) -> int:
        parameters = inspect.signature(REPORTS[name]).parameters
        kwargs = {
            option: value for option, value in options.items() if option in parameters
        }
        cache_key = [fingerprint, *map(str, kwargs.values())]
        table = StoredTable(spark, f"{output}/{name}")
        if table.notes.get("made_from") == cache_key:
            log.info("%s is already finished", name)
        else:
            result = REPORTS[name](spark, store, **kwargs)
            table.replace(
                result, inspect=lambda df: {"rows": df.count()}, made_from=cache_key
            )
            log.info("%s saved in %s", name, table.folder)
        return table.notes["rows"]

    summary = zip(
        REPORTS,
        itertools.count(1),
        run_concurrently(spark, run_report, REPORTS, at_once),
    )
    return create_local_dataframe(
        spark, summary, "report string, report_no bigint, row_count bigint"
    )
