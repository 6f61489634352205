"""Load the raw exports into a database of deduplicated catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from tracktill.defaults import DATABASE
from tracktill.plans.stages import basket_sizes
from tracktill.scratch import new_scratch_path, create_local_dataframe
from tracktill.session import run_concurrently
from tracktill.sources.catalog import BucketSpec
from tracktill.sources.editions import Editions
from tracktill.sources.schemas import TABLES, SchemaError, get_primary_key
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

INVOICE_KEYED_TABLES = ("invoice", "invoice_line")


def _verify_row_count(table: str, df: DataFrame) -> int:
    key = get_primary_key(table)
    row_count, null_keys, duplicate_keys = (
        df.groupBy(key)
        .count()
        .agg(F.sum("count"), count_if(isnull(key)), count_if(col("count") > 1))
        .collect()[0]
    )
    if null_keys:
        raise SchemaError(f"{table}.{key} is null on some rows")
    if duplicate_keys:
        raise SchemaError(
            f"{duplicate_keys} value(s) of {table}.{key} are shared by rows that differ"
        )
    return row_count or 0


def _plan_invoice_buckets(store: Store, num_buckets: int) -> BucketSpec:
    """Return an invoice bucket spec, failing on key skew because Spark cannot split a bucket."""
    max_lines, total_lines = (
        basket_sizes(store).agg(F.max("n_lines"), F.sum("n_lines")).collect()[0]
    )
    if total_lines and max_lines > total_lines / num_buckets:
        raise ValueError(
            f"One invoice has {max_lines} of the {total_lines} lines; "
            f"ask for at most {total_lines // max_lines} buckets, or none"
        )
    return BucketSpec("invoice_id", num_buckets)


def store_database_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str = DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Deduplicate and write the seven tables, then publish them as ``<database>.<table>``.

    No other cleaning is applied. The load fails on a missing or mistyped column, or on a primary
    key that is null or shared by distinct rows. All seven tables are written and validated before
    any becomes visible to readers, so a failed load changes nothing. Returns the number of rows
    read, written and dropped per table.

    If ``buckets`` is set, invoices and lines are bucketed by invoice id into that many files, so
    reports on the published database can join them without a shuffle. The load fails if a single
    invoice has more lines than the average bucket.
    """
    store = Store.open(spark, source)
    store.check()
    bucket_spec = _plan_invoice_buckets(store, buckets) if buckets else None

    def load_table(table: str) -> tuple:
        raw_df = store.delivered(table).select(*TABLES[table].names)
        targets[table].replace(
            raw_df.distinct(),
            inspect=lambda df: {"rows": _verify_row_count(table, df)},
            buckets=bucket_spec if table in INVOICE_KEYED_TABLES else None,
        )
        rows_read = raw_df.count()
        rows_written = targets[table].notes["rows"]
        return table, rows_read, rows_written, rows_read - rows_written

    with Editions(
        spark, output or new_scratch_path(spark, "database")
    ).new() as edition_dir:
        targets = {
            table: StoredTable(spark, f"{edition_dir}/{table}") for table in TABLES
        }
        counts = run_concurrently(spark, load_table, TABLES)
    for table in TABLES:
        targets[table].publish(database, table)
    return create_local_dataframe(
        spark,
        counts,
        "table_name string, rows_read bigint, rows_written bigint, repeats_dropped bigint",
    )
