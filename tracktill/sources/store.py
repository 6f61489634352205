"""Source-independent access to the store's tables."""

from __future__ import annotations

import functools
import os
import threading
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, count, isnull, lit, xxhash64

from tracktill.operators.audits import find_duplicate_keys
from tracktill.operators.joins import hint_shuffle_hash, union_all
from tracktill.operators.layout import PartitionPlan, estimate_num_partitions
from tracktill.scratch import materialize
from tracktill.sources.editions import Editions
from tracktill.sources.files import get_path_fingerprint
from tracktill.sources.schemas import (
    TABLES_WITH_DUPLICATES,
    SCHEMAS,
    TABLES,
    TEXT,
    TIME,
    SchemaError,
    get_primary_key,
    find_schema_mismatches,
)
from tracktill.sources.stored_table import StoredTable

Reader = Callable[[str], DataFrame]

# By default a stream ignores a file that is a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

# Default ``booked_at`` for invoices with neither a booking time nor an invoice date.
EPOCH_DATE = "1970-01-01"

# Most reports deduplicate these tables first. Invoice lines are deduplicated within other steps.
FREQUENTLY_READ_TABLES = ("invoice", "store_customer")


class Store:
    """Provides the reports' input tables by name.

    Every report takes ``(spark, source)``, where ``source`` is a directory of Parquet exports or a
    ``Store`` created by one of the ``from_`` methods. A store lists a table's files once, so all
    its reports see the same rows; open a new one to pick up later exports.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Reader,
        inspect: Reader | None = None,
        stream: Reader | None = None,
        repeats: bool = True,
    ):
        """``inspect`` reads a table with its source schema, if ``read`` applies the declared one."""
        self.spark = spark
        self._read = functools.cache(read)
        self._inspect = inspect or read
        self._stream = stream or read
        self._repeats = repeats
        self._stages: dict[Callable, DataFrame] | None = None
        self._unique: dict[str, DataFrame | None] = {}
        self._locks: dict[Callable | str, threading.Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Store:
        return source if isinstance(source, Store) else cls.from_folder(spark, source)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        base_dir: str | os.PathLike,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
    ) -> Store:
        """Open exports named ``<table>.parquet`` or ``<table>.orc``, each a file or a directory.

        Streaming reads pick up new files as they arrive, ``files_per_batch`` at a time. A batch
        read raises :class:`SchemaError` if a column is missing or has the wrong type.
        """

        def get_path(table: str) -> str:
            return f"{base_dir}/{table}.{file_format}"

        def read_batch(table: str) -> DataFrame:
            _validate_export_schema(
                spark,
                table,
                get_path(table),
                file_format,
                get_path_fingerprint(spark, get_path(table)),
            )
            return spark.read.load(get_path(table), file_format, SCHEMAS[table])

        def read_stream(table: str) -> DataFrame:
            # A plain path must be a directory, whereas a glob pattern can also match a single file.
            pattern = f"{base_dir}/{{{table}}}.{file_format}"
            options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
            return spark.readStream.load(
                pattern, file_format, SCHEMAS[table], maxFileAge=MAX_FILE_AGE, **options
            )

        return cls(
            spark,
            read_batch,
            lambda table: spark.read.load(get_path(table), file_format),
            read_stream,
        )

    @classmethod
    def from_load(cls, spark: SparkSession, base_dir: str | os.PathLike) -> Store:
        """Open the latest committed load. Its keys are validated, so reports skip deduplication."""
        snapshot_dir = Editions(spark, base_dir).current()

        def read_batch(table: str) -> DataFrame:
            return StoredTable(spark, f"{snapshot_dir}/{table}").read()

        return cls(spark, read_batch, repeats=False)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Store:
        """Like :meth:`from_load`, but read the tables that the job published to the catalog."""
        return cls(
            spark, lambda table: spark.table(f"{database}.{table}"), repeats=False
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Store:
        """Wrap batch or streaming DataFrames from any source. Unused tables may be omitted."""
        return cls(spark, tables.__getitem__)

    def check(self, tables: Iterable[str] = TABLES) -> None:
        """Validate schemas, raising :class:`SchemaError` with every missing or mistyped column."""
        mismatches = [
            mismatch
            for table in tables
            for mismatch in find_schema_mismatches(table, self._inspect(table).schema)
        ]
        if mismatches:
            raise SchemaError("; ".join(mismatches))

    def fingerprint(self) -> str:
        """Compute a checksum of the rows and column types of all seven tables in one scan."""
        tables = [self.delivered(name).select(*TABLES[name].names) for name in TABLES]
        hashes = union_all(
            df.select(
                xxhash64(lit(str(df.dtypes)), *_columns_with_null_flags(df)).alias(
                    "row"
                )
            )
            for df in tables
        )
        row_count, hash_sum = hashes.agg(
            count("*"), F.sum(col("row").cast("decimal(28,0)"))
        ).first()
        return f"{row_count}/{hash_sum}"

    def delivered(self, table: str) -> DataFrame:
        """Return the raw rows of a table, including duplicates."""
        return self._read(table)

    def stream(self, table: str) -> DataFrame:
        """Return a table as a streaming DataFrame, including duplicates."""
        return self._stream(table)

    def once(self, table: str, *columns: str) -> DataFrame:
        """Return the table's primary key and ``columns``, deduplicated.

        Duplicates are combined map-side, and filters on the result are still pushed down.
        """
        if (shared_df := self._shared_rows(table, *columns)) is not None:
            return shared_df
        return self.without_repeats(
            table, self.delivered(table).select(get_primary_key(table), *columns)
        )

    def keyed(self, table: str, *columns: str) -> DataFrame:
        """Like :meth:`once`, but partitioned by key, so that a one-to-one join avoids a shuffle.

        Filters on the result are not pushed down, and Spark can't split a hot key joined to it.
        """
        if (shared_df := self._shared_rows(table, *columns)) is not None:
            return shared_df
        df = self.delivered(table).select(get_primary_key(table), *columns)
        return (
            df.dropDuplicates([get_primary_key(table)])
            if self._may_repeat(table)
            else df
        )

    def whole(self, table: str) -> DataFrame:
        """Return all declared columns of a table, deduplicated."""
        return self.once(table, *SCHEMAS[table].names[1:])

    def without_repeats(self, table: str, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, which must derive from ``table`` and include its primary key."""
        return df.distinct() if self._may_repeat(table) else df

    @functools.cached_property
    def is_large(self) -> bool:
        """Whether the invoice lines need more partitions than the default parallelism."""
        num_partitions = estimate_num_partitions(self.delivered("invoice_line").count())
        return num_partitions > self.spark.sparkContext.defaultParallelism

    @functools.cached_property
    def line_layout(self) -> PartitionPlan | None:
        """Partition plan for a large export's lines and invoices. Loads keep their own bucketing."""
        if not (self._repeats and self.is_large):
            return None
        invoice_ids = (
            self.delivered(table).select("invoice_id")
            for table in ("invoice_line", "invoice")
        )
        return PartitionPlan.of(union_all(invoice_ids), "invoice_id")

    @functools.cached_property
    def track_layout(self) -> PartitionPlan | None:
        """Partition plan for summing a large store's lines by track, sized at half a row per line."""
        if not self.is_large:
            return None
        return PartitionPlan.of(self.delivered("invoice_line"), "track_id", weight=0.5)

    def lookup(self, table: DataFrame) -> DataFrame:
        """In a large store, hint a shuffled hash join on a unique-key table to avoid sorting lines."""
        return hint_shuffle_hash(table) if self.is_large else table

    def invoices(self, *columns: str) -> DataFrame:
        return self.once("invoice", *columns)

    def headers(self, *columns: str) -> DataFrame:
        """Like :meth:`invoices`, but deduplicated within the partitions of the join to the lines."""
        if self._shared_rows("invoice", *columns) is not None or not self.line_layout:
            return self.invoices(*columns)
        df = self.delivered("invoice").select("invoice_id", *columns)
        return self.line_layout.apply(DataFrame.distinct, df)

    def lines(self, *columns: str) -> DataFrame:
        return self.once("invoice_line", *columns)

    def customers(self, *columns: str) -> DataFrame:
        return self.once("store_customer", *columns)

    def tracks(self, *columns: str) -> DataFrame:
        return self.once("track", *columns)

    def albums(self, *columns: str) -> DataFrame:
        return self.once("album", *columns)

    def artists(self, *columns: str) -> DataFrame:
        return self.once("artist", *columns)

    def genres(self, *columns: str) -> DataFrame:
        return self.once("genre", *columns)

    def create_views(self) -> None:
        """Register the seven deduplicated tables as temporary views for ``spark.sql``."""
        for table in TABLES:
            self.whole(table).createOrReplaceTempView(table)

    def thinning_copies(self) -> Store:
        """Return a store whose streams are partially deduplicated map-side, per Arrow batch.

        Spark shuffles all duplicates of a streamed row to one task without a map-side combine.
        This adds a pass through Python, which is worthwhile if one row dominates a micro-batch.
        """

        def read_stream(table: str) -> DataFrame:
            df = self._stream(table)
            key = get_primary_key(table)

            def deduplicate_batches(batches):
                for batch in batches:
                    _, first_indices = np.unique(
                        batch[key].to_numpy(), return_index=True
                    )
                    yield batch.take(first_indices)

            return df.mapInArrow(deduplicate_batches, df.schema)

        return Store(self.spark, self._read, self._inspect, read_stream, self._repeats)

    def conformed(self) -> Store:
        """Return a store that casts tables to the declared types, as sources like JDBC usually need.

        Extra columns are dropped. A missing ``booked_at`` column defaults to the invoice date.
        """

        def read_conformed(table: str) -> DataFrame:
            df = self._inspect(table)
            if table == "invoice" and "booked_at" not in df.columns:
                invoice_date = col("invoice_date").cast(TIME)
                df = df.withColumn(
                    "booked_at", coalesce(invoice_date, lit(EPOCH_DATE).cast(TIME))
                )
            return df.select(
                *[
                    col(field.name).cast(field.dataType).alias(field.name)
                    for field in SCHEMAS[table]
                ]
            )

        return Store(self.spark, read_conformed, None, self._stream, self._repeats)

    def collated(self, collation: str = "UNICODE_CI_AI") -> Store:
        """Return a store whose batch reports compare and group strings using ``collation``.

        The default is case- and accent-insensitive, as is typical of MySQL databases.
        """

        def read_collated(table: str) -> DataFrame:
            string_columns = [
                field.name for field in SCHEMAS[table] if field.dataType == TEXT
            ]
            collated_columns = {
                name: collate(name, collation) for name in string_columns
            }
            return self._read(table).withColumns(collated_columns)

        return self._reading_with(read_collated)

    def with_tables(self, **tables: DataFrame) -> Store:
        """Return a store with the given tables overridden, for example by filtered versions."""
        return self._reading_with(
            lambda table: tables[table] if table in tables else self._read(table)
        )

    def sharing_stages(self) -> Store:
        """Return a store that reuses stage results across reports. See :func:`shared_stage`."""
        store = self._reading_with(self._read)
        store._stages = {}
        return store

    def stage(self, build: Callable[[Store], DataFrame]) -> DataFrame:
        """Return ``build(self)``, materialized once and reused if stage sharing is enabled."""
        if self._stages is None:
            return build(self)
        with self._locks.setdefault(build, threading.Lock()):
            if build not in self._stages:
                self._stages[build] = materialize(build(self))
            return self._stages[build]

    def _shared_rows(self, table: str, *columns: str) -> DataFrame | None:
        """Select the key and ``columns`` from the deduplicated table shared by all reports, if any."""
        should_share = (
            self._stages is not None
            and table in FREQUENTLY_READ_TABLES
            and self._may_repeat(table)
        )
        if not (
            should_share and {*columns} <= {*TABLES[table].names} and self.is_large
        ):
            return None
        with self._locks.setdefault(table, threading.Lock()):
            if table not in self._unique:
                self._unique[table] = self._unique_rows(table)
        df = self._unique[table]
        return None if df is None else df.select(get_primary_key(table), *columns)

    def _unique_rows(self, table: str) -> DataFrame | None:
        """Deduplicate and materialize a table, or return None if rows with the same key conflict.

        With conflicts, which rows count as duplicates depends on the columns each report selects.
        """
        df, key = self.delivered(table), get_primary_key(table)
        df = df.select(*[name for name in TABLES[table].names if name in df.columns])
        null_key_df = df.filter(isnull(key)).distinct()
        deduplicated_df = materialize(
            PartitionPlan.of(df, key).apply(DataFrame.distinct, df).union(null_key_df)
        )
        return (
            deduplicated_df
            if find_duplicate_keys(deduplicated_df, [key]).count() == 0
            else None
        )

    def _may_repeat(self, table: str) -> bool:
        return self._repeats and table in TABLES_WITH_DUPLICATES

    def _reading_with(self, read: Reader) -> Store:
        return Store(self.spark, read, self._inspect, self._stream, self._repeats)


Source = Store | str | os.PathLike


@functools.lru_cache(maxsize=256)
def _validate_export_schema(
    spark: SparkSession, table: str, path: str, file_format: str, stamp: tuple
) -> None:
    """Validate an export's schema. Cached per ``stamp``, as schema inference runs a Spark job."""
    Store.from_frames(spark, **{table: spark.read.load(path, file_format)}).check(
        [table]
    )


def _columns_with_null_flags(df: DataFrame) -> list[Column]:
    """Return each column followed by its null flag, for hashing.

    Spark's hash skips nulls, so it would otherwise miss a value that moved to the next column.
    """
    return [column for name in df.columns for column in (col(name), isnull(name))]


def shared_stage(build: Callable[[Store], DataFrame]) -> Callable[[Store], DataFrame]:
    """Decorate an expensive stage that several reports share.

    For a single report the stage stays in the query plan, which preserves predicate pushdown. On a
    store from :meth:`Store.sharing_stages` it is materialized once and reused by all reports.
    """

    @functools.wraps(build)
    def wrapper(store: Store) -> DataFrame:
        return store.stage(build)

    return wrapper
