"""Versioned Parquet tables with atomic commits.

Every write goes to a new subfolder, and then a small commit file lists the subfolders that make up
the table. Readers use the latest commit, so they never see a partial write::

    totals/write_no=1/part-*.parquet
    totals/write_no=2/part-*.parquet
    totals/_commits/2.json

A commit also stores job metadata (``notes``), such as the last batch ID, so data and progress are
committed atomically. Concurrent writers are not supported. Files are never overwritten or deleted.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from tracktill.operators.joins import null_safe_join
from tracktill.scratch import materialized, create_local_dataframe
from tracktill.sources.catalog import (
    BucketSpec,
    create_database,
    create_or_update_table,
    write_bucketed,
)
from tracktill.sources.files import Folder

WRITE_NO = "write_no"

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# After this many appends or upserts, the next one compacts the small recent writes.
MAX_INCREMENTS = 24


@dataclasses.dataclass(frozen=True)
class Commit:
    """A table snapshot: the base data in ``folders``, with ``upserts`` merged on ``key``."""

    version: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    buckets: Sequence | None = None
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    increments: int = 0
    notes: dict = dataclasses.field(default_factory=dict)

    @property
    def writes(self) -> list[str]:
        """The top-level write directories referenced by this commit, oldest first."""
        return _get_write_dirs([*self.folders, *self.upserts])


class StoredTable:
    """A versioned table in ``folder``. Only writers need ``key`` and ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.key = list(key)
        self.partition_by = partition_by
        self._files = Folder(spark, folder)
        self.folder = self._files.address
        self._last_seen = 0

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if there are no commits."""
        # Use exponential search, as listing the commits of a long-running stream would be slow.
        step = 1
        while step:
            if self._files.has(_commit_path(self._last_seen + step)):
                self._last_seen += step
                step *= 2
            else:
                step //= 2
        return self._last_seen

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        """The metadata from all commits, with the latest value for each key."""
        return self._commit().notes

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._commit().schema)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes don't affect it."""
        commit = self._commit(version)
        if not commit.version:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        schema = StructType.fromJson(commit.schema)
        rows = self._scan(commit.folders, schema).select(*schema.names)
        if commit.upserts:
            rows = _apply_upserts(
                rows, self._newest(commit.upserts, schema, commit.key), commit.key
            )
        return rows

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._advance(Commit(), {}, schema=schema.jsonValue())

    def replace(
        self,
        rows: DataFrame,
        inspect: Callable[[DataFrame], dict] | None = None,
        buckets: BucketSpec | None = None,
        **notes,
    ) -> None:
        """Replace the table's contents with ``rows``.

        ``inspect`` is called with the written rows before the commit. It returns additional commit
        metadata, or raises to abort the commit and leave the table unchanged.
        """
        current = self._commit()
        folders = self._write(rows, buckets)
        if inspect:
            notes |= inspect(self._scan(folders, rows.schema))
        empty_commit = Commit(
            current.version, rows.schema.jsonValue(), notes=current.notes
        )
        self._advance(empty_commit, notes, folders=folders, buckets=buckets)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` to the table."""
        current = self._commit()
        rows = _conform_to_schema(current, rows)
        retained, to_compact = self._kept_and_merged(current)
        if not current.folders:
            self.replace(rows, **notes)
        elif current.upserts or not retained:
            self.replace(self.read().unionByName(rows), **notes)
        else:
            if to_compact:
                rows = rows.unionByName(
                    self._scan(to_compact, self.schema).drop(WRITE_NO)
                )
            folders = [*retained, *self._write(rows)]
            self._advance(
                current,
                notes,
                folders=folders,
                increments=len(_get_write_dirs(retained)),
            )

    def upsert(self, rows: DataFrame, **notes) -> None:
        """Upsert ``rows`` using merge-on-read, replacing all existing rows with matching keys."""
        if not self.key:
            raise ValueError("An upsert needs the table's key")
        current = self._commit()
        rows = _conform_to_schema(current, rows)
        retained, to_compact = self._kept_and_merged(current)
        if not current.folders:
            self.replace(rows, **notes)
        elif len(retained) < len(current.folders):
            self.replace(_apply_upserts(self.read(), rows, self.key), **notes)
        else:
            if to_compact:
                rows = _apply_upserts(
                    self._newest(to_compact, self.schema, self.key), rows, self.key
                )
            upserts = [*retained[len(current.folders) :], *self._write(rows)]
            increments = len(_get_write_dirs(retained))
            self._advance(
                current, notes, key=self.key, upserts=upserts, increments=increments
            )

    def accumulate(
        self,
        increments: DataFrame,
        combine: Mapping[str, Callable] | None = None,
        **notes,
    ) -> None:
        """Aggregate ``increments`` (one row per key) with the existing rows and upsert the result.

        Each value column is summed unless ``combine`` maps it to another aggregate function.
        """
        if not self._commit().folders:
            self.upsert(increments, **notes)
            return
        value_cols = increments.drop(*self.key).columns
        agg_exprs = [
            (combine or {}).get(name, F.sum)(name).alias(name) for name in value_cols
        ]
        with materialized(self.spark, increments) as incoming:
            matched = null_safe_join(
                self.read(), incoming.select(*self.key), self.key, "left_semi"
            )
            self.upsert(
                matched.unionByName(incoming).groupBy(*self.key).agg(*agg_exprs),
                **notes,
            )

    def read_partitions(self, values: Iterable[date | int | None]) -> DataFrame:
        """Read only the partitions with the given values."""
        commit = self._commit()
        suffixes = self._partition_names(values)
        schema = StructType.fromJson(commit.schema)
        folders = [folder for folder in commit.folders if folder.endswith(suffixes)]
        return self._scan(folders, schema).select(*schema.names)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[date | int | None], **notes
    ) -> None:
        """Replace the given partitions with ``rows``, without rewriting other partitions."""
        current = self._commit()
        suffixes = self._partition_names(values)
        new_folders = self._write(_conform_to_schema(current, rows))
        if not all(folder.endswith(suffixes) for folder in new_folders):
            raise ValueError("Some rows lie outside the partitions to replace")
        retained = [
            folder for folder in current.folders if not folder.endswith(suffixes)
        ]
        schema = current.schema or rows.schema.jsonValue()
        self._advance(current, notes, schema=schema, folders=retained + new_folders)

    def add_column(self, name: str, kind: DataType) -> None:
        """Add a nullable column to the schema if it is missing, without rewriting data files."""
        schema = self.read().schema
        for field in schema:
            if field.name.lower() == name.lower():
                if field.dataType != kind:
                    raise ValueError(
                        f"{field.name} exists as {field.dataType.simpleString()}"
                    )
                return
        new_schema = StructType([*schema, StructField(name, kind)])
        self._advance(self._commit(), {}, schema=new_schema.jsonValue())

    def publish(self, database: str, table_name: str) -> None:
        """Register the current snapshot as a catalog table so it can be queried with SQL."""
        commit = self._commit()
        if self.partition_by or commit.upserts or len(commit.folders) != 1:
            raise ValueError(
                "Only a table that was written in one piece can be published"
            )
        create_database(self.spark, database, self.folder.rpartition("/")[0])
        create_or_update_table(
            self.spark,
            f"`{database}`.`{table_name}`",
            f"{self.folder}/{commit.folders[0]}",
            StructType.fromJson(commit.schema),
            BucketSpec(*commit.buckets) if commit.buckets else None,
        )

    def stale_folders(self, keep_versions: Iterable[int] = ()) -> list[str]:
        """List write directories unused by the latest commit or ``keep_versions``, for cleanup."""
        in_use = set().union(
            *(self._commit(version).writes for version in (None, *keep_versions))
        )
        write_dirs = [
            name for name in self._files.names() if name.startswith(f"{WRITE_NO}=")
        ]
        return [f"{self.folder}/{name}" for name in write_dirs if name not in in_use]

    def _kept_and_merged(self, commit: Commit) -> tuple[list[str], list[str]]:
        """Return the folders to retain and the folders to compact in the next append or upsert.

        A write is retained while it is larger than all later writes combined. A large table is thus
        rewritten only once its changes reach its own size, however many batches that takes.
        """
        folders = [*commit.folders, *commit.upserts]
        if commit.increments < MAX_INCREMENTS:
            return folders, []
        sizes = [self._files.size(write_dir) for write_dir in commit.writes]
        compaction_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        retained_writes = commit.writes[: next(compaction_starts, len(sizes) - 1)]
        retained = [
            folder for folder in folders if folder.partition("/")[0] in retained_writes
        ]
        return retained, folders[len(retained) :]

    def _newest(
        self, upserts: Sequence[str], schema: StructType, key: Sequence[str]
    ) -> DataFrame:
        """Return each key's rows from the latest upsert that contains that key."""
        updates = self._scan(upserts, schema)
        if len(upserts) > 1:
            latest_writes = updates.groupBy(*key).agg(F.max(WRITE_NO).alias(WRITE_NO))
            updates = null_safe_join(
                updates, latest_writes, [*key, WRITE_NO], "left_semi"
            )
        return updates.select(*schema.names)

    def _partition_names(self, values: Iterable[date | int | None]) -> tuple[str, ...]:
        names = (NULL_PARTITION if value is None else value for value in values)
        return tuple(f"/{self.partition_by}={name}" for name in names)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        schema = StructType(list(schema)).add(WRITE_NO, "long")
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _write(self, rows: DataFrame, buckets: BucketSpec | None = None) -> list[str]:
        """Write to a directory that no earlier attempt has used and return the new data folders."""
        last_write_no = max(
            (int(name.partition("=")[2]) for name in self._commit().writes), default=0
        )
        candidates = (
            f"{WRITE_NO}={write_no}" for write_no in itertools.count(last_write_no + 1)
        )
        folder = next(name for name in candidates if not self._files.has(name))
        if buckets:
            write_bucketed(rows, f"{self.folder}/{folder}", buckets)
            return [folder]
        rows.write.parquet(f"{self.folder}/{folder}", partitionBy=self.partition_by)
        if not self.partition_by:
            return [folder]
        return [f"{folder}/{name}" for name in self._files.names(folder) if "=" in name]

    def _commit(self, version: int | None = None) -> Commit:
        version = self.version if version is None else version
        if not version:
            return Commit()
        return Commit(**json.loads(self._files.read(_commit_path(version))))

    def _advance(self, current: Commit, notes: dict, **overrides) -> None:
        commit = dataclasses.replace(
            current,
            version=current.version + 1,
            notes=current.notes | notes,
            **overrides,
        )
        commit_json = json.dumps(dataclasses.asdict(commit))
        self._files.create(_commit_path(commit.version), commit_json)


def _commit_path(version: int) -> str:
    return f"_commits/{version}.json"


def _get_write_dirs(folders: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(folder.partition("/")[0] for folder in folders))


def _apply_upserts(
    rows: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    return null_safe_join(rows, updates.select(*key), key, "left_anti").unionByName(
        updates
    )


def _conform_to_schema(commit: Commit, rows: DataFrame) -> DataFrame:
    """Select and cast columns to match the table schema, keeping all data files consistent."""
    if not commit.version:
        return rows
    schema = StructType.fromJson(commit.schema)
    return rows.select(*[col(field.name).cast(field.dataType) for field in schema])
