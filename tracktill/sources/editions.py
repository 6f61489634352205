"""Versioned snapshots of related tables, such as a database or a ledger with its reports."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tracktill.sources.files import Folder
from tracktill.sources.stored_table import StoredTable

PREFIX = "edition="
SUCCESS_MARKER = "_FINISHED"


class Editions:
    """Multi-table snapshots. Each run writes a new subdirectory, committed by a success marker."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._files = Folder(spark, base_dir)

    def _newest_first(self) -> list[int]:
        names = (name for name in self._files.names() if name.startswith(PREFIX))
        return sorted((int(name.removeprefix(PREFIX)) for name in names), reverse=True)

    def current(self) -> str:
        """Return the directory of the latest committed snapshot."""
        for version in self._newest_first():
            if self._files.has(f"{PREFIX}{version}/{SUCCESS_MARKER}"):
                return f"{self._files.address}/{PREFIX}{version}"
        raise FileNotFoundError(f"No run has finished in {self._files.address}")

    def read(self, table: str) -> DataFrame:
        return StoredTable(self._spark, f"{self.current()}/{table}").read()

    @contextlib.contextmanager
    def new(self) -> Iterator[str]:
        """Yield the directory for a new snapshot, and commit it if the block succeeds."""
        name = f"{PREFIX}{max(self._newest_first(), default=0) + 1}"
        yield f"{self._files.address}/{name}"
        self._files.create(f"{name}/{SUCCESS_MARKER}", "")
