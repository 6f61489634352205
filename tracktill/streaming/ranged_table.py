"""A stored table partitioned by ID range, so a batch processes only the affected partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, collect_set, lit, pmod
from pyspark.sql.types import StructType

from tracktill.sources.stored_table import StoredTable

RANGE_COLUMN = "id_range"

# Range IDs wrap around at this value, which caps the partition count even for sparse keys.
MAX_RANGES = 16_384


class RangePartitionedTable:
    """A table partitioned on a non-null ``key``, in ranges of ``ids_per_range`` consecutive IDs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        ids_per_range: int,
    ):
        self._table = StoredTable(spark, folder, partition_by=RANGE_COLUMN)
        partition_spec = {"ids_per_range": ids_per_range}
        self._table.create(
            StructType.fromDDL(schema).add(
                RANGE_COLUMN, "long", metadata=partition_spec
            )
        )
        stored_spec = self._table.schema[RANGE_COLUMN].metadata
        if stored_spec != partition_spec:
            raise ValueError(f"{self._table.folder} was started with {stored_spec}")
        self._range = pmod(call_function("div", key, lit(ids_per_range)), MAX_RANGES)

    @property
    def notes(self) -> dict:
        return self._table.notes

    def ranges_of(self, rows: DataFrame) -> list[int]:
        return [
            range_id for (range_id,) in rows.select(self._range).distinct().collect()
        ]

    def ranges_seen(self) -> Column:
        """Return an aggregate of distinct range IDs that can be observed without an extra scan."""
        return collect_set(self._range)

    def read(self, range_ids: list[int] | None = None) -> DataFrame:
        """Read the given ranges (default: all) without listing files in other partitions."""
        rows = (
            self._table.read()
            if range_ids is None
            else self._table.read_partitions(range_ids)
        )
        return rows.drop(RANGE_COLUMN)

    def replace(self, range_ids: list[int], rows: DataFrame, **notes) -> None:
        """Replace the given ranges with ``rows``. Large partitions are split across tasks."""
        rebalanced = rows.withColumn(RANGE_COLUMN, self._range).hint(
            "rebalance", RANGE_COLUMN
        )
        self._table.replace_partitions(rebalanced, range_ids, **notes)
