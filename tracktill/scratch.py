"""Materialize intermediate results to shared storage so that they survive executor loss."""

import contextlib
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracktill.session import is_local_mode
from tracktill.sources.files import resolve_hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracktill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tracktill/{prefix}-{uuid.uuid4().hex}"


def _write_scratch(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, str]:
    scratch_dir = new_scratch_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir), scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are deleted on application exit.

    Like a checkpoint, this truncates the lineage. Unlike one, the result has size statistics for
    planning downstream joins and supports column pruning.
    """
    materialized_df, scratch_dir = _write_scratch(rows.sparkSession, rows)
    fs, path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
    fs.deleteOnExit(path)
    return materialized_df


def _observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate ``metrics`` in the same pass."""
    rows, observation = _observe_metrics(rows, metrics)
    return materialize(rows), observation.get


class Workspace(contextlib.AbstractContextManager):
    """Context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folders: dict[DataFrame, str] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the files are deleted on release or context exit."""
        materialized_df, scratch_dir = _write_scratch(self._spark, rows)
        self._own_folders[materialized_df] = scratch_dir
        return materialized_df

    def keep_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        rows, observation = _observe_metrics(rows, metrics)
        return self.keep(rows), observation.get

    def keep_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        materialized_df, metrics = self.keep_and_measure(rows, count=count("*"))
        return materialized_df, metrics["count"]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this workspace. They must not be read afterwards."""
        for table in tables:
            fs, path = resolve_hadoop_path(self._spark, self._own_folders.pop(table))
            fs.delete(path, True)

    def __exit__(self, *exc_info) -> None:
        self.release(*self._own_folders)


@contextlib.contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block so that streams don't leak files."""
    with Workspace(spark) as workspace:
        yield workspace.keep(rows)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
