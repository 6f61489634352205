"""Helpers to run streaming queries and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tracktill.scratch import materialized
from tracktill.session import is_local_mode, apply_default_settings
from tracktill.sources.stored_table import StoredTable
from tracktill.streaming.ranged_table import RangePartitionedTable

# Deduplication state is never evicted, so it needs a state store on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, dropping duplicates however late they arrive."""
    return stream.dropDuplicates([key])


def run_streams(
    spark: SparkSession,
    output: str,
    trigger_interval: str | None,
    **writers: DataStreamWriter,
) -> None:
    """Run the named streaming queries concurrently until they terminate. Stop all if one fails."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = dict(STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark never coalesces small ones.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = apply_default_settings(spark, settings)
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = f"{output}/_progress/{name}"
            queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
        for key in applied_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[..., None],
    output: str,
    trigger_interval: str | None,
    **metrics: Column,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The batch is materialized first, so streaming state is updated exactly once however often
    ``process_batch`` reads it, and its joins use adaptive query execution as in a batch job.
    ``metrics`` are aggregates observed during materialization and passed as keyword arguments.
    """
    spark = stream.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        if metrics:
            batch_df = batch_df.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        with materialized(spark, batch_df) as materialized_df:
            process_batch(
                materialized_df, batch_id, **(observation.get if metrics else {})
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(
        materialize_and_process
    )
    run_streams(spark, output, trigger_interval, updates=writer)


def is_batch_uncommitted(
    table: StoredTable | RangePartitionedTable, batch_id: int
) -> bool:
    """Return whether ``table`` has yet to commit this batch.

    Spark can replay the last batch after a restart, so this check keeps writes idempotent.
    """
    return table.notes.get("batch", -1) < batch_id


def upsert_updates(
    stream: DataFrame, table: StoredTable, output: str, trigger_interval: str | None
) -> None:
    """Keep ``table`` in sync with a streaming aggregation by upserting only the changed rows."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(table, batch_id):
            table.upsert(batch_df, batch=batch_id)

    table.create(stream.schema)
    for_each_batch(stream, upsert_batch, output, trigger_interval)
