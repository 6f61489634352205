"""Spark session setup and concurrency helpers. The settings affect performance, never results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOIN_SETTINGS = {
    # Several plans reuse a join's partitioning for an aggregation. By default, Spark would skip
    # skew join optimization to preserve that partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed files understate table size tenfold, so broadcasts rely mostly on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode the inputs are a few small files. With Spark's defaults they would be processed on
# one core, and much of the runtime would be spent recompiling the same generated code.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or locally if ``local_cores`` is set."""
    config = dict(STARTUP_SETTINGS)
    if local_cores:
        config |= LOCAL_SETTINGS
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    config.update(settings or {})
    spark = SparkSession.builder.appName("tracktill").config(map=config).getOrCreate()
    tune_joins(spark)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the runtime settings that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def tune_joins(spark: SparkSession) -> None:
    """Apply :data:`JOIN_SETTINGS` where unset. A user's broadcast threshold also applies to AQE."""
    settings = dict(JOIN_SETTINGS)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        del settings["spark.sql.adaptive.autoBroadcastJoinThreshold"]
    apply_default_settings(spark, settings)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Return the result of ``func`` for each item, submitting their Spark jobs concurrently.

    Jobs inherit the caller's job group and scheduler pool. Errors are raised only after all items
    have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
