"""Partition data by key, with a bounded number of rows per task.

Spark sizes a task by the compressed bytes it reads. Narrow rows take over ten times that space in a
hash table, and rows exploded after the shuffle take far more, so such tasks spill to disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, when, zeroifnull

ROWS_PER_TASK = 500_000

# Rows sampled per task to estimate the load. The estimate does not affect results.
PROBES_PER_TASK = 1_000


def estimate_num_partitions(rows: float) -> int:
    """Return the number of partitions needed for the given row count."""
    return max(1, math.ceil(rows / ROWS_PER_TASK))


@dataclass(frozen=True)
class PartitionPlan:
    """A partition ``key``, its number of ``tasks``, and the ``hot`` keys too large for one task."""

    key: str
    tasks: int
    hot: Sequence = ()

    @classmethod
    def of(cls, rows: DataFrame, key: str, weight: Column | float = 1) -> PartitionPlan:
        """Build a plan from a sample of ``rows``, each of which will expand to ``weight`` rows.

        A hot key fills a task by itself, so no more keys are collected than there are tasks.
        """
        fraction = min(1.0, PROBES_PER_TASK / ROWS_PER_TASK)
        sample = (
            rows.select(key, lit(weight).alias("_weight"))
            .sample(fraction, seed=0)
            .dropna()
        )
        key_loads = sample.groupBy(key).agg(
            (F.sum("_weight") / fraction).alias("_load")
        )
        hot_keys_agg = collect_list(when(col("_load") > ROWS_PER_TASK, col(key)))
        total_load, hot_keys = key_loads.agg(
            zeroifnull(F.sum("_load")), hot_keys_agg
        ).first()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            key, max(estimate_num_partitions(total_load), parallelism), sorted(hot_keys)
        )

    def apply(
        self,
        transform: Callable[..., DataFrame],
        *dfs: DataFrame,
        if_hot: Callable[..., DataFrame] | None = None,
    ) -> DataFrame:
        """Apply ``transform``, which must handle each key independently, to non-null keys.

        Each input is shuffled once, so grouping, ranking and joining by the key need no further
        shuffle. Rows with hot keys are passed without repartitioning to ``if_hot`` (by default,
        ``transform``), so Spark can partially aggregate them or split them in a skew join.
        """
        key = col(self.key)
        is_regular = ~key.isin(*self.hot) if self.hot else key.isNotNull()
        result = transform(
            *[df.filter(is_regular).repartition(self.tasks, key) for df in dfs]
        )
        if not self.hot:
            return result
        hot_dfs = [df.filter(key.isin(*self.hot)) for df in dfs]
        return result.unionByName((if_hot or transform)(*hot_dfs))
