"""Join helpers for broadcast hints, skew handling and null-safe keys."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64, zeroifnull

# Tens of megabytes in memory, for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

# For (id, string) tables, where each row takes about NAME_ROW_BYTES in addition to the string.
MAX_BROADCAST_BYTES = 100_000_000
NAME_ROW_BYTES = 40


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def can_broadcast_names(names: DataFrame) -> bool:
    """Measure an (id, string) table and return whether it is small enough to broadcast."""
    size_bytes = F.sum(zeroifnull(octet_length(names.columns[1])) + NAME_ROW_BYTES)
    return names.agg(zeroifnull(size_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a DataFrame with one row per key as the build side of a shuffle hash join.

    The probe side is streamed without sorting, so even its hottest key needs no extra memory.
    """
    return df.hint("shuffle_hash")


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``summary`` aggregated by the join key.

    Spark splits a skewed join partition only if both sides come directly from the join's own
    shuffle. An aggregate is already partitioned by its key and would skip that shuffle, leaving a
    hot key in one task, so it is first repartitioned by a different hash of the key.
    """
    join_keys = [on] if isinstance(on, str) else on
    return df.join(summary.repartition(xxhash64(*join_keys)), join_keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return functools.reduce(DataFrame.unionByName, dfs)
