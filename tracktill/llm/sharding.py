"""Sharding by consistent hashing with bounded loads, using only DataFrame operations.

Every shard owns many virtual nodes on a hash ring, and a key belongs to the first node at or after
its own hash. No shard exceeds its capacity: keys that map to a full shard overflow clockwise to the
next node whose shard has capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with
bounded loads", 2018).

All keys in an *arc*, the segment between two adjacent nodes, probe the same sequence of nodes. They
are therefore numbered within their arc and assigned as ranges of row numbers, so the size of the
assignment table depends on the ring rather than on the data volume.
"""

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    when,
    xxhash64,
)

from tracktill.operators.joins import union_all
from tracktill.operators.ranking import with_row_number
from tracktill.scratch import Workspace, materialize

MAX_RING_NODES = 1 << 20


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each node's ``(position, shard)`` in ring order. Adding shards never moves a node."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    return sorted(
        (hash_node(s, node), s)
        for s in range(num_shards)
        for node in range(virtual_nodes)
    )


def compute_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Split a total capacity of ``num_rows * (1 + slack)``, rounded up, as evenly as possible."""
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _array_literal(values: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _with_arc(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Add ``arc``, the index of the first node at or after each ``point``, by binary search."""
    df = df.withColumn("arc", lit(0))
    sorted_positions = _array_literal(positions)
    for bit in reversed(range(len(positions).bit_length())):
        is_before_point = get(sorted_positions, col("arc") + (2**bit - 1)) < col(
            "point"
        )
        df = df.withColumn(
            "arc", col("arc") + when(is_before_point, 2**bit).otherwise(0)
        )
    return df.withColumn("arc", col("arc") % len(positions))


def _find_next_available_nodes(
    node_shards: Sequence[int], remaining_capacity: Sequence[int]
) -> list[int]:
    """For each node, return the first node at or after it whose shard has remaining capacity."""
    next_node = next(
        (node for node, shard in enumerate(node_shards) if remaining_capacity[shard]), 0
    )
    next_nodes = []
    for node in reversed(range(len(node_shards))):
        next_node = node if remaining_capacity[node_shards[node]] else next_node
        next_nodes.append(next_node)
    return next_nodes[::-1]


def _compute_placements(
    pending: DataFrame, node_shards: Sequence[int], capacities: Sequence[int]
) -> DataFrame:
    """Assign ranges of keys to a ``shard`` and a starting ``slot``.

    Each output row covers ``taken`` keys of an ``arc``, starting at row number ``first``.

    In each iteration, pending ranges are routed to their next available node, and every shard
    accepts them in ring order. Keys that hash directly to a shard therefore take priority over
    overflow keys, and every iteration that overflows fills at least one shard.
    """
    remaining_capacity = list(capacities)
    placements = []
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("arc")
    ) - col("count")
    with Workspace(pending.sparkSession) as workspace:
        while True:
            target_shards = [
                node_shards[node]
                for node in _find_next_available_nodes(node_shards, remaining_capacity)
            ]
            free_slots = (
                get(_array_literal(remaining_capacity), "shard") - preceding_count
            )
            allocations, metrics = workspace.keep_and_measure(
                pending.coalesce(1)
                .withColumn(
                    "shard", get(_array_literal(target_shards), "arc").cast("int")
                )
                .withColumn("taken", greatest(lit(0), least("count", free_slots)))
                .withColumn(
                    "slot", get(_array_literal(capacities), "shard") - free_slots
                ),
                refused=F.sum(col("count") - col("taken")),
            )
            placements.append(allocations.filter(col("taken") > 0).drop("count"))
            if not metrics["refused"]:
                return materialize(union_all(placements))
            for shard, assigned_count in (
                allocations.coalesce(1).groupBy("shard").sum("taken").collect()
            ):
                remaining_capacity[shard] -= assigned_count
            pending = allocations.filter(col("taken") < col("count")).select(
                "arc",
                (col("first") + col("taken")).alias("first"),
                (col("count") - col("taken")).alias("count"),
            )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot`` (row index within the shard).

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; without slack, shard
    sizes differ by at most one. More slack means fewer rows are reassigned when rows or shards are
    added. Every row is assigned, and the result does not depend on row order. Null is treated as a
    regular key. Rows that share a key are colocated until their shard is full, and their relative
    order is arbitrary.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} nodes, and slack cannot be negative"
        )
    positions, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    hashed = df.select(
        xxhash64(key_col).alias("point"),
        col(key_col).alias("key"),
        monotonically_increasing_id().alias("copy"),
        struct("*").alias("row"),
    )
    with Workspace(df.sparkSession) as workspace:
        rows_with_arc, num_rows = workspace.keep_and_count(_with_arc(hashed, positions))
        numbered = with_row_number(rows_with_arc, ["point", "key", "copy"], ["arc"])
        arc_counts = workspace.keep(
            rows_with_arc.groupBy("arc")
            .count()
            .withColumn("first", lit(1).cast("long"))
        )
        placements = _compute_placements(
            arc_counts, node_shards, compute_capacities(num_rows, num_shards, slack)
        )
    range_offset = col("rnk") - col("first")
    assigned_row = col("row").withField("shard", col("shard"))
    assigned_row = assigned_row.withField("slot", col("slot") + range_offset)
    # Safe to broadcast: an arc is split only when a shard fills up, so placements has at most one
    # row per node plus one per shard.
    return (
        numbered.join(broadcast(placements), "arc")
        .filter((range_offset >= 0) & (range_offset < col("taken")))
        .select(assigned_row.alias("row"))
        .select("row.*")
    )
