"""Connected components over integer IDs, using graph contraction in bounded-size partitions."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from tracktill.llm.arrays import mix64
from tracktill.llm.tasks import Batches
from tracktill.operators.joins import join_summary
from tracktill.scratch import Workspace

EDGES_PER_TASK = 1_000_000


def find_min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest reachable node for each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_roots(edges: DataFrame, num_partitions: int, salt: int) -> DataFrame:
    """Map each ``id`` to the lowest-hash node reachable within any single partition."""

    def find_roots(batches: Batches) -> Batches:
        endpoints = [
            np.column_stack([batch["left"], batch["right"]]) for batch in batches
        ]
        nodes = np.concatenate([np.zeros((0, 2), np.int64), *endpoints]).ravel()
        hashes = mix64(nodes.view(np.uint64) ^ mix64(np.array([salt + 1], np.uint64)))
        hashes, first_idx, local_ids = np.unique(hashes.view(np.int64), True, True)
        roots = find_min_reachable_nodes(len(hashes), local_ids[0::2], local_ids[1::2])
        nodes = nodes[first_idx]
        yield pa.record_batch(
            {"id": nodes, "leader": nodes[roots], "draw": hashes[roots]}
        )

    local_roots = edges.repartition(num_partitions).mapInArrow(
        find_roots, "id long, leader long, draw long"
    )
    return local_roots.groupBy("id").agg(min_by("leader", "draw").alias("component"))


def relabel_by_component(
    df: DataFrame, id_col: str, components: DataFrame
) -> DataFrame:
    """Replace each ID in ``id_col`` with its component label, leaving unmatched IDs unchanged."""
    joined = df.join(components.toDF(id_col, "_component"), id_col, "left")
    return joined.withColumn(id_col, coalesce("_component", id_col)).select(*df.columns)


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` to each ``id`` in the ``left`` and ``right`` columns of ``edges``.

    Each component is labelled with an arbitrary member's ID. Edges are partitioned evenly,
    regardless of their endpoints. Each task contracts its local components, and the remaining edges
    between contracted nodes feed the next iteration. Contracting into the lowest-hash node shrinks
    even a single long chain by a constant factor per iteration.
    """
    levels = []
    for salt in itertools.count():
        edges, num_edges = workspace.keep_and_count(edges.select("left", "right"))
        num_partitions = max(1, math.ceil(num_edges / edges_per_task))
        levels.append(workspace.keep(_find_local_roots(edges, num_partitions, salt)))
        if num_partitions == 1:
            break
        edges = relabel_by_component(
            relabel_by_component(edges, "left", levels[-1]), "right", levels[-1]
        )
        edges = edges.filter(col("left") != col("right")).distinct()
    components = levels.pop()
    for level in reversed(levels):
        components = workspace.keep(
            relabel_by_component(level, "component", components)
        )
    return components


def label_by_min_id(components: DataFrame) -> DataFrame:
    min_ids = components.groupBy("component").agg(F.min("id").alias("lowest"))
    joined = join_summary(components, min_ids, "component")
    return joined.select("id", col("lowest").alias("component"))
