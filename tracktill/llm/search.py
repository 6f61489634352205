"""Exact top-k search by integer inner product, using tiled matrix multiplication.

Queries are hash-partitioned into blocks and the corpus into shards, so neither has to fit in
memory. Each task multiplies one block by one shard and selects each query's top k without a full
sort. The per-shard results are then merged by a tree reduction with bounded fan-in.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tracktill.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from tracktill.scratch import materialize_with_metrics

# Integer sums up to this magnitude are exact in double precision.
MAX_EXACT_DOUBLE = 2.0**52

MAX_SCORE = 2**63 - 1
EXCLUDED_SCORE = -MAX_SCORE - 1

SCORES_PER_BATCH = 1 << 20


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, dict]:
    vector = col("vector")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    vectors = (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .filter(isnotnull("id") & is_finite)
        .groupBy("id")
        .agg(F.max(vector).alias("vector"))
    )
    return materialize_with_metrics(vectors, count=count("*"))


def _quantise(table: pa.Table, dim: int, scale: int) -> np.ndarray:
    """Quantise and zero-pad vectors, storing the integers as doubles for matrix multiplication."""
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return np.nan_to_num(np.floor(matrix * scale))


def _inner_products(
    queries: np.ndarray, shard: np.ndarray, max_abs: np.ndarray
) -> np.ndarray:
    """Compute exact inner products. ``max_abs`` holds each shard row's maximum absolute value."""
    with np.errstate(invalid="ignore", over="ignore"):
        scores = (queries @ shard.T).astype(np.int64)
        l1_norms = np.abs(queries).sum(axis=1)
        for row in np.flatnonzero(l1_norms * max_abs.max() >= MAX_EXACT_DOUBLE):
            for column in np.flatnonzero(l1_norms[row] * max_abs >= MAX_EXACT_DOUBLE):
                exact_score = sum(
                    int(a) * int(b) for a, b in zip(queries[row], shard[column])
                )
                scores[row, column] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    mask = scores >= threshold
    for row in np.flatnonzero(mask.sum(axis=1) > k):
        excess_ties = mask[row].sum() - k
        mask[row, np.flatnonzero(scores[row] == threshold[row])[-excess_ties:]] = False
    return mask & (scores != EXCLUDED_SCORE)


def _search_tile(tile: pa.Table, k: int, scale: int, skip_own: bool) -> pa.Table:
    query_rows = tile.filter(tile["is_query"])
    corpus_rows = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    dim = pc.max(pc.list_value_length(tile["vector"])).as_py()
    queries = _quantise(query_rows, dim, scale)
    shard = _quantise(corpus_rows, dim, scale)
    query_ids = query_rows["id"].to_numpy()
    corpus_ids = corpus_rows["id"].to_numpy()
    max_abs = np.abs(shard).max(axis=1, initial=0)

    matches = [np.zeros((3, 0), np.int64)]
    batch_size = max(1, SCORES_PER_BATCH // max(len(corpus_ids), 1))
    for start in range(0, len(queries) if len(corpus_ids) else 0, batch_size):
        scores = _inner_products(queries[start : start + batch_size], shard, max_abs)
        if skip_own:
            scores[query_ids[start : start + batch_size, None] == corpus_ids] = (
                EXCLUDED_SCORE
            )
        rows, columns = np.nonzero(_top_k_mask(scores, k))
        matches.append(
            np.array([start + rows, -scores[rows, columns], corpus_ids[columns]])
        )
    rows, negated_scores, match_ids = np.hstack(matches)
    lengths = np.bincount(rows, minlength=len(queries))
    top_matches = to_list_array(
        to_struct_array(negated_score=negated_scores, id=match_ids),
        lengths_to_offsets(lengths),
    )
    return pa.table(
        {"query_id": query_ids, "shard": query_rows["shard"], "best": top_matches}
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    scale: int = 256,
    skip_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = 16_384,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, match id and ``score``.

    Each component x is quantised to ``floor(scale * x)``. The score is the exact inner product,
    clamped to the range of a long. Ties are broken by lowest id. ``skip_own`` excludes the corpus
    row with the query's own id. Blocks and shards hold at most about ``tile_rows`` rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored. A query with fewer than ``k`` candidates returns them all, or no rows if it has none.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    queries, query_metrics = _filter_valid_vectors(queries, id_col, vector_col)
    corpus, corpus_metrics = _filter_valid_vectors(corpus, id_col, vector_col)
    num_blocks = max(1, math.ceil(query_metrics["count"] / tile_rows))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(corpus_metrics["count"] / tile_rows),
        math.ceil(2 * parallelism / num_blocks),
    )

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.withColumns(
            {
                partition_col: pmod(xxhash64("id"), num_partitions).cast("int"),
                "is_query": lit(partition_col == "block"),
            }
        ).withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))

    top_matches = (
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
        .unionByName(assign_tiles(corpus, "shard", num_shards, "block", num_blocks))
        .groupBy("block", "shard")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, scale, skip_own),
            "query_id long, shard int, best array<struct<negated_score: long, id: long>>",
        )
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
    while num_shards > 1:
        parent_shard = floor(col("shard") / fan_in).alias("shard")
        top_matches = top_matches.groupBy("query_id", parent_shard).agg(
            merged_top_k.alias("best")
        )
        num_shards = math.ceil(num_shards / fan_in)
    return top_matches.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias(id_col),
        (-col("col.negated_score")).alias("score"),
    )
