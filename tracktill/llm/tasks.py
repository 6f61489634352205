"""Helpers for running vectorised code in Spark tasks on size-bounded chunks of text."""

import ctypes
import math
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tracktill.llm.arrays import chunk_slices
from tracktill.operators.joins import broadcast_if_small

# Chunk size limit, since intermediate arrays are tens of times larger than their input text.
# A text that exceeds the limit gets its own chunk.
PORTION_BYTES = 1 << 20

# For row-wise operations, smaller chunks give the same results with less memory.
ROW_WISE_BYTES = 1 << 18

# Per-row overhead added to the text size, so that the number of rows per chunk is also bounded.
ROW_BYTES = 256

SUMS_PER_ROW = 16

Batches = Iterator[pa.RecordBatch]


def sanitise_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text``, avoiding name collisions with an operator's own columns."""
    return docs.select(
        col(id_col).cast("long").alias("id"), sanitise_text(text_col).alias("text")
    )


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Spark reuses Python workers across tasks, with a pool for each function type. Each worker's
    allocators would otherwise retain their peak memory usage, even while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_and_release_memory(batches: Iterable) -> Iterator:
    """Yield a task's input batches, then release the worker's unused memory."""
    yield from batches
    release_memory()


def text_chunk_slices(
    texts: pa.Array, max_bytes: int = PORTION_BYTES
) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = PORTION_BYTES
) -> Batches:
    """Split batches so that each one's ``text`` column holds roughly ``max_bytes`` at most."""
    for batch in iter_and_release_memory(batches):
        for chunk_slice in text_chunk_slices(batch["text"], max_bytes):
            yield batch[chunk_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = ROW_WISE_BYTES,
) -> Callable[[str], Column]:
    """Wrap a vectorised text function in an Arrow UDF that is called with a column name."""

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_and_release_memory(batches):
            for chunk_slice in text_chunk_slices(texts, max_bytes):
                yield func(texts[chunk_slice].cast(pa.string()))

    return lambda column: text_udf(sanitise_text(column))


def sum_partition_arrays(
    rows: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``aggregate_partition`` returns for each partition.

    The arrays are reshaped into narrow rows and summed with a regular aggregation, so no task holds
    more than one array and only the total is collected to the driver.
    """
    size = math.prod(shape)
    num_rows = math.ceil(size / SUMS_PER_ROW)
    sum_cols = [f"sum_{column}" for column in range(SUMS_PER_ROW)]

    def compute_partial_sums(batches: Batches) -> Batches:
        matrix = np.zeros((num_rows, SUMS_PER_ROW))
        matrix.ravel()[:size] = aggregate_partition(batches).ravel()
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T], ["row", *sum_cols]
        )
        del matrix
        release_memory()

    schema = ", ".join(["row long", *(f"{name} double" for name in sum_cols)])
    sums = (
        rows.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .sum(*sum_cols)
        .toArrow()
    )
    row_indices, *columns = (column.to_numpy() for column in sums.columns)
    total = np.zeros((num_rows, SUMS_PER_ROW))
    total[row_indices] = np.column_stack(columns)
    return total.ravel()[:size].reshape(shape)


def exclude_keys(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on ``key`` with ``excluded_keys``, a materialised single-column table."""
    key_col = f"key_{uuid.uuid4().hex}"
    excluded_keys = broadcast_if_small(
        excluded_keys.toDF(key_col), excluded_keys.count()
    )
    return rows.join(excluded_keys, key == col(key_col), "left_anti")
