"""Distributed ranks, running sums and ntiles over a whole table.

An unpartitioned window moves every row to one task. These helpers use range partitioning instead:
each partition is ranked independently, then offset by the totals of the preceding partitions.
"""

import bisect
import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tracktill.operators.joins import null_safe_join
from tracktill.operators.sketches import RANK_ERROR, rough_quantiles
from tracktill.scratch import materialize

SortOrder = Sequence[Column | str]

UNBOUNDED_PRECEDING = Window.unboundedPreceding


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    n: int,
    rank_fn: Callable[[], Column] = row_number,
) -> DataFrame:
    """Return the rows in the top ``n`` ranks of each group, with the rank in ``rnk``.

    Pass ``F.rank`` or ``F.dense_rank`` to keep ties. Filtering directly on the rank lets each task
    shuffle only its local top rows, so a large group never lands in one partition in full.
    """
    ranked = rows.withColumn(
        "rnk", rank_fn().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(col("rnk") <= n).withColumn("rnk", col("rnk").cast("bigint"))


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group, order, 1).drop("rnk")


def _with_range_partition_id(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_range``.

    Range bounds are sampled, so the result is materialized to keep the ids stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def with_running_sums(
    rows: DataFrame, order: SortOrder, group: Sequence[str] = (), **terms: Column
) -> DataFrame:
    """Add an inclusive running sum of each term, over the whole table or per ``group``.

    ``order`` must have no ties within a group. Groups can be any size, since a group can span
    multiple range partitions.
    """
    partitioned = _with_range_partition_id(
        rows.withColumn("_group", struct(lit(0), *group)), [*group, *order]
    )
    terms = {name: zeroifnull(term) for name, term in terms.items()}
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(UNBOUNDED_PRECEDING, -1)
    )
    # Only one group can span a partition boundary, so this has at most one row per partition.
    offsets = (
        partitioned.groupBy("_range", "_group")
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .withColumns({f"_{name}": F.sum(name).over(preceding) for name in terms})
        .drop(*terms)
        .dropna()
    )
    window = (
        Window.partitionBy("_range", *group)
        .orderBy(*order)
        .rowsBetween(UNBOUNDED_PRECEDING, 0)
    )
    return partitioned.join(broadcast(offsets), ["_range", "_group"], "left").select(
        *rows.columns,
        *[
            (zeroifnull(f"_{name}") + F.sum(term).over(window)).alias(name)
            for name, term in terms.items()
        ],
    )


def with_row_number(
    rows: DataFrame, order: SortOrder, group: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based row number as ``rnk``, over the whole table or per ``group``."""
    return with_running_sums(rows, order, group, rnk=lit(1))


def with_rank(rows: DataFrame, measure: str, dense: bool = False) -> DataFrame:
    """Add a global rank by descending ``measure`` as ``rnk``; ties share a rank, nulls rank last.

    Only distinct values are sorted, so any number of rows can tie.
    """
    rows = materialize(rows)
    value_counts = rows.groupBy(measure).agg(F.count("*").alias("_ties"))
    increment = lit(1) if dense else col("_ties")
    ranks = with_running_sums(value_counts, [desc(measure)], _through=increment).select(
        measure, (col("_through") - increment + 1).alias("rnk")
    )
    return null_safe_join(rows, ranks, [measure])


def _locate_position(position: int, sizes: Sequence[int]) -> tuple[int, int]:
    """Map a zero-based position to (partition index, offset), given the partition ``sizes``."""
    starts = [0, *itertools.accumulate(sizes)]
    index = bisect.bisect_right(starts, position) - 1
    return index, position - starts[index]


def get_rows_at_positions(
    rows: DataFrame, order: SortOrder, positions: Sequence[int]
) -> list[Row]:
    """Return the rows at a few zero-based positions, sorting only the partitions that hold them."""
    partitioned = _with_range_partition_id(rows, order)
    range_ids, sizes = zip(*sorted(partitioned.groupBy("_range").count().collect()))
    locations = [
        (range_ids[i], offset)
        for i, offset in (_locate_position(pos, sizes) for pos in positions)
    ]
    offset_in_range = (
        row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    )
    candidates = (
        partitioned.filter(col("_range").isin([range_id for range_id, _ in locations]))
        .select("_range", offset_in_range.alias("_place"), struct(*rows.columns))
        .filter(col("_place").isin([offset for _, offset in locations]))
    )
    rows_by_location = {
        (range_id, offset): row for range_id, offset, row in candidates.collect()
    }
    return [rows_by_location[location] for location in locations]


def get_tile_start_positions(row_count: int, num_tiles: int) -> list[int]:
    """Return the zero-based start of each tile after the first; earlier tiles get extra rows."""
    size, remainder = divmod(row_count, num_tiles)
    starts = (tile * size + min(tile, remainder) for tile in range(1, num_tiles))
    return [start for start in starts if start < row_count]


def _approx_sort_key(measure: str) -> Column:
    """Return a double that is non-decreasing in ``measure``, with nulls first."""
    return coalesce(col(measure).cast("double"), lit(-math.inf))


@dataclass(frozen=True)
class _TileBoundary:
    """A tile's start ``position`` by ``measure``, with estimated bounds ``low`` and ``high``."""

    measure: str
    position: int
    low: float
    high: float

    def zones(self) -> list[Column]:
        value = _approx_sort_key(self.measure)
        return [value < self.low, value.between(self.low, self.high), value > self.high]


def _get_boundary_rows(
    rows: DataFrame, boundaries: Sequence[_TileBoundary], tie_breakers: Sequence[str]
) -> list[tuple]:
    """Return the measure and ``tie_breakers`` values at each boundary.

    Exact counts determine which zone to sort: below, within or above the estimated bounds.
    """
    if not boundaries:
        return []
    zones = [boundary.zones() for boundary in boundaries]
    zone_sizes = rows.agg(
        *[array(*map(count_if, filters)) for filters in zones]
    ).collect()[0]
    entries, positions, stacked_count = [], [], 0
    for i, (boundary, sizes) in enumerate(zip(boundaries, zone_sizes)):
        zone, offset = _locate_position(boundary.position, sizes)
        entry = struct(lit(i).alias("_cut"), col(boundary.measure).alias("_value"))
        entries.append(when(zones[i][zone], entry))
        positions.append(stacked_count + offset)
        stacked_count += sizes[zone]
    stacked = rows.select(inline(array(*entries)), *tie_breakers).filter(
        isnotnull("_cut")
    )
    return [
        row[1:] for row in get_rows_at_positions(stacked, stacked.columns, positions)
    ]


def with_ntiles(
    rows: DataFrame,
    measures: Mapping[str, str],
    tie_breakers: Sequence[str],
    num_tiles: int = 3,
) -> DataFrame:
    """Add an exact global ``ntile(num_tiles)`` column for each of several measures.

    ``measures`` maps each output column to the numeric column to sort by, ascending with nulls
    first. ``tie_breakers`` must uniquely identify a row. A quantile sketch estimates each tile
    boundary, only nearby rows are sorted to find the exact boundary row, and every row is then
    compared with those. The full table is never shuffled, and the sketch affects only performance.
    """
    if num_tiles < 2:
        raise ValueError("There must be at least two tiles")
    rows = materialize(rows)
    margin = min(RANK_ERROR, 1 / (2 * num_tiles))
    quantiles = [
        tile / num_tiles + delta
        for tile in range(1, num_tiles)
        for delta in (-margin, margin)
    ]
    approx_keys = {
        name: _approx_sort_key(measure) for name, measure in measures.items()
    }
    boundaries = {
        (name, position): _TileBoundary(
            measures[name], position, *bounds[2 * i : 2 * i + 2]
        )
        for name, count, bounds in sorted(
            rough_quantiles(rows, approx_keys, quantiles).collect()
        )
        for i, position in enumerate(get_tile_start_positions(count, num_tiles))
    }

    tile_numbers = dict.fromkeys(measures, lit(1))
    for (name, _), first_row in zip(
        boundaries, _get_boundary_rows(rows, list(boundaries.values()), tie_breakers)
    ):
        sort_cols = [measures[name], *tie_breakers]
        boundary_values = [
            lit(value).cast(rows.schema[column].dataType).alias(column)
            for column, value in zip(sort_cols, first_row)
        ]
        tile_numbers[name] += (struct(*sort_cols) >= struct(*boundary_values)).cast(
            "int"
        )
    return rows.withColumns(tile_numbers)
