"""Exact set similarity join using Jaccard similarity.

Based on prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
With every set sorted by ascending item frequency, two similar sets must share an item in their
prefixes. Likewise, their first two shared items fall within a prefix one item longer, and so on.
Sets are therefore bucketed by a *path* of shared items, and a large bucket's path is extended as
long as that adds no pairs. Sets made up only of frequent items thus become candidates only when
their overlap is close to the threshold. No bucket is truncated, and no similar pair is missed.
"""

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tracktill.operators.baskets import Baskets
from tracktill.operators.joins import hint_shuffle_hash, union_all
from tracktill.operators.layout import PartitionPlan
from tracktill.operators.ranking import with_row_number
from tracktill.scratch import Workspace, materialize, materialize_with_metrics

# A path is extended only if that generates at most this many rows per candidate pair. The first
# extension has a much stricter limit, so that only large buckets start to split.
FIRST_ROWS_PER_PAIR = 0.25
ROWS_PER_PAIR = 6

# Number of 64-bit words in a set's parity sketch.
SKETCH_WORDS = 4


def _min_overlap(size1: Column, size2: Column, threshold: Fraction) -> Column:
    """Return the overlap that sets of these sizes need to reach the similarity ``threshold``."""
    numer, denom = threshold.as_integer_ratio()
    return call_function("div", (size1 + size2) * numer - 1, lit(numer + denom)) + 1


def _rank_items_by_rarity(
    owner_items: DataFrame, sizes: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return each owner's shared items, with rarity ``rnk`` and the minimum overlap ``needed``."""
    item_counts = materialize(
        owner_items.groupBy("item").agg(F.count("*").alias("holders"))
    )
    rarity_order = ["holders", "item"]

    def rank_regular_owners(items: DataFrame, owners: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy("owner").orderBy(*rarity_order))
        return items.join(hint_shuffle_hash(owners), "owner").withColumn(
            "rnk", rank.cast("bigint")
        )

    def rank_hot_owners(items: DataFrame, owners: DataFrame) -> DataFrame:
        return with_row_number(
            items.join(broadcast(owners), "owner"), rarity_order, ["owner"]
        )

    with_counts = owner_items.join(hint_shuffle_hash(item_counts), "item")
    ranked = PartitionPlan.of(owner_items, "owner").apply(
        rank_regular_owners, with_counts, sizes, if_hot=rank_hot_owners
    )
    size, (numer, denom) = col("size"), threshold.as_integer_ratio()
    min_partner_size = call_function("div", size * numer - 1, lit(denom)) + 1
    min_overlap = _min_overlap(
        size, greatest(min_partner_size, lit(min_size)), threshold
    )
    return (
        ranked.filter(col("holders") > 1)
        .drop("holders")
        .withColumn("needed", min_overlap)
    )


def _prefix_length(depth: int) -> Column:
    """Return the prefix length that covers the first ``depth`` items shared with a similar set."""
    return col("size") - col("needed") + depth


def _extend_paths(members: DataFrame, ranked: DataFrame, depth: int) -> DataFrame:
    """Extend each path to ``depth`` with every subsequent item within the prefix."""
    return (
        members.withColumn(
            "rnk", explode(sequence(col("rnk") + 1, _prefix_length(depth)))
        )
        .join(ranked.select("owner", "rnk", "item"), ["owner", "rnk"])
        .withColumns({"parent": col("path"), "path": xxhash64("path", "item")})
        .withColumn("depth", lit(depth))
        .select(*members.columns, "parent")
    )


def _pair_count(count: Column) -> Column:
    return count.cast("double") * (count - 1) / 2


def _select_extendable_paths(members: DataFrame, depth: int) -> DataFrame:
    """Return paths that are safe and cheap enough to extend to ``depth``, with their ``pairs``."""
    n_pairs = _pair_count(F.count("*"))
    max_rows = n_pairs * (FIRST_ROWS_PER_PAIR if depth == 2 else ROWS_PER_PAIR)
    can_extend = (F.sum(_prefix_length(depth) - col("rnk")) <= max_rows) & (
        F.min("needed") >= depth
    )
    paths = members.groupBy("path").agg(
        n_pairs.alias("pairs"), can_extend.alias("promising")
    )
    return paths.filter("promising").drop("promising")


def _select_paths_to_split(extendable: DataFrame, extended: DataFrame) -> DataFrame:
    """Return paths whose extension adds no pairs, with the new count in ``pairs_left``."""
    counts = extended.groupBy("parent", "path").count().groupBy("parent")
    counts = counts.agg(F.sum(_pair_count(col("count")))).toDF("path", "pairs_left")
    return extendable.join(counts, "path").filter(col("pairs_left") <= col("pairs"))


def _build_buckets(ranked: DataFrame, n_owners: int, workspace: Workspace) -> DataFrame:
    """Return the members of the final buckets. Splitting stops at about one pair per owner."""
    prefixes = ranked.filter(col("rnk") <= _prefix_length(1))
    members = prefixes.withColumns({"path": xxhash64("item"), "depth": lit(1)}).drop(
        "item"
    )
    final_buckets = []
    for depth in itertools.count(2):
        extendable, n_paths = workspace.keep_and_count(
            _select_extendable_paths(members, depth)
        )
        if not n_paths:
            break
        extended = workspace.keep(
            _extend_paths(members.join(extendable, "path", "left_semi"), ranked, depth)
        )
        split_paths, metrics = workspace.keep_and_measure(
            _select_paths_to_split(extendable, extended),
            pairs=zeroifnull(F.sum("pairs_left")),
        )
        final_buckets.append(members.join(split_paths, "path", "left_anti"))
        parents = split_paths.filter(col("pairs_left") > 0).select(
            col("path").alias("parent")
        )
        members = extended.join(parents, "parent", "left_semi").drop("parent")
        if metrics["pairs"] <= n_owners:
            break
    return union_all([*final_buckets, members])


def generate_candidate_pairs(
    owner_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the pairs ``owner1`` < ``owner2`` that pass prefix filtering, with their set sizes."""
    sizes = (
        owner_items.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    sizes, metrics = materialize_with_metrics(sizes, owners=F.count("*"))
    with Workspace(owner_items.sparkSession) as workspace:
        ranked = workspace.keep(
            _rank_items_by_rarity(owner_items, sizes, threshold, min_size)
        )
        buckets = _build_buckets(ranked, metrics["owners"], workspace)
        # Upper bound on the overlap of two sets, assuming the path holds their first shared items.
        max_overlap = col("depth") + col("size") - col("rnk")
        member = struct("owner", "size", max_overlap.alias("reach"))
        basket_items = materialize(
            buckets.select(col("path").alias("basket"), member.alias("item"))
        )
    min_overlap = _min_overlap(col("item1.size"), col("item2.size"), threshold)
    return (
        Baskets.of(basket_items)
        .pairs()
        .filter(least("item1.reach", "item2.reach") >= min_overlap)
        .filter(col("item1.owner") < col("item2.owner"))
        .select("item1.owner", "item2.owner", "item1.size", "item2.size")
        .toDF("owner1", "owner2", "size1", "size2")
        .distinct()
    )


def _build_sketches(owner_items: DataFrame) -> DataFrame:
    """Build a parity ``sketch`` per ``owner``, in which each item flips one bit."""
    bit_index = pmod(xxhash64("item"), 64 * SKETCH_WORDS).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    words = [
        bit_xor(when(shiftright(bit_index, 6) == word_index, bit).otherwise(0))
        for word_index in range(SKETCH_WORDS)
    ]
    return owner_items.groupBy("owner").agg(array(*words).alias("sketch"))


def filter_pairs_by_sketch(
    pairs: DataFrame, owner_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune the output of :func:`generate_candidate_pairs` before the exact comparison.

    Shared items cancel out, so the Hamming distance between two sketches is a lower bound on the
    size of their sets' symmetric difference.
    """
    sketches = materialize(_build_sketches(owner_items))
    sketch1, sketch2, size1, size2 = map(col, ("sketch1", "sketch2", "size1", "size2"))
    distance = sum(
        bit_count(sketch1[i].bitwiseXOR(sketch2[i])) for i in range(SKETCH_WORDS)
    )
    return (
        pairs.join(hint_shuffle_hash(sketches.toDF("owner1", "sketch1")), "owner1")
        .join(hint_shuffle_hash(sketches.toDF("owner2", "sketch2")), "owner2")
        .filter(distance <= size1 + size2 - 2 * _min_overlap(size1, size2, threshold))
        .select(*pairs.columns)
    )


def find_similar_sets(
    df: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``owner1`` < ``owner2`` with Jaccard similarity >= ``min_similarity``.

    ``df`` has the columns ``owner`` and ``item``; it may contain duplicates but no nulls. The
    result includes each pair's ``shared`` item count and ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    owner_items = materialize(df.select("owner", "item").distinct())
    pairs = materialize(
        filter_pairs_by_sketch(
            generate_candidate_pairs(owner_items, threshold, min_size),
            owner_items,
            threshold,
        )
    )
    overlap = col("shared")
    return (
        pairs.join(owner_items.toDF("owner1", "item"), "owner1")
        .join(owner_items.toDF("owner2", "item"), ["owner2", "item"])
        .groupBy("owner1", "owner2", "size1", "size2")
        .agg(F.count("*").alias("shared"))
        .filter(overlap >= _min_overlap(col("size1"), col("size2"), threshold))
        .select(
            "owner1",
            "owner2",
            overlap,
            (overlap / (col("size1") + col("size2") - overlap)).alias("similarity"),
        )
    )
