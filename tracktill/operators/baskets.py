"""Exact item co-occurrence counts for baskets of any size.

The cost of a basket is quadratic in its size, so one of three strategies is used:

* A regular basket, with at most ``block_size`` rows, is collected into one set of distinct items.
* A wide basket is split into blocks of about that size, and each pair of blocks is a unit of work.
* The very widest (oversized) baskets skip pair generation where the result allows it. Each item
  gets a bitmask of its oversized baskets, and shared bits are added to the counts found elsewhere.

No basket is truncated or sampled, and the result does not depend on the strategy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tracktill.operators.joins import broadcast_if_small, hint_shuffle_hash
from tracktill.operators.layout import PartitionPlan, estimate_num_partitions
from tracktill.operators.ranking import top_n_per_group
from tracktill.scratch import (
    materialize,
    materialize_with_metrics,
    create_local_dataframe,
)

BLOCK_SIZE = 1_000

# Allows at most 255 distinct bitmasks, which bounds the data collected to the driver below.
MAX_OVERSIZED_BASKETS = 8

# Number of id pairs that count as one table row when sizing partitions.
PAIRS_PER_ROW = 4


@dataclass(frozen=True)
class Baskets:
    """Rows of ``basket`` and ``item``, split by processing strategy.

    ``sets`` holds the ``items`` of each regular basket. ``wide`` holds the distinct rows of all
    other baskets, with each basket's ``width``. ``giants`` lists the oversized baskets, widest
    first. ``tasks`` is the number of partitions needed for the pairs in ``sets``, and ``stored``
    indicates whether ``sets`` has been materialized.
    """

    count: int
    block_size: int
    sets: DataFrame
    wide: DataFrame | None = None
    giants: Sequence = ()
    tasks: int = 1
    stored: bool = False

    @classmethod
    def of(
        cls,
        basket_items: DataFrame,
        sizes: DataFrame | None = None,
        block_size: int = BLOCK_SIZE,
    ) -> Baskets:
        """Classify baskets by size. ``basket_items`` may contain duplicates but no nulls.

        If the items come from joining lines to a catalogue, pass the ``count`` of lines per
        ``basket`` as ``sizes``. These are cheaper to compute and include baskets without items.

        An optional ``owner`` column is retained for :meth:`owned`. It may be null, and a basket
        with several owners is attributed in full to each.
        """
        sizes = basket_items.groupBy("basket").count() if sizes is None else sizes
        is_wide = col("count") > block_size
        pairs = F.sum(
            when(~is_wide, col("count") * (col("count") - 1) / 2).otherwise(0)
        )
        count, n_wide, n_pairs = sizes.agg(
            F.count("*"), count_if(is_wide), pairs
        ).collect()[0]
        num_partitions = estimate_num_partitions((n_pairs or 0) / PAIRS_PER_ROW)
        if not n_wide:
            return cls(
                count,
                block_size,
                _collect_item_sets(basket_items, num_partitions),
                tasks=num_partitions,
            )

        wide_ids = broadcast_if_small(
            materialize(sizes.filter(is_wide).select("basket")), n_wide
        )
        owner_aggs = _owner_aggregates(basket_items)
        if owner_aggs:
            # Materialize so the regular and wide branches don't both run the owner lookup join.
            basket_items = materialize(basket_items)
        wide = basket_items.join(wide_ids, "basket", "left_semi").distinct()
        wide = materialize(
            wide.groupBy("basket", "item").agg(*owner_aggs) if owner_aggs else wide
        )
        widths = materialize(wide.groupBy("basket").agg(F.count("*").alias("width")))
        oversized = widths.filter(col("width") > block_size).orderBy(
            desc("width"), "basket"
        )
        return cls(
            count,
            block_size,
            sets=_collect_item_sets(
                basket_items.join(wide_ids, "basket", "left_anti"), num_partitions
            ),
            wide=wide.join(widths, "basket"),
            giants=[row.basket for row in oversized.take(MAX_OVERSIZED_BASKETS)],
            tasks=num_partitions,
        )

    @property
    def many_pairs(self) -> bool:
        """Whether the pairs need more than one partition per core."""
        return self.tasks > self.sets.sparkSession.sparkContext.defaultParallelism

    def materialized(self) -> Baskets:
        """Return these baskets with the item sets materialized for reuse across queries."""
        return (
            self
            if self.stored
            else replace(self, sets=materialize(self.sets), stored=True)
        )

    def owned(self) -> DataFrame:
        """Return short ``items`` arrays per non-null ``owner``, listing an item once per basket."""
        lists = self.sets.select("owners", "items")
        if self.wide is not None:
            lists = lists.union(self.wide.select("owners", array("item")))
        return lists.select(explode("owners").alias("owner"), "items")

    def item_counts(self) -> DataFrame:
        """Return each ``item`` and the number of ``baskets`` that contain it."""
        items = self.sets.select(explode("items").alias("item"))
        if self.wide is not None:
            items = items.unionByName(self.wide.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("baskets"))

    def pairs(self) -> DataFrame:
        """Return every pair ``item1`` < ``item2`` in each ``basket``."""
        return self._pairs(skip=())

    def companions(self) -> DataFrame:
        """Return short ``partners`` arrays per ``item``, listing a partner once per shared basket.

        An item may appear in its own arrays.
        """
        return self._dealt()._companions()

    def pair_counts(
        self, min_baskets: int = 1, plan: PartitionPlan | None = None
    ) -> DataFrame:
        """Return each pair ``item1`` < ``item2`` with its co-occurrence count in ``together``.

        A pair that reaches ``min_baskets`` also occurs outside any ``min_baskets - 1`` baskets, so
        that many oversized baskets can skip pair generation. Given a ``plan`` keyed by item, pairs
        are shuffled as arrays and counted in the partition of their first item.
        """
        oversized = self._giants_below(min_baskets)
        if plan:
            lists = self._dealt()._later_partners(skip=oversized)
            counts = plan.apply(partner_counts, lists).toDF(
                "item1", "item2", "together"
            )
        else:
            counts = _count_cooccurrences(self._pairs(skip=oversized), "item1", "item2")
        counts = self._credit(counts, ["item1", "item2"], oversized)
        return counts.filter(col("together") >= min_baskets)

    def top_partners(self, k: int) -> DataFrame:
        """Return the top ``k`` partners per ``item`` by ``together``; lower ids win ties."""

        def select_top_k(counts: DataFrame) -> DataFrame:
            return top_n_per_group(counts, ["item"], [desc("together"), "partner"], k)

        if self.many_pairs and not self.giants:
            # Shuffle the pairs once, as arrays, then count and rank within each item's partition.
            baskets = self.materialized()
            plan = plan_item_partitioning(baskets._companions())
            # Sampling can miss the few large baskets, and each pair is counted in both directions.
            plan = replace(plan, tasks=max(plan.tasks, 2 * self.tasks))
            return plan.apply(
                lambda lists: select_top_k(partner_counts(lists)), baskets.companions()
            )
        counts = symmetrize_pairs(
            _count_cooccurrences(
                self._dealt()._pairs(skip=self.giants), "item1", "item2"
            )
        )
        if self.giants:
            candidates = self._best_partners_in_giants(k).withColumn("together", lit(0))
            counts = (
                counts.unionByName(candidates)
                .groupBy("item", "partner")
                .agg(F.sum("together").alias("together"))
            )
            counts = self._credit(counts, ["item", "partner"], self.giants)
        return select_top_k(counts)

    def trio_counts(self, min_baskets: int) -> DataFrame:
        """Count triples ``item1`` < ``item2`` < ``item3`` with ``together`` >= ``min_baskets``.

        All three pairs in a frequent triple are also frequent. Each triple is counted from its
        anchor, the item with the fewest frequent partners, by pairing the anchor's partners in each
        basket. A popular item that co-occurs with everything is therefore rarely an anchor.

        A regular basket is shuffled as one array per item, intersected with that item's followers
        and counted within the partition, so no task has to sort or regroup the pairs.
        """
        oversized = self._giants_below(min_baskets)
        plan = self._pair_layout(skip=oversized) if self.many_pairs else None
        frequent_pairs = materialize(
            self.pair_counts(min_baskets, plan).drop("together")
        )
        oriented_pairs = _orient_pairs_by_degree(frequent_pairs)
        followers, metrics = materialize_with_metrics(
            _build_adjacency_lists(oriented_pairs),
            longest=zeroifnull(F.max(size("followers"))),
            total=zeroifnull(F.sum(size("followers"))),
        )
        if metrics["longest"] > self.block_size:
            # Scanning adjacency lists this long for every basket costs more than joining its pairs.
            triples = self._trios_of_pairs(
                self._pairs(skip=oversized), oriented_pairs, frequent_pairs
            )
            counts = _count_cooccurrences(triples, "anchor", "item1", "item2")
        else:
            lists = _build_partner_lists(self._dealt().sets.filter(size("items") > 2))
            if self.wide is not None:
                triples = self._trios_of_pairs(
                    self._wide_pairs(skip=oversized), oriented_pairs, frequent_pairs
                )
                lists = lists.union(triples.select("anchor", array("item1", "item2")))
            if plan:
                counts = plan.apply(
                    _count_with_hash_join, lists, followers, if_hot=_count_for_hot_items
                )
            else:
                counts = _count_by_anchor(
                    lists, broadcast_if_small(followers, metrics["total"])
                )
        counts = counts.filter(col("together") >= min_baskets - len(oversized))
        sorted_items = sort_array(array("anchor", "item1", "item2"))
        item_cols = ["item1", "item2", "item3"]
        counts = counts.select(
            *[sorted_items[i].alias(item_cols[i]) for i in range(3)], "together"
        )
        return self._credit(counts, item_cols, oversized).filter(
            col("together") >= min_baskets
        )

    def _trios_of_pairs(
        self, pairs: DataFrame, oriented_pairs: DataFrame, frequent_pairs: DataFrame
    ) -> DataFrame:
        """Return each ``anchor`` with its followers ``item1`` < ``item2``, once per basket."""
        followers = pairs.join(oriented_pairs, ["item1", "item2"]).select(
            struct("basket", "anchor").alias("basket"), col("follower").alias("item")
        )
        if self.wide is None:
            anchor_baskets = Baskets(
                self.count, self.block_size, _collect_item_sets(followers)
            )
        else:
            anchor_baskets = Baskets.of(
                materialize(followers), block_size=self.block_size
            )
        triples = anchor_baskets._pairs(skip=()).join(
            frequent_pairs, ["item1", "item2"], "left_semi"
        )
        return triples.select("basket.anchor", "item1", "item2")

    def _pair_layout(self, skip: Sequence) -> PartitionPlan:
        """Plan partitioning by item so that each task's pairs fit within its row limit."""
        items = self.sets.select(
            explode("items").alias("item"), size("items").alias("width")
        )
        if self.wide is not None:
            items = items.union(self._wide_but(skip).select("item", "width"))
        return PartitionPlan.of(items, "item", col("width") / 2)

    def _dealt(self) -> Baskets:
        """Repartition materialized sets to fit their pair count, as Spark sizes reads by bytes."""
        if not (self.stored and self.many_pairs):
            return self
        return replace(self, sets=self.sets.repartition(self.tasks, "basket"))

    def _companions(self) -> DataFrame:
        lists = _build_partner_lists(self.sets.filter(size("items") > 1))
        if self.wide is None:
            return lists
        wide_pairs = symmetrize_pairs(self._wide_pairs(skip=()))
        return lists.union(wide_pairs.select("item", array("partner")))

    def _later_partners(self, skip: Sequence) -> DataFrame:
        """Return :meth:`_pairs` as ``item`` and short arrays of ``partners`` with higher ids."""
        lists = (
            self.sets.filter(size("items") > 1)
            .select("items", posexplode("items").alias("place", "item"))
            .filter(col("place") + 1 < size("items"))
            .select("item", _subsequent_items().alias("partners"))
        )
        if self.wide is None:
            return lists
        return lists.union(self._wide_pairs(skip).select("item1", array("item2")))

    def _giants_below(self, min_baskets: int) -> Sequence:
        return self.giants[: max(min_baskets - 1, 0)]

    def _pairs(self, skip: Sequence) -> DataFrame:
        """Return the distinct pairs ``item1`` < ``item2`` of each ``basket`` not in ``skip``."""
        pairs = explode_item_pairs(self.sets.select("basket", "items"))
        return pairs if self.wide is None else pairs.unionByName(self._wide_pairs(skip))

    def _wide_but(self, skip: Sequence) -> DataFrame:
        return self.wide.filter(~col("basket").isin(*skip)) if skip else self.wide

    def _wide_pairs(self, skip: Sequence) -> DataFrame:
        return _generate_pairs_by_block(self._wide_but(skip), self.block_size)

    def _masks(self, oversized: Sequence) -> DataFrame:
        """Return a ``mask`` per ``item``, with a bit set for each oversized basket it is in."""
        bits = [
            when(col("basket") == basket_id, 1 << i)
            for i, basket_id in enumerate(oversized)
        ]
        return (
            self.wide.filter(col("basket").isin(*oversized))
            .groupBy("item")
            .agg(bit_or(coalesce(*bits)).alias("mask"))
        )

    def _credit(
        self, counts: DataFrame, item_cols: Sequence[str], oversized: Sequence
    ) -> DataFrame:
        """Increment ``together`` for each oversized basket that contains all of a row's items."""
        if not oversized:
            return counts
        masks = materialize(self._masks(oversized))
        joined, shared_mask = counts, lit(-1)
        for item_col in item_cols:
            joined = joined.join(
                masks.toDF(item_col, f"{item_col}_mask"), item_col, "left"
            )
            shared_mask = shared_mask.bitwiseAND(coalesce(f"{item_col}_mask", lit(0)))
        total_count = col("together") + bit_count(shared_mask)
        return joined.withColumn("together", total_count).select(*counts.columns)

    def _best_partners_in_giants(self, k: int) -> DataFrame:
        """Return top-``k`` ``partner`` candidates per ``item`` from oversized baskets alone.

        Items with the same mask differ only by id in these baskets, so the only candidates are the
        ``k + 1`` lowest ids per mask; one of them may be the item itself.
        """
        masks = materialize(self._masks(self.giants))
        lowest_ids = top_n_per_group(masks, ["mask"], ["item"], k + 1)
        lowest_ids = lowest_ids.select("mask", col("item").alias("partner"))
        candidates = lowest_ids.collect()
        top_rows = []
        for mask in {candidate.mask for candidate in candidates}:
            ranked = sorted(
                (-(mask & other).bit_count(), partner) for other, partner in candidates
            )
            top_rows += [
                (mask, partner)
                for neg_overlap, partner in ranked[: k + 1]
                if neg_overlap
            ]
        return (
            masks.join(
                broadcast(
                    create_local_dataframe(
                        masks.sparkSession, top_rows, lowest_ids.schema
                    )
                ),
                "mask",
            )
            .filter(col("item") != col("partner"))
            .select("item", "partner")
        )


def explode_item_pairs(item_sets: DataFrame) -> DataFrame:
    """Explode ``items``, a short sorted array, into one row per pair ``item1`` < ``item2``."""
    return (
        item_sets.filter(size("items") > 1)
        .select("*", posexplode("items").alias("place", "item1"))
        .withColumn("item2", explode(_subsequent_items()))
        .drop("items", "place")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each ``item1``, ``item2`` pair in both directions, as ``item`` and ``partner``."""
    directions = array(
        struct(col("item1").alias("item"), col("item2").alias("partner")),
        struct(col("item2").alias("item"), col("item1").alias("partner")),
    )
    return pairs.select(inline(directions), *pairs.drop("item1", "item2").columns)


def plan_item_partitioning(companions: DataFrame) -> PartitionPlan:
    """Plan partitioning of :meth:`Baskets.companions` to co-locate each item's partners."""
    return PartitionPlan.of(companions, "item", size("partners") / PAIRS_PER_ROW)


def partner_counts(companions: DataFrame) -> DataFrame:
    """Count each ``item``, ``partner`` pair in :meth:`Baskets.companions`, as ``together``."""
    pairs = companions.select("item", explode("partners").alias("partner"))
    return _count_cooccurrences(
        pairs.filter(col("item") != col("partner")), "item", "partner"
    )


def _subsequent_items() -> Column:
    """Return the slice of ``items`` after the zero-based index ``place``."""
    return F.slice("items", col("place") + 2, size("items"))


def _build_partner_lists(item_sets: DataFrame) -> DataFrame:
    return item_sets.select(
        explode("items").alias("item"), col("items").alias("partners")
    )


def _collect_item_sets(df: DataFrame, num_partitions: int = 1) -> DataFrame:
    """Collect each regular basket's distinct items into a sorted array.

    For baskets of bounded size, shuffling raw rows is cheaper than shuffling partial sets. Spark
    can't predict the pair count, so ``num_partitions`` is set explicitly when it is large.
    """
    items = sort_array(collect_set("item"))
    is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
    partitioned = (
        df.repartition(num_partitions, "basket")
        if is_large
        else df.repartition("basket")
    )
    return partitioned.groupBy("basket").agg(
        items.alias("items"), *_owner_aggregates(df)
    )


def _owner_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregate that collects a basket's ``owners``, if there is an ``owner`` column."""
    return [collect_set("owner").alias("owners")] if "owner" in df.columns else []


def _count_cooccurrences(df: DataFrame, *item_cols: str) -> DataFrame:
    return df.groupBy(*item_cols).agg(F.count("*").alias("together"))


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Label each pair's lower-degree item as ``anchor`` and the other as ``follower``."""
    degrees = materialize(symmetrize_pairs(pairs).groupBy("item").count())
    item1_is_anchor = col("degree1") <= col("degree2")
    return materialize(
        pairs.join(degrees.toDF("item1", "degree1"), "item1")
        .join(degrees.toDF("item2", "degree2"), "item2")
        .select(
            "item1",
            "item2",
            when(item1_is_anchor, col("item1")).otherwise(col("item2")).alias("anchor"),
            when(item1_is_anchor, col("item2"))
            .otherwise(col("item1"))
            .alias("follower"),
        )
    )


def _build_adjacency_lists(oriented_pairs: DataFrame) -> DataFrame:
    """Return the sorted ``followers`` of each ``item`` that has at least two.

    A follower's degree is at least its anchor's, so n pairs give at most sqrt(2n) entries per list.
    """
    return (
        oriented_pairs.groupBy(col("anchor").alias("item"))
        .agg(sort_array(collect_list("follower")).alias("followers"))
        .filter(size("followers") > 1)
    )


def _count_by_anchor(lists: DataFrame, followers: DataFrame) -> DataFrame:
    """Count, per ``anchor``, the partner lists containing both followers ``item1`` < ``item2``."""
    intersection = array_intersect("followers", "partners").alias("items")
    item_sets = lists.join(followers, "item").select(
        col("item").alias("anchor"), intersection
    )
    return _count_cooccurrences(
        explode_item_pairs(item_sets), "anchor", "item1", "item2"
    )


def _count_with_hash_join(lists: DataFrame, followers: DataFrame) -> DataFrame:
    return _count_by_anchor(lists, hint_shuffle_hash(followers))


def _count_for_hot_items(lists: DataFrame, followers: DataFrame) -> DataFrame:
    """Count using a broadcast join, since hot items are few and have one short list each."""
    return _count_by_anchor(lists, broadcast(followers))


def _generate_pairs_by_block(wide: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for wide baskets, with each pair of blocks as one unit of work."""
    n_blocks = ceil(col("width") / block_size)
    blocks = wide.groupBy(
        "basket",
        n_blocks.alias("blocks"),
        pmod(xxhash64("item"), n_blocks).alias("block"),
    ).agg(collect_list("item").alias("items"))
    low_blocks = blocks.select(
        "basket",
        col("block").alias("low"),
        explode(sequence("block", col("blocks") - 1)).alias("high"),
        col("items").alias("low_items"),
    )
    high_blocks = blocks.select(
        "basket",
        explode(sequence(lit(0), "block")).alias("low"),
        col("block").alias("high"),
        col("items").alias("high_items"),
    )
    # Pin the partition count: Spark sizes partitions by input, which is far smaller than the output.
    num_partitions = int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["basket", "low", "high"]
    return (
        low_blocks.repartition(num_partitions, *join_keys)
        .join(
            high_blocks.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .withColumn("a", explode("low_items"))
        .withColumn("b", explode("high_items"))
        .filter((col("low") < col("high")) | (col("a") < col("b")))
        .select(
            "basket", least("a", "b").alias("item1"), greatest("a", "b").alias("item2")
        )
    )
