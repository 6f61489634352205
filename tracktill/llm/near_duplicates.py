"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. Representatives whose signatures match in a band share a bucket. Each is compared with the
   bucket's *pivot*, which connects a group of near duplicates in linear time.
3. Buckets whose non-pivot members are now in one component need no more work. In the rest, members
   that share too few shingles with other components are pruned. The others are compared in tiles of
   bounded size, where parity sketches prune most pairs. Neither filter has false negatives.

Every edge is verified on the full word shingle sets. No bucket is truncated or has to fit in a
single task.
"""

import dataclasses
import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tracktill.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from tracktill.llm.components import (
    connected_components,
    label_by_min_id,
    relabel_by_component,
)
from tracktill.llm.minhash import (
    compute_band_keys,
    parity_sketch,
    find_candidate_pairs,
    compute_signatures,
)
from tracktill.llm.tasks import (
    Batches,
    select_id_and_text,
    iter_and_release_memory,
    make_text_udf,
    exclude_keys,
)
from tracktill.llm.words import shingle_hashes, shingle_set, split_words
from tracktill.operators.joins import broadcast_if_small, join_summary
from tracktill.scratch import Workspace, materialize

LINKS = "left long, right long"
TILE = ("bucket", "low", "high")


@dataclasses.dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, LSH and similarity threshold settings.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. With the default bands, the false negative probability is 2e-6 at exactly
    75% similarity and 5e-9 at 80%. A tile compares two blocks of about ``block_members`` sets.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    seed: int = 0
    block_members: int = 512

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return shingle_hashes(split_words(texts), self.shingle_words)

    def profiles(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        non_empty_sets = [hashes for hashes in shingle_sets if len(hashes)]
        band_keys = compute_band_keys(
            compute_signatures(
                non_empty_sets, self.bands * self.rows_per_band, self.seed
            ),
            self.bands,
        )
        return to_struct_array(
            size=sizes,
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            buckets=to_list_array(
                band_keys.ravel(), lengths_to_offsets(sizes > 0) * self.bands
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(x) for x in shingle_sets]),
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [parity_sketch(hashes).tobytes() for hashes in self._sets(texts)],
            pa.binary(),
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def confirm(self, batches: Batches) -> Batches:
        # Pairs with the same pivot are usually adjacent, so a small cache is enough.
        get_shingles = functools.lru_cache(2)(
            lambda text: shingle_set(text, self.shingle_words)
        )
        for batch in iter_and_release_memory(batches):
            texts = zip(
                batch["left_text"].cast(pa.binary()),
                batch["right_text"].cast(pa.binary()),
            )
            is_match = [
                self.links(get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in texts
            ]
            yield batch.select(["left", "right"]).filter(pa.array(is_match, pa.bool_()))

    def tile_candidates(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("size")
        ids, components, blocks = (
            tile[name].to_numpy() for name in ("id", "component", "block")
        )
        is_diagonal = tile["low"][0] == tile["high"][0]
        sketches = [
            np.frombuffer(sketch, np.uint64) for sketch in tile["sketch"].to_pylist()
        ]
        pairs = [np.zeros((2, 0), np.int64)]
        for row, candidates in find_candidate_pairs(
            sketches, tile["size"].to_numpy(), self.min_percent
        ):
            belongs_to_tile = is_diagonal | (blocks[candidates] != blocks[row])
            candidates = candidates[
                belongs_to_tile & (components[candidates] != components[row])
            ]
            pairs.append(
                np.sort([np.full(len(candidates), ids[row]), ids[candidates]], axis=0)
            )
        return pa.table(list(np.hstack(pairs)), ["left", "right"])


def _find_shared_buckets(profiles: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s ``pivot`` with its other representatives, including both set sizes.

    In half of the buckets the pivot is the smallest set, which is the closest match for texts that
    extend a common base. In the rest it is chosen by hash, so it tends to be in the largest group.
    """
    bucket_members = (
        profiles.filter(isnotnull("id") & (col("size") > 0))
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.min("size").alias("size"),
            first("buckets").alias("keys"),
        )
        .select("id", "size", explode("keys").alias("bucket"))
    )
    # Pack the priority into one number instead of a struct so Spark can use hash aggregation.
    size_priority = shiftleft("size", 32) * pmod("bucket", 2)
    priority = size_priority + shiftrightunsigned(xxhash64("id"), 32)
    pivots = (
        bucket_members.groupBy("bucket")
        .agg(
            min_by("id", priority).alias("pivot"),
            min_by("size", priority).alias("pivot_size"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return join_summary(bucket_members, pivots, "bucket").filter(
        col("id") != col("pivot")
    )


def _filter_texts_by_id(
    texts: DataFrame, ids: DataFrame, workspace: Workspace
) -> DataFrame:
    ids, id_count = workspace.keep_and_count(ids.distinct())
    return workspace.keep(
        texts.join(broadcast_if_small(ids, id_count), "id", "left_semi").distinct()
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return (
        join_summary(texts.toDF("left", "left_text"), pairs.distinct(), "left")
        .join(texts.toDF("right", "right_text"), "right")
        .mapInArrow(similarity.confirm, LINKS)
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one ``component``."""
    key_flags = rows.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return join_summary(rows, key_flags.filter("mixed"), key, "left_semi")


def _sketch_linkable_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute sketches for texts that share enough shingles with other components to match one."""
    hashes = make_text_udf(similarity.shingles, "array<long>")("text")
    shingles = texts.select(
        "id", "component", "size", explode_outer(hashes).alias("shingle")
    )
    candidates = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("id", "size")
        .count()
        .filter(100 * col("count") >= similarity.min_percent * col("size"))
    )
    sketch = make_text_udf(similarity.sketches, "binary")("text")
    return texts.join(candidates, "id", "left_semi").select(
        "id", sketch.alias("sketch")
    )


def _assign_tiles(members: DataFrame, block_members: int) -> DataFrame:
    """Assign each member a ``block`` and replicate it to that block's (``low``, ``high``) tiles.

    A bucket's largest component goes in its last blocks, which are not compared with each other.
    """
    max_component_size = F.max("count")
    layouts = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", struct("count", "component")).alias("main"),
            ceil(max_component_size / block_members).alias("main_blocks"),
            ceil((F.sum("count") - max_component_size) / block_members).alias(
                "other_blocks"
            ),
        )
        .filter(col("other_blocks") > 0)
    )
    in_main = col("component") == col("main")
    other_blocks = col("other_blocks")
    id_hash = F.hash("id")
    block = when(in_main, other_blocks + pmod(id_hash, "main_blocks")).otherwise(
        pmod(id_hash, other_blocks)
    )
    num_partners = when(in_main, other_blocks).otherwise(
        other_blocks + col("main_blocks")
    )
    return (
        join_summary(members, layouts, "bucket")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*TILE, "block", "id", "component", "size", "sketch")
    )


def _find_remaining_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return cross-component pairs that share a bucket and may still meet the threshold."""
    members = workspace.keep(_filter_cross_component_keys(members, "bucket"))
    texts = texts.join(members.drop("bucket").distinct(), "id")
    members = workspace.keep(
        members.join(_sketch_linkable_texts(texts, similarity), "id")
    )
    # Repartition, or Spark would reuse the join's partitioning and run a bucket's tiles in one task.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        _assign_tiles(members, similarity.block_members)
        .repartition(num_partitions, *TILE)
        .groupBy(*TILE)
    )
    return tiles.applyInArrow(lambda tile: similarity.tile_candidates(tile), LINKS)


def _find_components(
    texts: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``component`` of each representative ``id`` that matches another."""
    members = workspace.keep(_find_shared_buckets(profiles))
    texts = _filter_texts_by_id(
        texts, members.select(explode(array("id", "pivot")).alias("id")), workspace
    )
    min_size = least("size", "pivot_size")
    max_size = greatest("size", "pivot_size")
    passes_size_filter = 100 * min_size >= similarity.min_percent * max_size
    pivot_pairs = (
        members.filter(passes_size_filter).select("id", "pivot").toDF("left", "right")
    )
    components = connected_components(
        _confirmed(pivot_pairs, texts, similarity), workspace
    )

    large_bucket_members = members.filter(col("members") > 2).select(
        "bucket", "id", "size"
    )
    labelled_members = relabel_by_component(
        large_bucket_members.withColumn("component", col("id")), "component", components
    )
    candidates, candidate_count = workspace.keep_and_count(
        _find_remaining_candidates(labelled_members, texts, similarity, workspace)
    )
    if candidate_count:
        edges = _confirmed(candidates, texts, similarity).union(components)
        components = connected_components(edges, workspace)
    return label_by_min_id(components)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near duplicates, returning each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    A component is labelled with its lowest id, and that document is kept. Texts that are null or
    have no words match nothing; a text shorter than a shingle counts as one shingle. Rows with a
    null id are excluded from matching and kept with a null component. Rows that share an id are
    treated as copies of one document, and each gets a result. Other columns are ignored.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    profile_udf = make_text_udf(
        similarity.profiles, "size long, digest binary, buckets array<long>"
    )
    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.keep(
            texts.select("id", profile_udf("text").alias("of")).select("id", "of.*")
        )
        components = _find_components(texts, profiles, similarity, workspace)
        representatives = (
            profiles.filter(col("size") > 0)
            .groupBy("digest")
            .agg(F.min("id").alias("group"))
        )
        groups = relabel_by_component(representatives, "group", components)
        component = when(isnotnull("id"), coalesce("group", "id"))
        return materialize(
            join_summary(profiles, groups, "digest", "left").select(
                col("id").alias(id_col),
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, with its columns unchanged."""
    groups = near_duplicate_groups(docs, similarity, id_col, text_col).filter(
        isnotnull(id_col)
    )
    id_summary = groups.groupBy(id_col).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_repeated = materialize(
        id_summary.filter(~col("kept") | (col("rows") > 1))
    )
    unique_docs = exclude_keys(docs, col(id_col), dropped_or_repeated.select(id_col))
    repeated_ids = dropped_or_repeated.filter("kept").select(id_col)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(repeated_ids, id_col, "left_semi").dropDuplicates([id_col])
    )
