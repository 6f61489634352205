"""Detect benchmark questions in a corpus, even when their numbers, names or units have changed.

Both inputs are split into token windows (n-grams), in templated and verbatim form, and joined on
the window hash. A bounded-size Bloom filter prunes nearly all of the corpus before the join.
Windows that match an item at the same document offset form an *alignment*. An alignment is accepted
only if its slots are consistent: each value in the item must map to a single value in the document,
and distinct names must remain distinct.
"""

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    max_by,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tracktill.llm.arrays import owners, matrix_to_list_array, hash_windows
from tracktill.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_bytes,
    exclude_keys,
)
from tracktill.llm.templates import TOKEN_KINDS, NAME, WORD, Tokens, tokenize
from tracktill.scratch import Workspace, materialize

# Token kinds that each masking mode replaces with placeholders. Benchmark items also use the third
# mode, because names cannot be detected in an all-lowercase or all-uppercase copy.
VERBATIM = frozenset()
TEMPLATE = frozenset(range(len(TOKEN_KINDS))) - {WORD}
CASELESS_TEMPLATE = TEMPLATE - {NAME}

# The Bloom filter has a 64-bit word per item window, capped at 16 MB. Exceeding the cap only
# increases the false positive rate.
MAX_FILTER_BITS = 21
FILTER_PROBES = 4


@dataclasses.dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover a ``min_coverage`` fraction of the item's tokens, or at least
    ``enough_tokens`` tokens. An item shorter than ``window`` is treated as a single window. Items
    with fewer than ``shortest_item`` tokens are too generic to identify and are skipped. At least
    half of a window's tokens must be unmasked.
    """

    window: int = 8
    shortest_item: int = 5
    min_coverage: float = 0.6
    enough_tokens: int = 13
    min_consistency: float = 0.9


@dataclasses.dataclass(frozen=True)
class _WindowFilter:
    """Blocked Bloom filter: a hash's high bits select a word and its low bits select the probes."""

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, count: int) -> "_WindowFilter":
        index_bits = min(MAX_FILTER_BITS, max(count, 2).bit_length() + 1)
        probes = [
            f"shiftleft(1L, int(hash >> {6 * n} & 63))" for n in range(FILTER_PROBES)
        ]
        grouped = windows.groupBy(shiftrightunsigned("hash", 64 - index_bits))
        indices, masks = grouped.agg(bit_or(expr(" | ".join(probes)))).toArrow().columns
        words = np.zeros(2**index_bits, np.int64)
        words[indices.to_numpy()] = masks.to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[
            (hashes >> (65 - len(self.words).bit_length())).view(np.int64)
        ]
        indices = np.flatnonzero((words >> (hashes & 63) & 1).astype(bool))
        for probe in range(1, FILTER_PROBES):
            indices = indices[
                words[indices] >> (hashes[indices] >> 6 * probe & 63) & 1 == 1
            ]
        return indices


def _describe_windows(
    ids: pa.Array, tokens: Tokens, hashes: np.ndarray, starts: np.ndarray, width: int
) -> dict:
    """Build the columns for the windows at ``starts``, skipping any that cross a text boundary."""
    text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    token_idx = starts[:, None] + np.arange(width)
    return {
        "id": ids.take(text_idx),
        "length": np.diff(tokens.offsets)[text_idx],
        "hash": hashes[starts].view(np.int64),
        "place": starts - tokens.offsets[text_idx],
        "values": matrix_to_list_array(tokens.values[token_idx].view(np.int64)),
        "kinds": matrix_to_list_array(tokens.kinds[token_idx].view(np.int8)),
        "start": tokens.starts[starts],
        "stop": tokens.stops[starts + width - 1],
    }


WINDOWS = (
    "id long, length long, hash long, place long, values array<long>, kinds array<tinyint>, "
    "start long, stop long"
)


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def extract_windows(ids: pa.Array, tokens: Tokens) -> Iterator[dict]:
        widths = np.minimum(np.diff(tokens.offsets), config.window)[
            owners(tokens.offsets)
        ]
        for masked_kinds in (VERBATIM, TEMPLATE, CASELESS_TEMPLATE):
            template = tokens.template(masked_kinds)
            unmasked_cumsum = np.append(0, np.cumsum(template == tokens.values))
            for width in range(config.shortest_item, config.window + 1):
                is_informative = unmasked_cumsum[width:] - unmasked_cumsum[
                    :-width
                ] >= math.ceil(width / 2)
                starts = np.flatnonzero(
                    is_informative & (widths[: len(is_informative)] == width)
                )
                yield _describe_windows(
                    ids, tokens, hash_windows(template, width), starts, width
                )

    def process_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, 1 << 17):
            yield from map(
                pa.record_batch, extract_windows(batch["id"], tokenize(batch["text"]))
            )

    return items.mapInArrow(process_batches, WINDOWS).drop("start", "stop").distinct()


def _find_candidate_windows(
    texts: DataFrame, bloom_filter: _WindowFilter, widths: list[int]
) -> DataFrame:
    def filter_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            tokens = tokenize(batch["text"])
            template = tokens.template(TEMPLATE)
            for width in widths:
                verbatim = hash_windows(tokens.values, width)
                masked = hash_windows(template, width)
                masked_starts = bloom_filter.passing(masked)
                masked_starts = masked_starts[
                    masked[masked_starts] != verbatim[masked_starts]
                ]
                for hashes, starts in (
                    (verbatim, bloom_filter.passing(verbatim)),
                    (masked, masked_starts),
                ):
                    yield pa.record_batch(
                        _describe_windows(batch["id"], tokens, hashes, starts, width)
                    )

    return texts.mapInArrow(filter_windows, WINDOWS).drop("length", "kinds")


def _slot_consistency(slots: Column) -> Column:
    """Return one minus the ratio of mapping conflicts to slots.

    A conflict occurs when an item value maps to an additional document value, or two item names
    map to the same document value.
    """

    def count_distinct(slot_array: Column, *fields: str) -> Column:
        projected = transform(
            slot_array, lambda slot: struct(*[slot[name] for name in fields])
        )
        return size(array_distinct(projected))

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    one_to_many = count_distinct(slots, "asked", "found") - count_distinct(
        slots, "asked"
    )
    many_to_one = count_distinct(name_slots, "asked", "found") - count_distinct(
        name_slots, "found"
    )
    return 1 - zeroifnull(try_divide(one_to_many + many_to_one, size(slots)))


def _compute_alignments(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Compute matched positions (``places``) and slot consistency per document, item and offset."""
    doc = candidates.alias("doc")
    item = item_windows.alias("item")
    tokens = transform(
        "item.values",
        lambda item_value, i: struct(
            (col("item.place") + i).alias("place"),
            get("item.kinds", i).alias("kind"),
            item_value.alias("asked"),
            get("doc.values", i).alias("found"),
        ),
    )
    slot = when(col("token.kind") != WORD, col("token"))
    return (
        doc.join(item, "hash")
        .select(
            col("doc.id").alias("id"),
            col("item.id").alias("item_id"),
            "length",
            (col("doc.place") - col("item.place")).alias("offset"),
            "start",
            "stop",
            explode(tokens).alias("token"),
        )
        .groupBy("id", "item_id", "length", "offset")
        .agg(
            collect_set("token.place").alias("places"),
            collect_set(slot).alias("slots"),
            bool_or(col("token.asked") != col("token.found")).alias("changed"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
        )
        .withColumn("consistency", _slot_consistency(col("slots")))
    )


def _merge_alignments(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    """Merge alignments per document and item, since an inserted or deleted word splits a match."""
    matched_tokens = size(array_distinct(flatten(collect_set("places")))).cast("long")
    rank_key = struct(size("places"), -col("offset"))
    return (
        alignments.filter(col("consistency") >= config.min_consistency)
        .groupBy("id", "item_id", "length")
        .agg(
            matched_tokens.alias("matched_tokens"),
            (matched_tokens / col("length")).alias("coverage"),
            F.min("consistency").alias("slot_consistency"),
            when(bool_or("changed"), "reparameterised")
            .otherwise("verbatim")
            .alias("match"),
            max_by("start", rank_key).alias("start_byte"),
            max_by("stop", rank_key).alias("stop_byte"),
        )
        .filter(
            (col("coverage") >= config.min_coverage)
            | (col("matched_tokens") >= config.enough_tokens)
        )
        .drop("length")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    Each row reports ``matched_tokens``, their fraction of the item as ``coverage``, the
    ``slot_consistency``, and the ``match`` type (``verbatim`` or ``reparameterised``).
    ``start_byte`` and ``stop_byte`` give the UTF-8 byte range of the best match in the document
    (the first, in case of a tie). Matching ignores case, whitespace and punctuation.

    Null and empty texts never match, duplicate rows count once, matches for rows without an ID are
    reported under null, and other columns are ignored. Items with identical text are reported under
    their lowest ID.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    items = (
        select_id_and_text(benchmark, "item_id", "text")
        .groupBy("text")
        .agg(F.min("id").alias("id"))
    )
    with Workspace(docs.sparkSession) as workspace:
        item_windows, metrics = workspace.keep_and_measure(
            _build_item_windows(items, config),
            count=F.count("*"),
            widths=collect_set(size("kinds")),
        )
        bloom_filter = _WindowFilter.of(item_windows, metrics["count"])
        alignments = _compute_alignments(
            _find_candidate_windows(texts, bloom_filter, list(metrics["widths"])),
            item_windows,
        )
        return materialize(
            _merge_alignments(alignments, config).withColumnRenamed("id", id_col)
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item, leaving the columns unchanged.

    Rows are keyed by both ID and text, so texts with null or duplicate IDs are checked separately.
    """
    row_key = xxhash64(id_col, text_col)
    keyed_docs = docs.select(row_key.alias("row_key"), col(text_col).alias("text"))
    matches = find_contamination(keyed_docs, benchmark, config, "row_key")
    return exclude_keys(docs, row_key, matches.select("row_key"))
