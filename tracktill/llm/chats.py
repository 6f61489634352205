"""Deduplicate chat logs by conversation prefix and render them as training text.

A service that logs the full history on every request stores one snapshot of a conversation per
turn. To detect these, a rolling hash is computed after each turn. A conversation whose final hash
matches another's hash at an earlier turn is a prefix of that conversation, and an anti-join drops
it before rendering.

Both public functions take one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other
columns are ignored and rows are deduplicated. Turns are ordered by ``turn`` (nulls last), with ties
broken by role and the text's SHA-256. Null text is treated as empty, and a null role as
``unknown``. Rows with a null ``conv_id`` are dropped.
"""

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    max_by,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tracktill.operators.joins import broadcast_if_small
from tracktill.operators.ranking import with_running_sums
from tracktill.scratch import materialize, materialize_with_metrics

ORDER = ["turn", "role", "digest"]

TURNS_PER_ROW = 1024

# Two independent 64-bit hashes, summed as decimals to avoid overflow.
HASH_COLUMNS = ("lane_a", "lane_b")


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as ``before_role + role + after_role + text + after_text``."""

    before_role: str
    after_role: str
    after_text: str
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
PLAIN = ChatTemplate("", ": ", "\n\n")


def _normalise_turns(chat_log: DataFrame) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    return chat_log.filter(isnotnull("conv_id")).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        unhex(sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )


def _split_by_length(
    turns: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into conversations of at most ``max_rows`` rows and longer ones (or ``None``)."""
    sizes = turns.groupBy("conv_id").count().filter(col("count") > max_rows)
    long_ids, metrics = materialize_with_metrics(
        sizes.select("conv_id"), count=count("*")
    )
    if not metrics["count"]:
        return turns, None
    long_ids = broadcast_if_small(long_ids, metrics["count"])
    return turns.join(long_ids, "conv_id", "left_anti"), turns.join(
        long_ids, "conv_id", "left_semi"
    )


def _with_running_sums(
    rows: DataFrame, order: list[str], group: list[str], **terms
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(term).over(window) for name, term in terms.items()}
    )


def _with_rolling_hashes(
    keys: DataFrame, running_sums: Callable[..., DataFrame]
) -> DataFrame:
    """Add prefix hashes: running sums of the hash of each turn's position, role and text."""
    numbered = running_sums(keys, ORDER, ["conv_id"], position=lit(1))
    terms = {
        name: xxhash64(lit(name), "position", "role", "digest").cast("decimal(28,0)")
        for name in HASH_COLUMNS
    }
    return running_sums(numbered, ["position"], ["conv_id"], **terms).select(
        *numbered.columns,
        struct(*[(col(name) - terms[name]).alias(name) for name in HASH_COLUMNS]).alias(
            "before"
        ),
        struct(*HASH_COLUMNS).alias("after"),
    )


def _compute_prefix_hashes(
    short_turns: DataFrame, long_turns: DataFrame | None
) -> DataFrame:
    """Add each turn's 1-based ``position`` and ``before``/``after`` hashes, and drop its text.

    Long conversations are distributed across as many tasks as needed, with identical results.
    """
    keys = short_turns.drop("text").repartition("conv_id").distinct()
    hashed = _with_rolling_hashes(keys, _with_running_sums)
    if long_turns is not None:
        hashed = hashed.unionByName(
            _with_rolling_hashes(long_turns.drop("text").distinct(), with_running_sums)
        )
    return materialize(hashed)


def _filter_maximal(hashed: DataFrame) -> DataFrame:
    final_hashes = (
        hashed.groupBy("conv_id")
        .agg(max_by("after", "position").alias("prefix"), count("*").alias("n_turns"))
        .groupBy("prefix", "n_turns")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    prefixes = hashed.select(col("before").alias("prefix")).distinct()
    return final_hashes.join(prefixes, "prefix", "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def find_maximal_conversations(chat_log: DataFrame) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one.

    The output columns are ``conv_id``, ``n_turns`` and ``n_copies``. Only turn order, role and text
    are compared. Identical conversations are deduplicated, keeping the lowest ID.
    """
    return _filter_maximal(
        _compute_prefix_hashes(
            *_split_by_length(_normalise_turns(chat_log), TURNS_PER_ROW)
        )
    )


def _part_key() -> Column:
    """Combine ``conv_id`` and ``part`` into a single join key.

    Otherwise Spark would drop a constant ``part`` from the join and reshuffle the text.
    """
    return struct("conv_id", "part").alias("key")


def _collect_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect each part's ``turns`` in order. Text in short conversations is shuffled only here."""
    turn = struct(
        *ORDER,
        concat(lit(template.before_role), "role", lit(template.after_role)).alias(
            "header"
        ),
        concat("text", lit(template.after_text)).alias("body"),
        col("role").isin(*template.trained_roles).alias("trained"),
    )
    return turns.groupBy(_part_key()).agg(sort_array(collect_set(turn)).alias("turns"))


def _render_turns(turns: Column) -> Column:
    return array_join(
        transform(turns, lambda turn: concat(turn["header"], turn["body"])), ""
    )


def _compute_trained_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + length(turn["header"])
        end = start + length(turn["body"])
        spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], spans).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(lit(0).cast("long").alias("end"), empty_spans.alias("spans"))
    return aggregate(turns, initial, accumulate_spans)["spans"]


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render the conversations selected by :func:`find_maximal_conversations`.

    Adds ``part``, ``text`` and ``trained_spans``. Spans are 0-based, end-exclusive character ranges
    covering the text and closing marker of each turn by a trained role. Markers inside the text are
    left unchanged and do not start a span. Conversations longer than ``turns_per_row`` turns
    continue in parts 1, 2 and so on, which concatenate to the full rendering. An empty log returns
    no rows.
    """

    def get_part_index(position_col: str) -> Column:
        return floor((col(position_col) - 1) / turns_per_row)

    short_turns, long_turns = _split_by_length(
        _normalise_turns(chat_log), turns_per_row
    )
    hashed = _compute_prefix_hashes(short_turns, long_turns)
    turns = short_turns.withColumn("part", lit(0).cast("long"))
    if long_turns is not None:
        parts = hashed.select(
            "conv_id", *ORDER, get_part_index("position").alias("part")
        )
        turns = turns.unionByName(long_turns.join(parts, ["conv_id", *ORDER]))
    part_index = explode(sequence(lit(0), get_part_index("n_turns")))
    maximal_parts = _filter_maximal(hashed).select(
        "conv_id", part_index.alias("part"), "n_turns", "n_copies"
    )
    return (
        maximal_parts.select("*", _part_key())
        .join(_collect_turns(turns, template), "key")
        .withColumn("text", _render_turns(col("turns")))
        .withColumn("trained_spans", _compute_trained_spans(col("turns")))
        .drop("key", "turns")
    )
