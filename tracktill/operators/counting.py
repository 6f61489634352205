"""Exact distinct counts that use bitmaps to avoid shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, shiftright


def partial_id_counts(
    df: DataFrame, group: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Return partial counts ``n`` that sum to the exact number of distinct ids per ``group``.

    Each id is one bit in a 64-bit word, so duplicate and nearby ids are combined into one row
    before the shuffle. An invoice's line ids are mostly consecutive and are shuffled as one word,
    while a very large group is spread over many words and therefore many tasks.
    """
    word_index = shiftright(id_col, 6).alias("_word")
    bit_index = col(id_col).bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    return (
        df.groupBy(*group, word_index)
        .agg(bit_count(bit_or(bit)).alias("n"))
        .drop("_word")
    )
