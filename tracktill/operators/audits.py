"""Data-quality checks for any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from tracktill.operators.joins import join_summary


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that occur in more than one row, with their count as ``n_rows``."""
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )


def find_rows_with_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return rows with a null in any of ``columns`` (all columns by default)."""
    has_null = lit(False)
    for name in columns or df.columns:
        has_null |= isnull(name)
    return df.filter(has_null)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls`` and ``n_blank`` per column in a single scan.

    A string is blank if it is empty or contains only spaces.
    """

    def build_column_stats(name: str, is_string: bool):
        blank_count = count_if(trim(name) == "") if is_string else lit(0).cast("bigint")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_nulls"),
            blank_count.alias("n_blank"),
        )

    column_stats = [
        build_column_stats(field.name, isinstance(field.dataType, StringType))
        for field in df.schema
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def find_orphan_references(
    df: DataFrame, row_id: str, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return ``foreign_key`` values absent from ``parent_df``, as ``missing_id`` with ``n_rows``.

    Rows are deduplicated by ``row_id`` after the anti join, so only the few orphans are grouped.
    """
    references = df.select(row_id, foreign_key).filter(isnotnull(foreign_key))
    return (
        join_summary(
            references, parent_df.select(foreign_key), foreign_key, "left_anti"
        )
        .groupBy(row_id)
        .agg(F.max(foreign_key).alias("missing_id"))
        .groupBy("missing_id")
        .agg(count("*").alias("n_rows"))
    )
