"""Merge late-arriving and out-of-order changes into existing results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, isnotnull, isnull, struct, when

from tracktill.operators.ranking import first_per_group, with_row_number


def get_latest_changes(
    changes: DataFrame, applied: DataFrame | None, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change per ``key``, unless ``applied`` has one at least as recent.

    Changes are ordered by ``version_cols``, with nulls treated as oldest. The last of these is the
    change id; a row in ``applied`` without one has never been changed. Applying the result gives
    the same table regardless of how the changes are batched, ordered or duplicated.
    """
    latest = first_per_group(changes, [key], [desc(name) for name in version_cols])
    if applied is None:
        return latest
    versions = applied.filter(isnotnull(version_cols[-1])).select(
        key, struct(*version_cols).alias("_applied")
    )
    return (
        latest.join(versions, key, "left")
        .filter(isnull("_applied") | (struct(*version_cols) > col("_applied")))
        .drop("_applied")
    )


def merge_periods(periods: DataFrame, key: str, max_gap_days: int) -> DataFrame:
    """Merge each key's periods (``first_day`` to ``last_day``) at most ``max_gap_days`` apart.

    All other columns are summed, and ``period_no`` numbers each key's merged periods from 1. The
    result can be merged again with later rows.
    """
    window = Window.partitionBy(key).orderBy("first_day", "last_day")
    max_prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_period = when(
        datediff("first_day", max_prior_end) <= max_gap_days, 0
    ).otherwise(1)
    sum_fields = periods.drop(key, "first_day", "last_day").schema
    return (
        periods.withColumn("_opens", starts_period)
        .withColumn("period_no", F.sum("_opens").over(window))
        .groupBy(key, "period_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in sum_fields
            ],
        )
    )


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, tie_breaker: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods per key, starting a new one whenever ``value_cols`` change.

    Rows are ordered by ``time_col`` and ``tie_breaker``. Each period has a one-based ``period_no``,
    the values, ``valid_from``, ``valid_to`` (the next period's start, or null) and its number of
    ``rows``. Adjacent rows are compared with a self-join on row number instead of a window, so a
    single key can have any number of rows and periods.
    """
    packed = df.select(key, time_col, tie_breaker, struct(*value_cols).alias("value"))
    numbered = with_row_number(packed, [time_col, tie_breaker], [key])
    previous = numbered.select(
        key, (col("rnk") + 1).alias("rnk"), col("value").alias("before")
    )
    # The outer join adds a null sentinel after each key's last row, which closes its final period.
    starts = (
        numbered.join(previous, [key, "rnk"], "full")
        .filter(~col("value").eqNullSafe(col("before")))
        .select(
            key, col("rnk").alias("first"), col(time_col).alias("valid_from"), "value"
        )
    )
    periods = with_row_number(starts, ["first"], [key]).withColumnRenamed(
        "rnk", "period_no"
    )
    next_periods = periods.select(key, col("period_no") - 1, "first", "valid_from")
    next_periods = next_periods.toDF(key, "period_no", "next_first", "valid_to")
    row_count = (col("next_first") - col("first")).alias("rows")
    return periods.join(next_periods, [key, "period_no"]).select(
        key, "period_no", "value.*", "valid_from", "valid_to", row_count
    )
