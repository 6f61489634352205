"""Point-in-time customer snapshots with historical features and future outcome labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tracktill.functions.dates import add_months, days_between, midnight
from tracktill.functions.money import money_sum_or_zero
from tracktill.plans.stages import get_purchases
from tracktill.scratch import materialize
from tracktill.sources.store import Store

QUARTER_DAYS = 91
YEAR_DAYS = 365


def build_customer_snapshots(
    store: Store, cut: date, months: int, within_horizon: Column
) -> tuple[DataFrame, DataFrame]:
    """Build the training and scoring snapshots in a single pass over the invoices.

    The training snapshot is as of ``months`` before ``cut``; its labels, ``next_invoices`` and
    ``next_spend``, run up to the cutoff. The scoring snapshot is as of the cutoff; its labels
    cover subsequent invoices that match ``within_horizon``.
    """
    invoice_date = col("invoice_date")
    training_cutoff = add_months(cut, -months)
    snapshot_dates = when(
        invoice_date < midnight(cut), lit([training_cutoff, cut])
    ).otherwise(lit([cut]))
    age_days = days_between(invoice_date, "day")
    is_past = age_days > 0

    def in_last_days(days: int) -> Column:
        return age_days.between(1, days)

    snapshots = materialize(
        get_purchases(store)
        .filter(within_horizon)
        .withColumn("day", explode(snapshot_dates))
        .groupBy("day", "customer_id")
        .agg(
            F.min(when(is_past, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            count_if(is_past).alias("invoices"),
            count_if(in_last_days(QUARTER_DAYS)).alias("last_quarter"),
            count_if(in_last_days(YEAR_DAYS)).alias("last_year"),
            money_sum_or_zero(when(is_past, col("total"))).alias("spend"),
            zeroifnull(avg(when(is_past, col("n_lines")))).alias("basket"),
            count_if(~is_past).alias("next_invoices"),
            money_sum_or_zero(when(~is_past, col("total"))).alias("next_spend"),
        )
        .filter(col("invoices") > 0)
    )
    return snapshots.filter(col("day") == training_cutoff), snapshots.filter(
        col("day") == cut
    )


def net_spend() -> Column:
    """Return a snapshot's spend, clamped to 0 when refunds exceed purchases."""
    return greatest(col("spend").cast("double"), lit(0.0))


def features() -> dict[str, Column]:
    """Return snapshot features, log-transformed so that very large accounts are not outliers."""
    active_days = col("days_since_first") - col("days_since_last") + QUARTER_DAYS
    raw_features = {
        "days_since_last": col("days_since_last"),
        "missed_purchases": col("days_since_last") * col("invoices") / active_days,
        "days_since_first": col("days_since_first"),
        "invoices": col("invoices"),
        "last_quarter": col("last_quarter"),
        "last_year": col("last_year"),
        "order_value": net_spend() / col("invoices"),
        "basket": col("basket"),
    }
    return {name: log1p(value) for name, value in raw_features.items()}
