"""Reports on customer retention and period-over-period changes in spend."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    least,
    product,
    when,
)

from tracktill.defaults import AS_OF, CHURN_MONTHS, INACTIVE_DAYS
from tracktill.functions.dates import Lookback, midnight, month_index, month_start
from tracktill.functions.money import (
    MONEY_TYPE,
    count_percent,
    money_sum,
    money_sum_or_zero,
    percent,
    ratio,
)
from tracktill.sources.store import Source, Store


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and cumulative value per customer by first-purchase month."""
    active_months = (
        Store.open(spark, source)
        .invoices("customer_id", "invoice_date", "total")
        .filter(isnotnull("customer_id") & isnotnull("invoice_date"))
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(F.sum("total").alias("spent"))
    )
    cohort_age = (month_index("month") - month_index("cohort_month")).cast("bigint")
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("spent").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohorts.withColumns(
        {
            "cohort_size": first("active_customers").over(cohort_window),
            "earned": F.sum("revenue").over(cohort_window).cast(MONEY_TYPE),
        }
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        count_percent("active_customers", "cohort_size").alias("retention_percent"),
        "revenue",
        ratio("earned", "cohort_size").alias("value_per_customer"),
    )


def customer_survival(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Estimate the Kaplan-Meier customer survival curve by months since first purchase.

    A customer counts as churned (``leavers``) at their last purchase if ``inactive_days`` have
    passed since. Churn cannot be observed within the last ``inactive_days``, so other customers
    are right-censored at that cutoff and count as ``at_risk`` only until then. This keeps recent
    customers from biasing the estimate downwards.
    """
    censor_cutoff = midnight(as_of - timedelta(inactive_days))
    first_purchase = F.min("invoice_date")
    last_purchase = F.max("invoice_date")
    lifetime = month_index(least(last_purchase, censor_cutoff)) - month_index(
        first_purchase
    )
    lifetime_counts = (
        Store.open(spark, source)
        .delivered("invoice")
        .filter(isnotnull("customer_id") & (col("invoice_date") <= midnight(as_of)))
        .groupBy("customer_id")
        .agg(
            lifetime.cast("bigint").alias("months"),
            (first_purchase < censor_cutoff).alias("observed"),
            (last_purchase < censor_cutoff).alias("has_left"),
        )
        .filter("observed")
        .groupBy("months")
        .agg(count("*").alias("customers"), count_if("has_left").alias("leavers"))
    )
    # Both windows are unpartitioned, but process only one row per distinct lifetime in months.
    at_risk = F.sum("customers").over(Window.orderBy(desc("months")))
    survival = product(1 - col("leavers") / col("at_risk")).over(
        Window.orderBy("months")
    )
    return (
        lifetime_counts.withColumn("at_risk", at_risk)
        .select("months", "at_risk", "leavers", survival.alias("survival"))
        .orderBy("months")
    )


def spend_decline(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return customers invoiced less in the last ``months`` than in the preceding ``months``."""
    period = Lookback(as_of, months)
    previous_spend = col("previous_spend")
    recent_spend = col("recent_spend")
    return (
        Store.open(spark, source)
        .invoices("customer_id", "invoice_date", "total")
        .filter(isnotnull("customer_id") & Lookback(as_of, 2 * months).recent)
        .groupBy("customer_id")
        .agg(
            money_sum_or_zero(when(period.earlier, col("total"))).alias(
                "previous_spend"
            ),
            money_sum_or_zero(when(period.recent, col("total"))).alias("recent_spend"),
            bool_or(period.recent).alias("still_buying"),
        )
        .filter((previous_spend > 0) & (previous_spend > recent_spend))
        .select(
            "customer_id",
            previous_spend,
            recent_spend,
            percent(previous_spend - recent_spend, previous_spend).alias(
                "decline_percent"
            ),
            "still_buying",
        )
    )


def revenue_bridge(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Break down each country's invoiced revenue change: the last ``months`` vs. the prior period.

    Each buyer in either period is assigned one ``movement`` per country: ``new``, ``won back``,
    ``lost``, ``spent more``, ``spent less`` or ``steady``; invoices without a customer are
    ``anonymous``. A country's ``change`` values sum to its total change in revenue.
    """
    period = Lookback(as_of, months)
    both_periods = Lookback(as_of, 2 * months)
    in_previous_period = both_periods.recent & period.earlier
    previous_spend = money_sum_or_zero(when(in_previous_period, col("total")))
    recent_spend = money_sum_or_zero(when(period.recent, col("total")))
    movement = (
        when(~bool_or(both_periods.recent), None)
        .when(isnull("customer_id"), "anonymous")
        .when(~bool_or(period.recent), "lost")
        .when(~bool_or(period.earlier), "new")
        .when(~bool_or(in_previous_period), "won back")
        .when(recent_spend > previous_spend, "spent more")
        .when(recent_spend < previous_spend, "spent less")
        .otherwise("steady")
    )
    return (
        Store.open(spark, source)
        .invoices("billing_country", "customer_id", "invoice_date", "total")
        .filter(period.known)
        .groupBy("billing_country", "customer_id")
        .agg(
            movement.alias("movement"),
            previous_spend.alias("before"),
            recent_spend.alias("after"),
        )
        .filter(isnotnull("movement"))
        .groupBy("billing_country", "movement")
        .agg(
            count("customer_id").alias("customers"),
            money_sum("before").alias("previous_revenue"),
            money_sum("after").alias("recent_revenue"),
            money_sum(col("after") - col("before")).alias("change"),
        )
    )
