"""Customer lifetime value prediction over a fixed horizon."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    expm1,
    log1p,
    try_divide,
    zeroifnull,
)

from tracktill.defaults import AS_OF
from tracktill.functions.dates import add_months, midnight
from tracktill.functions.money import exact_mean
from tracktill.models.evaluation import rank_correlation, save_with_quality
from tracktill.models.history import features, net_spend, build_customer_snapshots
from tracktill.models.linear import fit_poisson
from tracktill.operators.ranking import first_per_group
from tracktill.operators.sketches import rough_quantiles
from tracktill.plans.segments import customer_value_segments
from tracktill.sources.store import Source, Store

BACKTEST_CUTOFF = date(AS_OF.year, 1, 1)

# Candidate weights for the order value prior, in pseudo-orders; selected by training error.
SHRINKAGE_WEIGHTS = (1, 2, 4, 8, 16, 32)


def lifetime_value_quality(predictions: DataFrame) -> DataFrame:
    """Compute model and median-baseline MAE, rank correlation and predicted-to-actual sum ratio."""
    predicted = col("predicted_spend")
    actual = col("actual_spend").cast("double")
    quantiles = rough_quantiles(predictions, {"actual": actual}, [0.5])
    median = quantiles.select(col("quantiles")[0]).scalar()
    correlation = rank_correlation(
        predictions, "predicted_spend", "actual_spend"
    ).scalar()
    return (
        predictions.withColumn("median", median)
        .agg(
            avg(F.abs(predicted - actual)).alias("absolute_error"),
            avg(F.abs(col("median") - actual)).alias("constant_absolute_error"),
            try_divide(F.sum(predicted), F.sum(actual)).alias("sum_ratio"),
        )
        .withColumn("rank_correlation", correlation)
    )


def _expected_order_value(training: DataFrame, scoring: DataFrame) -> Column:
    """Shrink mean order value towards a store-wide prior, weighted to minimise training error."""
    # Averaging in log space includes every customer while limiting the influence of outliers.
    log_order_value = log1p(net_spend() / col("invoices"))
    prior_mean = scoring.agg(expm1(avg(log_order_value))).collect()[0][0] or 0.0

    def smooth_order_value(weight: int) -> Column:
        return (net_spend() + weight * prior_mean) / (col("invoices") + weight)

    def sum_absolute_error(weight: int) -> Column:
        return F.sum(
            F.abs(smooth_order_value(weight) * col("next_invoices") - col("next_spend"))
        )

    errors = training.agg(
        *[zeroifnull(sum_absolute_error(weight)) for weight in SHRINKAGE_WEIGHTS]
    ).collect()[0]
    return smooth_order_value(min(zip(errors, SHRINKAGE_WEIGHTS))[1])


def _predict_spend(store: Store, cut: date, months: int) -> DataFrame:
    within_horizon = col("invoice_date") < midnight(add_months(cut, months))
    training, scoring = build_customer_snapshots(store, cut, months, within_horizon)
    model_features = {
        name: value for name, value in features().items() if name != "order_value"
    }
    expected_invoices = exp(
        fit_poisson(training, model_features, col("next_invoices")).score
    )
    order_value = _expected_order_value(training, scoring)
    return scoring.select(
        "customer_id",
        (expected_invoices * order_value).alias("predicted_spend"),
        col("next_spend").alias("actual_spend"),
    )


def lifetime_value_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: date = BACKTEST_CUTOFF,
    months: int = 12,
) -> DataFrame:
    """Return each existing buyer's predicted and actual spend in the ``months`` from ``cut``.

    Invoiced spend is predicted as invoice count times order value. The count comes from a Poisson
    regression on tenure and purchase history, trained on the ``months`` before the cutoff.
    Modelling the two separately limits the effect of an outlier invoice total on other customers.
    """
    predictions = _predict_spend(Store.open(spark, source), cut, months)
    return save_with_quality(
        "lifetime-value", predictions, lifetime_value_quality, output
    )


def segment_lifetime_value(
    spark: SparkSession, source: Source, cut: date = BACKTEST_CUTOFF, months: int = 12
) -> DataFrame:
    """Estimate mean spend over the next ``months`` per value and activity segment as of ``cut``.

    A customer with purchases in several countries is assigned the segment of their highest-spend
    country. Predicted spend per customer is an upper bound on a segment's loyalty offer cost.
    """
    store = Store.open(spark, source)
    past_invoices = store.delivered("invoice").filter(
        col("invoice_date") < midnight(cut)
    )
    segments = customer_value_segments(
        spark, store.with_tables(invoice=past_invoices), as_of=cut
    )
    primary_segments = first_per_group(
        segments, ["customer_id"], [desc("total_spent"), "billing_country"]
    )
    return (
        primary_segments.join(_predict_spend(store, cut, months), "customer_id")
        .groupBy("Cust_segment", "activity_status")
        .agg(
            count("*").alias("customers"),
            avg("predicted_spend").alias("predicted_per_customer"),
            exact_mean("actual_spend").alias("actual_per_customer"),
        )
        .orderBy(desc("predicted_per_customer"))
    )
