"""Customer churn prediction and risk factor attribution."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    var_pop,
    zeroifnull,
)

from tracktill.defaults import AS_OF, CHURN_MONTHS
from tracktill.functions.dates import add_months, midnight
from tracktill.models.evaluation import area_under_roc, save_with_quality
from tracktill.models.history import features, build_customer_snapshots
from tracktill.models.linear import LinearModel, chance, fit_logistic
from tracktill.operators.joins import join_summary
from tracktill.sources.store import Source, Store

BACKTEST_CUTOFF = add_months(AS_OF, -CHURN_MONTHS)

# Shrinks a country's effect by half at about 200 customers, and to near zero for tiny samples.
LOCATION_SMOOTHING = 25

# Maps each factor to its model features and explanation (format string plus snapshot columns).
FACTORS = {
    "recency": (
        ["days_since_last", "missed_purchases"],
        ("last bought %d days ago", "days_since_last"),
    ),
    "frequency": (
        ["invoices", "last_quarter", "last_year"],
        ("%d invoices in all, %d in the last year", "invoices", "last_year"),
    ),
    "tenure": (["days_since_first"], ("first bought %d days ago", "days_since_first")),
    "order value": (["order_value"], ("spent %s on %d invoices", "spend", "invoices")),
    "basket size": (["basket"], ("%.1f lines per invoice", "basket")),
}


def _churn_label() -> Column:
    return col("next_invoices") == 0


def _train_model(
    store: Store, cut: date, months: int
) -> tuple[LinearModel, DataFrame, DataFrame]:
    within_horizon = col("invoice_date") <= midnight(add_months(cut, months))
    training, scoring = build_customer_snapshots(store, cut, months, within_horizon)
    return fit_logistic(training, features(), _churn_label()), training, scoring


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and the mean squared error of the model and the best constant baseline."""
    label = col("churned").cast("double")
    return predictions.agg(
        avg((col("churn_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("constant_squared_error"),
    ).withColumn(
        "roc_area", area_under_roc(predictions, "churn_probability", "churned").scalar()
    )


def churn_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: date = BACKTEST_CUTOFF,
    months: int = CHURN_MONTHS,
) -> DataFrame:
    """Return each existing buyer's churn probability and actual outcome.

    Churn means no purchases in the ``months`` from ``cut``. A logistic regression is trained on
    churn observed in the ``months`` before the cutoff.
    """
    model, _, scoring = _train_model(Store.open(spark, source), cut, months)
    predictions = scoring.select(
        "customer_id",
        chance(model.score).alias("churn_probability"),
        _churn_label().alias("churned"),
    )
    return save_with_quality("churn", predictions, churn_quality, output)


def churn_reasons(
    spark: SparkSession,
    source: Source,
    cut: date = BACKTEST_CUTOFF,
    months: int = CHURN_MONTHS,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return one row per at-risk customer and factor, ranked by descending contribution to risk.

    Uses the :func:`churn_prediction` model plus a home-country effect for the residual churn
    that purchase history doesn't explain. ``log_odds`` is a factor's contribution relative to the
    average customer, negative if it lowers the risk. A customer's contributions sum to their total
    log-odds difference from that average.
    """
    store = Store.open(spark, source)
    model, training, scoring = _train_model(store, cut, months)
    customer_countries = store.customers("country")
    probability = chance(model.score)
    residual_sum = F.sum(_churn_label().cast("double") - probability)
    country_effects = (
        training.join(customer_countries, "customer_id")
        .groupBy("country")
        .agg(
            (
                residual_sum
                / (F.sum(probability * (1 - probability)) + LOCATION_SMOOTHING)
            ).alias("local")
        )
    )

    def build_reason(factor: str, effect: Column, evidence: Column) -> Column:
        return struct(
            effect.alias("log_odds"),
            lit(factor).alias("factor"),
            evidence.alias("evidence"),
        )

    location_effect = zeroifnull("local")
    location_evidence = coalesce(
        concat(lit("lives in "), "country"), lit("home country unknown")
    )
    reasons = [build_reason("location", location_effect, location_evidence)] + [
        build_reason(
            factor, model.effect_of(feature_names), format_string(*format_args)
        )
        for factor, (feature_names, format_args) in FACTORS.items()
    ]
    return (
        join_summary(
            scoring.join(customer_countries, "customer_id", "left"),
            country_effects,
            "country",
            "left",
        )
        .withColumn("churn_probability", chance(model.score + location_effect))
        .filter(col("churn_probability") >= min_probability)
        .select(
            "customer_id",
            "churn_probability",
            posexplode(sort_array(array(*reasons), asc=False)).alias("place", "reason"),
        )
        .select(
            "customer_id",
            "churn_probability",
            (col("place") + 1).cast("bigint").alias("rnk"),
            "reason.factor",
            "reason.log_odds",
            "reason.evidence",
        )
    )
