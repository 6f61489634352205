"""Monthly revenue forecasting by genre."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from tracktill.defaults import AS_OF
from tracktill.functions.dates import add_months, midnight, month_index
from tracktill.functions.money import line_revenue, money_sum_or_zero, coalesce_zero
from tracktill.models.evaluation import save_with_quality
from tracktill.plans.stages import join_invoice_lines, get_tracks_with_genre
from tracktill.scratch import materialize_with_metrics
from tracktill.sources.store import Source, Store

BACKTEST_CUTOFF = date(AS_OF.year, 7, 1)

# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_MONTHS = 36


def _weighted_mean(value: Column) -> Column:
    weight = F.pow(lit(2.0), col("step") / HALF_LIFE_MONTHS)
    return F.sum(weight * value) / F.sum(weight)


def _fit_trend(value: Column) -> Column:
    """Regress ``value`` on ``step`` by weighted least squares; a single month gives slope 0."""
    step = col("step").cast("double")
    mean_step = _weighted_mean(step)
    mean_value = _weighted_mean(value)
    covariance = _weighted_mean(step * value) - mean_step * mean_value
    variance = _weighted_mean(step * step) - mean_step * mean_step
    slope = zeroifnull(try_divide(covariance, variance))
    return struct((mean_value - slope * mean_step).alias("level"), slope.alias("slope"))


def _trend_value() -> Column:
    return col("trend.level") + col("trend.slope") * col("step")


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate a seasonal index per calendar month, pooled across genres to help small ones.

    Months with fewer years of observations are shrunk more strongly towards 1.
    """
    raw_index = try_divide(
        _weighted_mean(col("revenue")), _weighted_mean(_trend_value())
    )
    credibility_weight = 1 - 1 / (1 + count("*") ** 2)
    store_revenue = history.groupBy("step", "calendar_month").agg(
        F.sum("revenue").alias("revenue")
    )
    return (
        store_revenue.withColumn(
            "trend", store_revenue.agg(_fit_trend(col("revenue"))).scalar()
        )
        .groupBy("calendar_month")
        .agg((1 + credibility_weight * (raw_index - 1)).alias("season"))
        .filter(col("season") > 0)
    )


def _monthly_revenue(store: Store, start: date, months: int) -> DataFrame:
    """Sum revenue by genre and ``step``, the month offset from ``start`` (negative for history)."""
    step = month_index("invoice_date") - month_index(lit(start))
    invoices = (
        store.invoices("invoice_date")
        .filter(col("invoice_date") < midnight(add_months(start, months)))
        .select("invoice_id", step.alias("step"))
    )
    return (
        join_invoice_lines(store, invoices, "track_id", "unit_price", "quantity")
        .join(get_tracks_with_genre(store), "track_id")
        .groupBy("genre_id", "step")
        .agg(money_sum_or_zero(line_revenue()).alias("revenue"))
    )


def _fill_missing_months(
    monthly_revenue: DataFrame, first_step: int, last_step: int
) -> DataFrame:
    """Return every step in the inclusive range for each genre with history, zero-filling gaps."""
    return (
        monthly_revenue.filter(col("step") < 0)
        .select("genre_id")
        .distinct()
        .withColumn("step", explode(sequence(lit(first_step), lit(last_step))))
        .join(monthly_revenue, ["genre_id", "step"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
        .withColumn("calendar_month", pmod("step", lit(12)))
    )


def _forecast(
    monthly_revenue: DataFrame, start: date, history_months: int, months: int
) -> DataFrame:
    history = _fill_missing_months(monthly_revenue, -history_months, -1)
    seasonality = _estimate_seasonality(history)
    seasonal_index = coalesce("season", lit(1.0))
    trends = (
        history.join(seasonality, "calendar_month", "left")
        .groupBy("genre_id")
        .agg(_fit_trend(col("revenue") / seasonal_index).alias("trend"))
    )
    return (
        _fill_missing_months(monthly_revenue, 0, months - 1)
        .join(seasonality, "calendar_month", "left")
        .join(trends, "genre_id")
        .select(
            "genre_id",
            F.add_months(lit(start), "step").alias("invoice_month"),
            greatest(_trend_value() * seasonal_index, lit(0.0)).alias(
                "forecast_revenue"
            ),
            col("revenue").alias("actual_revenue"),
        )
    )


def _compute_forecast_errors(
    forecast: DataFrame, monthly_revenue: DataFrame, baseline_months: int
) -> DataFrame:
    baseline = (
        monthly_revenue.filter(col("step").between(-baseline_months, -1))
        .groupBy("genre_id")
        .agg((F.sum("revenue").cast("double") / baseline_months).alias("mean"))
    )
    actual = col("actual_revenue")
    return forecast.join(baseline, "genre_id", "left").agg(
        F.sum(F.abs(col("forecast_revenue") - actual)).alias("absolute_error"),
        F.sum(F.abs(zeroifnull("mean") - actual)).alias("baseline_absolute_error"),
    )


def genre_revenue_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: date = BACKTEST_CUTOFF,
    months: int = 6,
    baseline_months: int = 42,
) -> DataFrame:
    """Return forecast and actual line revenue per genre for ``months`` from the month of ``cut``.

    The forecast is the genre's linear trend multiplied by the store-wide seasonal index, both
    fitted on all history. Its total absolute error is reported alongside that of a baseline, the
    genre's mean over the last ``baseline_months``.
    """
    start = cut.replace(day=1)
    monthly_revenue, metrics = materialize_with_metrics(
        _monthly_revenue(Store.open(spark, source), start, months),
        months_of_trade=greatest(-F.min("step"), lit(1)),
    )
    forecast = _forecast(monthly_revenue, start, metrics["months_of_trade"], months)
    return save_with_quality(
        "genre-forecast",
        forecast,
        lambda df: _compute_forecast_errors(df, monthly_revenue, baseline_months),
        output,
    )
