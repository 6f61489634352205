"""Evaluate the models on held-out outcomes, recomputing every metric in pandas."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.comparison import connect_duckdb, collect_rows, fetch_sql_rows
from tests.stores import make_artist_catalogue, invoice, make_invoice_line
from tracktill import StoredTable
from tracktill.functions.dates import add_months
from tracktill.models.churn_risk import churn_prediction, churn_reasons
from tracktill.models.clusters import customer_clusters
from tracktill.models.genre_forecast import genre_revenue_forecast
from tracktill.models.lifetime_value import (
    lifetime_value_prediction,
    segment_lifetime_value,
)
from tracktill.models.track_genres import track_genre_prediction
from tracktill.plans.stages_sql import (
    DAYS_SINCE_LAST,
    EARLIER_PERIOD_FILTER,
    GENRE_SALES,
    INVOICES,
    RECENT_PERIOD_FILTER,
    sum_or_zero,
)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def read_quality_metrics(spark, output) -> dict:
    return StoredTable(spark, f"{output}/quality").read().collect()[0].asDict()


def test_churn_prediction(spark, sample, output):
    predictions_pdf = to_pandas(churn_prediction(spark, sample, output))
    labels_sql = f"""SELECT customer_id, NOT BOOL_OR({RECENT_PERIOD_FILTER}) FROM invoice
        WHERE customer_id IS NOT NULL GROUP BY ALL HAVING BOOL_OR({EARLIER_PERIOD_FILTER})"""
    assert sorted(zip(predictions_pdf.customer_id, predictions_pdf.churned)) == sorted(
        fetch_sql_rows(sample, labels_sql)
    )

    probability = predictions_pdf.churn_probability.to_numpy()
    churned = predictions_pdf.churned.to_numpy()
    metrics = {
        "roc_area": (
            np.sign(
                np.subtract.outer(probability[churned], probability[~churned])
            ).mean()
            + 1
        )
        / 2,
        "squared_error": ((probability - churned) ** 2).mean(),
        "constant_squared_error": churned.var(),
    }
    assert metrics["roc_area"] > 0.85
    assert metrics["squared_error"] < 0.6 * metrics["constant_squared_error"]
    assert read_quality_metrics(spark, output) == pytest.approx(metrics)


def test_churn_reason_contributions_explain_predicted_log_odds(spark, sample):
    reasons_pdf = to_pandas(churn_reasons(spark, sample)).sort_values(
        ["customer_id", "rnk"]
    )
    by_customer = reasons_pdf.groupby("customer_id")
    probability = by_customer.churn_probability.first()
    residual = np.log(probability / (1 - probability)) - by_customer.log_odds.sum()
    assert probability.min() >= 0.5
    assert residual.std() < 1e-9
    assert by_customer.log_odds.is_monotonic_decreasing.all()
    active_customers = fetch_sql_rows(
        sample, f"SELECT customer_id FROM invoice WHERE {RECENT_PERIOD_FILTER}"
    )
    assert (
        probability.index.isin(
            [customer_id for (customer_id,) in active_customers]
        ).mean()
        < 0.2
    )


def test_churn_reasons_rank_high_churn_country_first(spark, make_store):
    countries = {
        customer_id: "Leaving" if customer_id % 2 else "Staying"
        for customer_id in range(200)
    }
    purchase_dates = {
        "Leaving": ["2019-11-01"],
        "Staying": ["2019-11-01", "2020-03-01"],
    }
    store = make_store(
        store_customer=[
            (customer_id, "A", "B", country)
            for customer_id, country in countries.items()
        ],
        invoice=[
            invoice(2 * customer_id + purchase_index, customer_id, day)
            for customer_id, country in countries.items()
            for purchase_index, day in enumerate(purchase_dates[country])
        ],
    )
    top_reasons = collect_rows(
        churn_reasons(spark, store).where("rnk = 1"), "factor", "evidence"
    )
    assert top_reasons == [("location", "lives in Leaving")] * 100


def test_lifetime_value(spark, sample, output):
    predictions_pdf = to_pandas(lifetime_value_prediction(spark, sample, output))
    spend_sql = f"""SELECT customer_id, {sum_or_zero("total", "YEAR(invoice_date) = 2020")}
        FROM {INVOICES} WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING YEAR(MIN(invoice_date)) < 2020"""
    assert sorted(
        zip(predictions_pdf.customer_id, predictions_pdf.actual_spend)
    ) == sorted(fetch_sql_rows(sample, spend_sql))

    predicted = predictions_pdf.predicted_spend
    actual = predictions_pdf.actual_spend.astype(float)
    metrics = {
        "absolute_error": (predicted - actual).abs().mean(),
        "constant_absolute_error": (actual.median() - actual).abs().mean(),
        "sum_ratio": predicted.sum() / actual.sum(),
        "rank_correlation": predicted.rank().corr(actual.rank()),
    }
    assert metrics["absolute_error"] < 0.8 * metrics["constant_absolute_error"]
    assert metrics["rank_correlation"] > 0.7
    assert 0.8 < metrics["sum_ratio"] < 1.2
    assert read_quality_metrics(spark, output) == pytest.approx(metrics)


def test_segment_lifetime_value_approximates_actual_spend(spark, sample):
    segments_pdf = to_pandas(segment_lifetime_value(spark, sample))
    assert len(segments_pdf) == 6
    assert tuple(segments_pdf.iloc[0, :2]) == ("High Value", "Active")
    actual = segments_pdf.actual_per_customer.astype(float)
    assert list(segments_pdf.predicted_per_customer) == pytest.approx(
        list(actual), rel=0.35, abs=3
    )


def test_clusters_have_low_within_cluster_variance(spark, sample):
    clusters_df = customer_clusters(spark, sample)
    rfm_sql = f"""SELECT customer_id, {DAYS_SINCE_LAST}, COUNT(*), {sum_or_zero("total")}
        FROM {INVOICES} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL"""
    assert sorted(collect_rows(clusters_df.drop("cluster_id"))) == sorted(
        fetch_sql_rows(sample, rfm_sql)
    )

    clusters_pdf = to_pandas(clusters_df)
    log_spend = np.log1p(clusters_pdf.total_spent.astype(float).clip(lower=0))
    features = pd.concat(
        [clusters_pdf.recency_days, np.log1p(clusters_pdf.total_purchases), log_spend],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.total_spent.is_monotonic_decreasing
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = clusters_pdf.cluster_id.to_numpy() - 1
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.3 * (features.to_numpy() ** 2).sum()
    )


def test_forecast_uses_43_months_of_history(spark, make_store):
    def forecast_july_revenue(oldest_month_units: int) -> float:
        invoice_dates = [
            add_months(date(2020, 7, 1), -lag).isoformat() for lag in range(1, 44)
        ]
        store = make_store(
            **make_artist_catalogue(2),
            invoice=[
                invoice(invoice_id, when=day)
                for invoice_id, day in enumerate(invoice_dates)
            ],
            invoice_line=[
                make_invoice_line(n, n, quantity=oldest_month_units if n == 42 else 100)
                for n in range(43)
            ],
        )
        return min(collect_rows(genre_revenue_forecast(spark, store)))[2]

    assert forecast_july_revenue(100) == pytest.approx(100)
    assert forecast_july_revenue(900) < 95


def test_genre_forecast(spark, sample, output):
    monthly_revenue_sql = f"""SELECT genre_id, invoice_month, {sum_or_zero("revenue")} FROM {GENRE_SALES}
        WHERE invoice_date IS NOT NULL GROUP BY ALL"""
    revenue = pd.DataFrame(
        fetch_sql_rows(sample, monthly_revenue_sql),
        columns=["genre", "month", "revenue"],
    )
    revenue = (
        revenue.pivot(index="genre", columns="month").revenue.astype(float).fillna(0)
    )
    history = revenue.loc[:, : date(2020, 6, 1)]
    holdout = revenue.loc[:, date(2020, 7, 1) :]

    forecast_pdf = to_pandas(genre_revenue_forecast(spark, sample, output))
    forecast_pdf = forecast_pdf.pivot(index="genre_id", columns="invoice_month").astype(
        float
    )
    assert forecast_pdf.actual_revenue.to_dict() == holdout.to_dict()
    metrics = {
        "absolute_error": (forecast_pdf.forecast_revenue - holdout).abs().sum().sum(),
        "baseline_absolute_error": holdout.sub(history.mean(axis=1), axis=0)
        .abs()
        .sum()
        .sum(),
    }
    assert metrics["absolute_error"] < 0.7 * metrics["baseline_absolute_error"]
    assert read_quality_metrics(spark, output) == pytest.approx(metrics)


def test_track_genre_prediction_accuracy(spark, sample):
    predictions_pdf = to_pandas(track_genre_prediction(spark, sample))
    assert [(len(predictions_pdf),)] == fetch_sql_rows(
        sample, "SELECT COUNT(*) FROM track"
    )
    assert (
        predictions_pdf.predicted_genre_id.notna().all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    labeled_pdf = predictions_pdf.dropna()
    is_correct = labeled_pdf.predicted_genre_id == labeled_pdf.known_genre_id
    assert is_correct.mean() > 0.85
    assert (
        labeled_pdf.confidence[is_correct].mean()
        > labeled_pdf.confidence[~is_correct].mean()
    )


def test_track_genre_prediction_excludes_own_label(spark, make_store):
    def predict_genres(*genre_ids):
        tracks = [
            (track_id, "T", 1, 1, genre_id, "C")
            for track_id, genre_id in enumerate(genre_ids)
        ]
        store = make_store(genre=[(1,), (2,)], album=[(1, "A", 1)], track=tracks)
        return [
            row[1:3]
            for row in sorted(collect_rows(track_genre_prediction(spark, store)))
        ]

    assert predict_genres(1, 2) == [(1, 2), (2, 1)]
    assert predict_genres(1, None, 99) == [(1, None), (None, 1), (None, 1)]
    assert predict_genres(None) == [(None, None)]


@pytest.mark.parametrize(
    ("model", "cut", "columns"),
    [
        (churn_prediction, "2020-06-30", "customer_id churn_probability"),
        (lifetime_value_prediction, "2020-01-01", "customer_id predicted_spend"),
        (
            genre_revenue_forecast,
            "2020-07-01",
            "genre_id invoice_month forecast_revenue",
        ),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, messy, tmp_path, model, cut, columns
):
    pre_cutoff_dir = shutil.copytree(messy, tmp_path / "past")
    invoice_path = Path(pre_cutoff_dir, "invoice.parquet")
    connect_duckdb(messy).execute(
        f"COPY (FROM invoice WHERE invoice_date < '{cut}') TO '{invoice_path}'"
    )
    full_data_predictions, pre_cutoff_predictions = (
        {
            row[:-1]: row[-1]
            for row in collect_rows(model(spark, store_dir), *columns.split())
        }
        for store_dir in (messy, pre_cutoff_dir)
    )
    assert (
        full_data_predictions
        and np.isfinite(list(full_data_predictions.values())).all()
    )
    assert full_data_predictions == pytest.approx(pre_cutoff_predictions, rel=1e-6)


@pytest.mark.parametrize(
    ("model", "rows_for_one_sale"),
    [
        (churn_prediction, 1),
        (churn_reasons, 6),
        (lifetime_value_prediction, 1),
        (segment_lifetime_value, 0),
        (customer_clusters, 1),
        (genre_revenue_forecast, 6),
        (track_genre_prediction, 1),
    ],
)
def test_models_handle_insufficient_training_data(
    spark, empty, make_store, model, rows_for_one_sale
):
    single_sale_store = make_store(
        genre=[(1,)],
        artist=[(1,)],
        album=[(1, "A", 1)],
        track=[(1, "T", 1, 1, 1)],
        invoice=[invoice(1, when="2019-05-05", total=None)],
        invoice_line=[make_invoice_line(1, 1, price=None)],
    )
    assert model(spark, empty).collect() == []
    assert len(model(spark, single_sale_store).collect()) == rows_for_one_sale
