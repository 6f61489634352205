"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from tracktill.defaults import AS_OF
from tracktill.functions.dates import days_until
from tracktill.functions.money import money_sum_or_zero
from tracktill.models.linear import standardize_features
from tracktill.scratch import materialize
from tracktill.session import run_concurrently
from tracktill.sources.store import Source, Store


def _fit_best_centroids(
    df: DataFrame, features: list[Column], k: int, starts: int
) -> list[list[float]]:
    """Return the lowest-cost centroids across seeds, as k-means can reach a poor local optimum."""
    vectors = df.select(array_to_vector(array(*features)).alias("features"))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=5e-3) for seed in range(starts)
    ]
    models = run_concurrently(
        df.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def customer_clusters(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    k: int = 5,
    starts: int = 3,
) -> DataFrame:
    """Compute RFM metrics from dated invoices and assign each customer to one of ``k`` clusters.

    Frequency and spend are log-transformed and all three features are standardised so that none
    dominates. Cluster 1 has the highest spend.
    """
    customers = materialize(
        Store.open(spark, source)
        .invoices("customer_id", "invoice_date", "total")
        .filter(isnotnull("customer_id") & isnotnull("invoice_date"))
        .groupBy("customer_id")
        .agg(
            days_until(F.max("invoice_date"), as_of).alias("recency_days"),
            count("*").alias("total_purchases"),
            money_sum_or_zero("total").alias("total_spent"),
        )
    )
    rfm_features = {
        "spend": log1p(greatest("total_spent", lit(0))),
        "frequency": log1p("total_purchases"),
        "recency": col("recency_days"),
    }
    scaled_features = list(standardize_features(customers, rfm_features).values())
    if not scaled_features:
        return customers.withColumn("cluster_id", lit(1).cast("bigint"))

    centroids = sorted(
        _fit_best_centroids(customers, scaled_features, k, starts), reverse=True
    )
    distances = [
        sum((feature - coord) ** 2 for feature, coord in zip(scaled_features, centroid))
        for centroid in centroids
    ]
    return (
        customers.withColumn("distances", array(*distances))
        .withColumn("cluster_id", array_position("distances", array_min("distances")))
        .drop("distances")
    )
