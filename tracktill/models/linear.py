"""Generalised linear models, fitted by MLlib and applied as plain column expressions."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    exp,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

L2_REG_PARAM = 1e-3


def standardize_features(
    df: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Scale features to zero mean and unit variance over ``df``, dropping constant features."""
    stat_exprs = [
        struct(F.max(value) > F.min(value), avg(value), stddev_pop(value))
        for value in features.values()
    ]
    stats = df.agg(*stat_exprs).collect()[0]
    return {
        name: (value - mean) / stddev
        for (name, value), (has_variance, mean, stddev) in zip(features.items(), stats)
        if has_variance
    }


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model.

    ``intercept`` is the average training row's score; ``effects`` are per-feature contributions.
    """

    intercept: float
    effects: Mapping[str, Column]

    def effect_of(self, features: Iterable[str]) -> Column:
        return sum(
            (self.effects[name] for name in features if name in self.effects), lit(0.0)
        )

    @property
    def score(self) -> Column:
        """The linear predictor: log-odds (logistic) or log of the expected count (Poisson)."""
        return self.intercept + self.effect_of(self.effects)


def _fit(
    df: DataFrame, scaled_features: Mapping[str, Column], label: Column, family: str
) -> LinearModel:
    training = df.select(
        array_to_vector(array(*scaled_features.values())).alias("features"),
        label.alias("label"),
    )
    model = GeneralizedLinearRegression(family=family, regParam=L2_REG_PARAM).fit(
        training
    )
    weights = model.coefficients.toArray().tolist()
    effects = {
        name: weight * value
        for (name, value), weight in zip(scaled_features.items(), weights)
    }
    return LinearModel(model.intercept, effects)


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a logistic regression.

    Falls back to the smoothed base rate if the label or all features are constant.
    """
    n_positive, n_negative = df.agg(count_if(label), count_if(~label)).collect()[0]
    scaled_features = standardize_features(df, features)
    if not (n_positive and n_negative and scaled_features):
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)), {})
    return _fit(df, scaled_features, label.cast("double"), "binomial")


def fit_poisson(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a Poisson regression.

    Falls back to the smoothed mean count if the label or all features are constant.
    """
    mean, has_variance = df.agg(
        (zeroifnull(F.sum(label)) + 1) / (count("*") + 1), F.max(label) > F.min(label)
    ).collect()[0]
    scaled_features = standardize_features(df, features)
    if not (has_variance and scaled_features):
        return LinearModel(math.log(mean), {})
    return _fit(df, scaled_features, label.cast("double"), "poisson")


def chance(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
