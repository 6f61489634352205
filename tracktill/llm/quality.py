"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007). Each partition computes a partial sum of the normal equations,
whose size depends only on the number of features, so training uses every labelled row without
collecting any to the driver.
"""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    stddev_pop,
    zeroifnull,
)

from tracktill.llm.arrays import matrix_to_list_array
from tracktill.llm.tasks import Batches, sum_partition_arrays, make_text_udf
from tracktill.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tracktill.operators.joins import MAX_BROADCAST_ROWS, join_summary
from tracktill.scratch import Workspace

# Bin edges for calibrating ridge scores, whose targets are 0 and 1. The outer bins are unbounded.
CALIBRATION_EDGES = np.linspace(-0.5, 1.5, 2001)

ROWS_PER_BATCH = 2048

# Favour recall: dropping a good document costs more than keeping a poor one.
MIN_SCORE = 0.3


@dataclasses.dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to random Fourier features for a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, centre: np.ndarray, bandwidths: np.ndarray, num_features: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), num_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))]
        )


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic calibration curve mapping ``knots`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def _iter_matrix_batches(
    statistics: pa.ListArray,
) -> Iterator[tuple[slice, np.ndarray]]:
    matrix = statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
    for start in range(0, len(matrix), ROWS_PER_BATCH):
        rows = slice(start, start + ROWS_PER_BATCH)
        yield rows, matrix[rows]


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ``bins`` of (count, score sum, label sum)."""
    merged = []
    for block in bins[bins[:, 0] > 0]:
        while merged and merged[-1][2] * block[0] >= block[2] * merged[-1][0]:
            block = block + merged.pop()
        merged.append(block)
    counts, score_sums, label_sums = np.array(merged or [[1, 0, 0.5]]).T
    return score_sums / counts, label_sums / counts


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace ``statistics``, the classifier inputs for each full text (null as empty)."""
    statistics_udf = make_text_udf(
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<float>",
    )
    return docs.withColumn("statistics", statistics_udf(text_col))


def _fit_ridge(
    examples: DataFrame, feature_map: FourierFeatures, reg_param: float
) -> QualityModel:
    num_weights = len(feature_map.phases) + 1

    def iter_design_matrices(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows, statistics in _iter_matrix_batches(batch["statistics"]):
                yield feature_map(statistics), batch["label"].to_numpy()[rows]

    def sum_normal_equations(batches: Batches) -> np.ndarray:
        terms = (
            x.T @ np.column_stack([x, y]) for x, y in iter_design_matrices(batches)
        )
        return sum(terms, np.zeros((num_weights, num_weights + 1)))

    equations = sum_partition_arrays(
        examples, sum_normal_equations, (num_weights, num_weights + 1)
    )
    # Avoid inv() and solve(): OpenBLAS's threaded LU can hang in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + reg_param) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    bins_shape = (len(CALIBRATION_EDGES) + 1, 3)

    def bin_leave_one_out_scores(batches: Batches) -> np.ndarray:
        """Aggregate leave-one-out scores and their labels into calibration bins."""
        bins = np.zeros(bins_shape)
        for x, y in iter_design_matrices(batches):
            leverage = np.einsum("ij,ij->i", x @ inverse, x)
            scores = (x @ weights - leverage * y) / (1 - leverage)
            terms = np.column_stack([np.ones(len(y)), scores, y])
            np.add.at(bins, np.searchsorted(CALIBRATION_EDGES, scores), terms)
        return bins

    knots, probabilities = fit_isotonic_curve(
        sum_partition_arrays(examples, bin_leave_one_out_scores, bins_shape)
    )
    return QualityModel(feature_map, weights, knots, probabilities)


def fit(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    num_features: int = 512,
    bandwidth: float = 5.0,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows from :func:`with_statistics` that ``labels`` marks 1 (good) or 0.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Null ids and null
    or invalid labels are ignored, and multiple labels for an id are averaged. With no training
    examples, the model scores everything 0.5.
    """
    mean_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    with Workspace(doc_stats.sparkSession) as workspace:
        examples, metrics = workspace.keep_and_measure(
            join_summary(
                doc_stats.select(F.col(id_col).alias("id"), "statistics"),
                mean_labels,
                "id",
            ),
            centre=array(*[zeroifnull(avg(col)) for col in stat_cols]),
            spread=array(*[zeroifnull(stddev_pop(col)) for col in stat_cols]),
        )
        # Floor the standard deviation so a near-constant statistic cannot dominate the kernel.
        bandwidths = bandwidth * np.maximum(metrics["spread"], 0.02)
        feature_map = FourierFeatures.drawn(
            np.array(metrics["centre"]), bandwidths, num_features, seed
        )
        return _fit_ridge(examples, feature_map, reg_param)


def fit_from_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options
) -> QualityModel:
    """Compute statistics and :func:`fit`, skipping unlabelled texts if ``labels`` can be broadcast."""
    if labels.count() <= MAX_BROADCAST_ROWS:
        docs = docs.join(broadcast(labels.select(id_col)), id_col, "left_semi")
    return fit(with_statistics(docs), labels, id_col=id_col, **options)


def with_scores(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, on rows from :func:`with_statistics`.

    The score depends only on the text. Every row is scored, even if its text is empty or null.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for statistics in batches:
            yield from (
                pa.array(model.scores(matrix))
                for _, matrix in _iter_matrix_batches(statistics)
            )

    return doc_stats.withColumn("score", score("statistics"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with their columns unchanged."""
    score_udf = make_text_udf(
        lambda texts: pa.array(model.scores(compute_text_statistics(texts))), "double"
    )
    return docs.filter(score_udf(text_col) >= min_score)
