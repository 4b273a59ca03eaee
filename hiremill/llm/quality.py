"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves a linear
system whose size is independent of the number of labels. Each partition computes partial sums for that system.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    floor,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from hiremill.llm.text_statistics import STATISTIC_NAMES, text_statistics
from hiremill.operators.joins import fits_broadcast
from hiremill.sources.workspace import materialise

ACCEPT_THRESHOLD = 0.3

_NUM_FOLDS = 4
_RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
_NUM_STRIPES = 64
_CALIBRATION_BIN_WIDTH = 0.002

# Prevents a statistic with near-zero variance in the training set from dominating after standardisation.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel over standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, stddev: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel exp(-d / 2), where d is the mean squared difference in units of `stddev`."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, samples / (stddev[:, None] * np.sqrt(len(centre))))

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, followed by a constant 1 for the intercept."""
        angles = (statistics - self.centre) @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([sinusoids, np.ones((len(angles), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality. Null or blank text scores 0."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            statistics = text_statistics(texts)
            scores = np.interp(
                self.features(statistics) @ self.weights,
                self.ridge_scores,
                self.probabilities,
            )
            return pa.array(np.where(statistics[:, 0] > 0, scores.round(6), 0.0))

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, n_features: int = 256, seed: int = 0
) -> QualityModel:
    """Train on every document that `labels` (doc_id, quality) marks as 1 (good) or 0 (bad).

    Penalty selection and calibration both use out-of-fold predictions. Null ids, null labels and blank
    texts are ignored, and multiple labels for the same id are averaged. With only one class, the model
    predicts that class for every non-blank text; with no examples, it predicts 0.5.
    """
    examples = _build_training_examples(docs, labels)
    columns = [col("statistics")[index] for index in range(len(STATISTIC_NAMES))]
    moments = examples.agg(
        count("*"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
    )
    n_examples, mean, stddev = moments.first()
    if not n_examples:
        features = FourierFeatures.draw(
            np.zeros(len(columns)), np.ones(len(columns)), n_features, seed
        )
        return QualityModel(
            features, np.zeros(features.width), np.zeros(1), np.full(1, 0.5)
        )

    features = FourierFeatures.draw(
        np.array(mean), np.maximum(stddev, _MIN_STDDEV), n_features, seed
    )
    fold_grams = _compute_gram_matrices(examples, features)
    total_gram = fold_grams.sum(axis=0)
    penalty = min(
        _RIDGE_PENALTIES,
        key=lambda alpha: sum(
            _sum_squared_residuals(gram, _solve_ridge(total_gram - gram, alpha))
            for gram in fold_grams
        ),
    )
    cv_weights = np.array(
        [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
    )
    return QualityModel(
        features,
        _solve_ridge(total_gram, penalty),
        *_fit_calibration(examples, features, cv_weights)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if the score is at least `threshold`, else 0) without a shuffle.

    Texts are never truncated, identical texts get the same score, and null or blank text scores 0. Existing
    `score` and `predicted` columns are overwritten; all others are preserved, including nulls. Empty input
    returns an empty DataFrame.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""
    return docs.filter(model.score("text") >= threshold)


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins in ascending order. Return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, labels * counts, counts]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.array(pools).T
    return score_sums / sizes, label_sums / sizes


def _to_statistics_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return materialised (statistics, label, fold) rows for the labelled texts. Duplicate texts share a fold."""

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = text_statistics(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES), values
        )

    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    texts = docs.select("doc_id", "text")
    # Avoid shuffling text: either broadcast the labels, or compute the statistics first and shuffle only those.
    if fits_broadcast(labels.select("doc_id", "quality")):
        labelled = texts.join(broadcast(mean_labels), "doc_id").withColumn(
            "statistics", compute_statistics("text")
        )
    else:
        labelled = texts.withColumn("statistics", compute_statistics("text")).join(
            mean_labels, "doc_id"
        )
    examples = materialise(labelled.select("statistics", "label"))
    return examples.filter(col("statistics")[0] > 0).withColumn(
        "fold", pmod(xxhash64("statistics"), lit(_NUM_FOLDS))
    )


def _compute_gram_matrices(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label appended as the last column.

    Per-partition matrices are split into stripes and summed on the executors, so the driver only collects the total.
    """
    shape = (_NUM_FOLDS, features.width + 1, features.width + 1)
    schema = "stripe long, sums array<double>"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [
                    features(_to_statistics_matrix(batch["statistics"])),
                    batch["label"].to_numpy(),
                ]
            )
            for fold, gram in enumerate(grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        if grams.any():
            yield pa.record_batch(
                {
                    "stripe": np.arange(_NUM_STRIPES),
                    "sums": np.array_split(grams.ravel(), _NUM_STRIPES),
                }
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "sums": [sums]})

    stripes = (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("stripe")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.concatenate(
        [stripe.sums for stripe in sorted(stripes.collect())]
    ).reshape(shape)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    # The intercept gets a negligible penalty, just enough to keep the system non-singular when there are no rows.
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-9)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _sum_squared_residuals(gram: np.ndarray, weights: np.ndarray) -> float:
    """Return the sum of squared residuals over the rows aggregated in `gram`."""
    augmented_weights = np.append(weights, -1)
    return augmented_weights @ gram @ augmented_weights


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    @arrow_udf("double")
    def predict_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = np.einsum(
            "ij,ij->i",
            features(_to_statistics_matrix(statistics)),
            cv_weights[fold.to_numpy()],
        )
        return pa.array(scores.clip(-1, 2))

    scored = examples.select(
        predict_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    bins = scored.groupBy(floor(col("score") / _CALIBRATION_BIN_WIDTH)).agg(
        avg("score"), avg("label"), count("*")
    )
    return fit_isotonic_curve(*np.array(sorted(bins.collect())).T[1:])
