"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. High-quality text clusters
tightly while low-quality text is spread around it in many directions, so the decision boundary must
be quadratic rather than linear. Training needs only sums, so it uses all labelled rows.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, pmod, xxhash64

from tarmac.llm.support.arrays import (
    bytes_of,
    list_array,
    to_padded_matrix,
    row_sums,
    lengths_to_row_indices,
)
from tarmac.llm.support.frames import apply_text_udf, stored, text_or_empty
from tarmac.llm.support.words import Words
from tarmac.runtime.scratch import scope

PROSE_MARKS = ".,"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": PROSE_MARKS,
    "symbols": "".join(char for char in string.punctuation if char not in PROSE_MARKS),
    "line_breaks": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    *BYTE_CLASSES,
    "plain_words",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
)
SHORT_WORD_BYTES = 3
PHRASE_WORDS = 3
FOLDS = 5

# Keep covariance matrices positive definite when a feature or an entire class has zero variance.
MIN_VARIANCE = 1e-6
MIN_RADIUS = 1e-4


def text_statistics() -> Column:
    """Compute the ``STATISTICS`` feature array from the ``text`` column, treating null as empty.

    Sizes are log-transformed and proportions are arcsine-transformed to stabilise their variance.
    """
    return apply_text_udf(
        _compute_statistics, make_valid_utf8(text_or_empty()), "array<double>"
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for ``poor`` (label 0) and ``good`` (label 1)."""

    poor: Gaussian
    good: Gaussian

    def log_odds(self, points: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each feature vector."""
        return self.good.log_density(points) - self.poor.log_density(points)

    def score(self, statistics: Column) -> Column:
        """Return the predicted probability of label 1 given a text's statistics."""

        def predict_proba(features: pa.Array) -> pa.Array:
            log_odds = self.log_odds(to_padded_matrix(features, len(STATISTICS)))
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return arrow_udf(predict_proba, "double")(statistics)


def fit_quality_model(
    examples: DataFrame,
    poolings: Sequence[float] = (0.5, 0.2, 0.8, 0.05),
    shrinkages: Sequence[float] = (0.1, 0.01, 0.4),
) -> QualityModel:
    """Fit a model on the ``statistics`` of all examples whose ``label`` is 0 or 1.

    Runs a grid search over ``poolings``, which blend each class covariance with the pooled
    covariance, and ``shrinkages``, which then shrink it towards a spherical covariance in
    standardised units. The pair with the fewest cross-validation errors is selected, taking the
    first on a tie. Duplicate rows are counted separately. If either label is missing, the model
    always predicts the smoothed proportion of label 1, which is 0.5 for empty input.
    """
    param_grid = list(product(poolings, shrinkages))
    if not param_grid or not all(0 <= value <= 1 for value in (*poolings, *shrinkages)):
        raise ValueError(
            "poolings and shrinkages must be given, and be between 0 and 1"
        )
    # Duplicate texts have identical statistics and hash to the same fold, which prevents leakage.
    fold = pmod(xxhash64("statistics"), lit(FOLDS)).alias("fold")
    labelled = examples.filter(col("label").isin(0, 1))
    with scope(examples.sparkSession):
        examples = stored(labelled.select("statistics", fold, col("label").cast("int")))
        moments = _sum_by_fold_and_label(
            examples,
            _compute_moments,
            (FOLDS, 2, len(STATISTICS) + 1, len(STATISTICS) + 1),
        )
        total_moments = moments.sum(axis=0)
        trials = [
            [_build_model(total_moments - held_out, *params) for params in param_grid]
            for held_out in moments
        ]
        errors = _sum_by_fold_and_label(
            examples,
            partial(_count_misclassifications, trials),
            (FOLDS, 2, len(param_grid)),
        )
    return _build_model(total_moments, *param_grid[errors.sum(axis=(0, 1)).argmin()])


def _sum_by_fold_and_label(
    examples: DataFrame, metric_fn: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``metric_fn(points, fold, label)`` over all batches, grouped by fold and label."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            points = to_padded_matrix(batch["statistics"], len(STATISTICS))
            folds = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            for fold, label in np.ndindex(FOLDS, 2):
                group_points = points[(folds == fold) & (labels == label)]
                sums[fold, label] += metric_fn(group_points, fold, label)
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cell_sums = (
        examples.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = np.zeros(shape)
    for flat_index, value in cell_sums.collect():
        totals.flat[flat_index] = value
    return totals


def _compute_moments(points: np.ndarray, _fold: int, _label: int) -> np.ndarray:
    """Return the Gram matrix of the features after prepending a column of ones."""
    augmented = np.insert(points, 0, 1.0, axis=1)
    return augmented.T @ augmented


def _count_misclassifications(
    trials: list[list[QualityModel]], points: np.ndarray, fold: int, label: int
) -> list:
    return [np.sum((model.log_odds(points) >= 0) != label) for model in trials[fold]]


def _build_model(moments: np.ndarray, pooling: float, shrinkage: float) -> QualityModel:
    counts = moments[:, 0, 0]
    num_features = len(STATISTICS)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(num_features), np.eye(num_features), p)
                for p in priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + MIN_VARIANCE
    gaussians = []
    for mean, covariance, prior in zip(means, covariances, priors):
        blended = (1 - pooling) * covariance + pooling * pooled
        ridge = shrinkage * np.mean(np.diag(blended) / variances) + MIN_RADIUS
        regularised = (1 - shrinkage) * blended + np.diag(ridge * variances)
        gaussians.append(Gaussian.of(mean, regularised, prior))
    return QualityModel(*gaussians)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_statistics(texts: pa.Array) -> pa.ListArray:
    data, offsets = bytes_of(texts)
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.counts
    row_indices = lengths_to_row_indices(words.counts)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()
    is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
    row_word_keys, term_frequencies = np.unique(
        row_indices << 32 | words.codes, return_counts=True
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, row_word_keys >> 32, term_frequencies - 1)
    is_consecutive_repeat = (np.diff(words.codes) == 0) & (np.diff(row_indices) == 0)
    shingle_counts = np.maximum(word_counts - PHRASE_WORDS + 1, word_counts > 0)

    def count_per_row(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))

    def byte_class_ratio(chars: str) -> np.ndarray:
        is_member = np.isin(np.arange(256), list(chars.encode()))
        return arcsine_ratio(row_sums(is_member[data], offsets), np.diff(offsets))

    features = {
        "words": np.log1p(word_counts),
        "word_length": np.log1p(
            words.totals(word_lengths) / np.maximum(word_counts, 1)
        ),
        **{name: byte_class_ratio(chars) for name, chars in BYTE_CLASSES.items()},
        "plain_words": arcsine_ratio(words.totals(is_alpha), word_counts),
        "short_words": arcsine_ratio(
            words.totals(is_alpha & (word_lengths <= SHORT_WORD_BYTES)), word_counts
        ),
        "distinct_words": arcsine_ratio(
            count_per_row(row_word_keys >> 32), word_counts
        ),
        "commonest_word": arcsine_ratio(max_repeats, word_counts),
        "doubled_words": arcsine_ratio(
            count_per_row(row_indices[1:][is_consecutive_repeat]), word_counts
        ),
        "repeated_phrases": arcsine_ratio(
            shingle_counts - count_per_row(words.shingles(PHRASE_WORDS)[0]),
            shingle_counts,
        ),
    }
    matrix = np.column_stack([features[name] for name in STATISTICS])
    return list_array(matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTICS))
