"""Linear classifiers trained with Newton's method, converging in about ten passes over the data.

With ten features the Hessian is tiny, so each pass aggregates the loss, gradient and Hessian for several step
sizes at once, then takes a Newton step. Spark ML's LinearSVC needs hundreds of passes on these features, and
stops several percent short of the optimum when crawler traffic produces extreme outlier counts.
"""

import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import REPEAT_BUYER
from shoptrail.ml.vectors import to_matrix
from shoptrail.schemas import MODEL_FEATURE_COLUMNS
from shoptrail.sources.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

SVM_PENALTY = 0.01
MAX_PASSES = 100

_STEP_SIZES = np.array([0, 16, 4, 2, 1, 1 / 2, 1 / 4, 1 / 8, 1 / 16, 1 / 64, 1 / 1024])
# Too small to affect the logistic loss, but keeps the weights finite when features are collinear.
_NEGLIGIBLE_PENALTY = 1e-15
# Stop at this loss: with linearly separable classes there is no optimum and the weights grow without bound.
_NEGLIGIBLE_LOSS = 1e-7

# Maps margins and smoothing widths to each row's exact loss, smoothed loss, duality gap, slope and curvature.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


class MissingLabelError(ValueError):
    """Raised when the training data has no repeat buyers or no one-time buyers."""


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear classifier with its weights, final objective value and feature columns."""

    kind: Literal["logistic", "svm"]
    weights: tuple[float, ...]
    intercept: float
    objective: float
    columns: tuple[str, ...] = MODEL_FEATURE_COLUMNS

    def margin(self, features: Column) -> Column:
        """Compute the decision function for a feature array. Positive values indicate repeat buyers."""
        return sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )

    def score(self, features: Column) -> Column:
        """Return the repeat-purchase probability for a logistic model, or the margin for an SVM."""
        margin = self.margin(features)
        return 1 / (1 + F.exp(-margin)) if self.kind == "logistic" else margin

    @property
    def threshold(self) -> float:
        """The decision threshold above which a pair is classified as a repeat buyer."""
        return 0.5 if self.kind == "logistic" else 0.0

    def on_columns(self, columns: Sequence[str]) -> "LinearModel":
        """Return a copy that records ``columns`` as the features the model was fitted on."""
        return replace(self, columns=tuple(columns))

    def in_single_precision(self) -> "LinearModel":
        """Return a copy with coefficients rounded to float32, dropping the digits that vary with summation order."""
        *weights, intercept = np.float32([*self.weights, self.intercept]).tolist()
        return replace(self, weights=tuple(weights), intercept=intercept)


def _logistic_loss(margin: np.ndarray, _width: np.ndarray) -> tuple[np.ndarray, ...]:
    loss = np.logaddexp(0, -margin)
    slope = np.exp(-np.logaddexp(0, margin))
    return loss, loss, np.zeros_like(loss), slope, slope * np.exp(-loss)


def _hinge_loss(margin: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the hinge loss terms, with log-barrier smoothing as in interior-point methods."""
    violation = 1 - margin
    loss = np.maximum(violation, 0)
    min_slack = width + 2 * width**2 / (
        np.hypot(violation, 2 * width) + np.abs(violation)
    )
    max_slack = min_slack + np.abs(violation)
    slope = width / np.where(violation > 0, min_slack, max_slack)
    smoothed_loss = loss + min_slack - width * np.log(min_slack * max_slack)
    return (
        loss,
        smoothed_loss,
        loss - slope * violation,
        slope,
        width / (min_slack**2 + max_slack**2),
    )


def _sum_partition(
    loss: Loss,
    smoothing: float,
    trials: np.ndarray,
    basis: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the three loss terms, negative gradient and Hessian over a partition for each trial weight vector.

    The gradient and Hessian are expressed in the coordinates of ``basis``.
    """
    rank = basis.shape[1]
    sums = np.zeros((len(trials), 3 + rank + rank * rank))
    for batch in batches:
        row_weight = batch["share"].to_numpy()
        x_signed = to_matrix(batch["features"]) * batch["sign"].to_numpy()[:, None]
        x_proj = x_signed @ basis
        # Use a larger smoothing width for rows with extreme counts, where a sharp hinge would stall the line search.
        width = smoothing * np.minimum(
            1 + np.linalg.norm(x_signed, axis=1), 1 / row_weight
        )
        for trial_sums, weights in zip(sums, trials):
            *losses, slope, curvature = loss(x_signed @ weights, width)
            hessian = x_proj.T @ (x_proj * (row_weight * curvature)[:, None])
            trial_sums += np.concatenate(
                [
                    np.stack(losses) @ row_weight,
                    (row_weight * slope) @ x_proj,
                    hessian.ravel(),
                ]
            )
    yield pa.record_batch({"sums": pa.array([sums.ravel()])})


class _NewtonSolver:
    """Damped Newton solver. Each ``advance`` makes one pass over the data, which Spark aggregates to a single row."""

    def __init__(
        self, df: DataFrame, feature_mask: np.ndarray, loss: Loss, penalty: float
    ):
        self._rows = df
        self._loss = loss
        self._penalty = penalty
        self.weights = np.zeros(len(feature_mask))
        self._direction = np.zeros(len(feature_mask))
        # Precondition by summing in a basis where the previous Hessian is the identity. This keeps the sums
        # accurate regardless of feature scaling.
        self._basis = np.eye(len(feature_mask))[:, feature_mask]
        self._smoothing = None
        self.objective = self.gap = self.decrement = np.inf

    def advance(self, smoothing: float = 0.0) -> bool:
        """Take the best line search step along the current direction and compute the next direction.

        If every step overshoots, scale down the direction instead. Return False once it is too small to change the
        weights.
        """
        trials = self.weights + np.outer(_STEP_SIZES, self._direction)
        partition_fn = partial(
            _sum_partition, self._loss, smoothing, trials, self._basis
        )
        partition_sums = self._rows.mapInArrow(partition_fn, "sums array<double>")
        (total,) = partition_sums.agg(
            Summarizer.sum(array_to_vector(F.col("sums")))
        ).collect()
        sums = total[0].toArray().reshape(len(trials), -1)

        penalties = self._penalty / 2 * np.square(trials).sum(axis=1)
        best_idx = np.argmin(sums[:, 1] + penalties)
        if best_idx == 0 and smoothing == self._smoothing:
            self._direction = self._direction * _STEP_SIZES[-1]
            return not np.array_equal(self.weights + self._direction, self.weights)

        rank = self._basis.shape[1]
        (loss, _, self.gap), neg_loss_gradient, hessian = np.split(
            sums[best_idx], [3, 3 + rank]
        )
        self.weights, self.objective, self._smoothing = (
            trials[best_idx],
            loss + penalties[best_idx],
            smoothing,
        )
        gradient = self._penalty * self._basis.T @ self.weights - neg_loss_gradient
        eigvals, eigvecs = np.linalg.eigh(
            hessian.reshape(rank, rank) + self._penalty * self._basis.T @ self._basis
        )
        whitening = eigvecs / np.sqrt(
            np.maximum(eigvals, eigvals.max(initial=0) * 1e-12)
        )
        gradient, self._basis = whitening.T @ gradient, self._basis @ whitening
        self._direction, self.decrement = -self._basis @ gradient, gradient @ gradient
        return True


@contextmanager
def _class_weighted_points(points: DataFrame) -> Iterator[tuple[DataFrame, np.ndarray]]:
    """Yield the deduplicated, class-weighted points and each feature's maximum absolute value.

    Each point has a label ``sign`` and a weight ``share`` that sums to 0.5 per class. Count features produce many
    duplicates, so there are far fewer distinct points than rows.
    """
    distinct_df = checkpoint(points.groupBy("label", "features").count()).persist()
    try:
        summary = (
            distinct_df.select(
                "label", "count", F.posexplode("features").alias("index", "value")
            )
            .groupBy("index")
            .agg(
                F.max(F.abs("value")).alias("extent"),
                F.sum(F.when(F.col("label") == REPEAT_BUYER, F.col("count"))).alias(
                    "positives"
                ),
                F.sum(F.when(F.col("label") != REPEAT_BUYER, F.col("count"))).alias(
                    "negatives"
                ),
            )
            .collect()
        )
        if not summary or not summary[0]["positives"] or not summary[0]["negatives"]:
            raise MissingLabelError("A classifier needs training rows of both labels")
        is_positive = F.col("label") == REPEAT_BUYER
        class_size = F.when(is_positive, summary[0]["positives"]).otherwise(
            summary[0]["negatives"]
        )
        weighted_df = distinct_df.select(
            "features",
            F.when(is_positive, 1.0).otherwise(-1.0).alias("sign"),
            (F.col("count") / class_size / 2).alias("share"),
        )
        yield weighted_df, np.array([row["extent"] for row in sorted(summary)])
    finally:
        distinct_df.unpersist()


def fit_logistic(
    points: DataFrame, tolerance: float = 1e-4, max_passes: int = MAX_PASSES
) -> LinearModel:
    """Fit a logistic regression on ``label`` and ``features``, with no intercept or regularization.

    The objective is the macro-averaged log loss, so both classes have equal weight. Training stops when the
    objective is within the relative ``tolerance`` of its minimum.
    """
    with _class_weighted_points(points) as (weighted_df, max_abs):
        solver = _NewtonSolver(
            weighted_df, max_abs > 0, _logistic_loss, _NEGLIGIBLE_PENALTY
        )
        for _ in range(max_passes):
            if not solver.advance() or solver.objective <= _NEGLIGIBLE_LOSS:
                break
            # An outlier can make the Newton decrement understate the remaining gain by a factor of up to its magnitude.
            if solver.decrement * max_abs.max() <= tolerance * solver.objective:
                break
        else:
            logger.warning(
                "The logistic fit had not converged after %d passes", max_passes
            )
    loss = solver.objective - _NEGLIGIBLE_PENALTY / 2 * solver.weights @ solver.weights
    return LinearModel("logistic", tuple(solver.weights.tolist()), 0.0, float(loss))


def fit_svm(
    points: DataFrame,
    penalty: float = SVM_PENALTY,
    intercept: bool = False,
    tolerance: float = 0.005,
    max_passes: int = MAX_PASSES,
) -> LinearModel:
    """Fit a linear SVM on ``label`` and the unscaled ``features``.

    The objective is the macro-averaged hinge loss plus ``penalty / 2`` times the squared L2 norm of the weights,
    including any intercept. Smoothing is reduced until the duality gap shows that the objective is within the
    relative ``tolerance`` of its minimum.
    """
    augmented_df = points.withColumn(
        "features", F.array_append("features", float(intercept))
    )
    with _class_weighted_points(augmented_df) as (weighted_df, max_abs):
        solver = _NewtonSolver(weighted_df, max_abs > 0, _hinge_loss, penalty)
        smoothing = 0.02
        for _ in range(max_passes):
            if not solver.advance(smoothing) or solver.decrement <= min(
                solver.gap, smoothing / 2
            ):
                if solver.gap <= tolerance / 2 * solver.objective:
                    break
                smoothing /= 10
        else:
            logger.warning(
                "The support vector machine had not converged after %d passes",
                max_passes,
            )
    *weights, bias = solver.weights.tolist()
    return LinearModel("svm", tuple(weights), bias, float(solver.objective))
