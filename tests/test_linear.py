"""Tests that the linear models converge, checked against independently computed bounds on the optimum."""

import numpy as np
import pytest

from shoptrail.jobs.targeting import load_model, save_model
from shoptrail.ml.linear import SVM_PENALTY, LinearModel, fit_logistic, fit_svm
from tests.helpers import create_points_df


def generate_counts_and_labels():
    """Generate class-imbalanced count data with duplicate rows and constant, all-zero and collinear features."""
    rng = np.random.default_rng(8)
    labels = rng.random(300) < 0.2
    counts = rng.poisson(np.where(labels[:, None], [3, 1], [2, 2])).astype(float)
    return (
        np.column_stack(
            [counts, counts.sum(axis=1), np.full(300, -1.0), np.zeros(300)]
        ),
        labels,
    )


def compute_signed_features_and_weights(matrix, labels):
    return np.where(labels[:, None], matrix, -matrix), 0.5 / np.where(
        labels, labels.sum(), (~labels).sum()
    )


def log_loss(matrix, labels, weights):
    signed_features, sample_weights = compute_signed_features_and_weights(
        matrix, labels
    )
    return sample_weights @ np.logaddexp(0, -signed_features @ weights)


def svm_objective(matrix, labels, weights):
    signed_features, sample_weights = compute_signed_features_and_weights(
        matrix, labels
    )
    return (
        sample_weights @ np.maximum(0, 1 - signed_features @ weights)
        + SVM_PENALTY / 2 * np.square(weights).sum()
    )


def fit_from_arrays(spark, fit, matrix, labels, **kwargs):
    return fit(create_points_df(spark, range(len(labels)), labels, matrix), **kwargs)


def test_logistic_fit_matches_reference_gradient_descent(spark):
    matrix, labels = generate_counts_and_labels()
    signed_features, sample_weights = compute_signed_features_and_weights(
        matrix, labels
    )
    weights = np.zeros(5)
    for _ in range(20_000):
        weights += (
            0.1
            * (sample_weights / (1 + np.exp(signed_features @ weights)))
            @ signed_features
        )

    model = fit_from_arrays(spark, fit_logistic, matrix, labels)
    assert model.objective == pytest.approx(
        log_loss(matrix, labels, model.weights), rel=1e-9
    )
    assert model.objective <= log_loss(matrix, labels, weights) * 1.0001
    assert model.weights[4] == 0 and max(map(abs, model.weights)) < 10


def test_svm_objective_is_within_tolerance_of_dual_lower_bound(spark):
    matrix, labels = generate_counts_and_labels()
    signed_features, sample_weights = compute_signed_features_and_weights(
        matrix, labels
    )
    duals, weights = np.zeros(300), np.zeros(5)
    for i in np.random.default_rng(9).integers(0, 300, 100_000):
        step = (
            SVM_PENALTY
            * (1 - signed_features[i] @ weights)
            / (signed_features[i] @ signed_features[i])
        )
        delta = np.clip(duals[i] + step, 0, sample_weights[i]) - duals[i]
        duals[i] += delta
        weights += delta * signed_features[i] / SVM_PENALTY
    lower_bound = duals.sum() - SVM_PENALTY / 2 * weights @ weights

    model = fit_from_arrays(spark, fit_svm, matrix, labels)
    assert model.objective == pytest.approx(
        svm_objective(matrix, labels, model.weights), rel=1e-9
    )
    assert lower_bound <= model.objective <= lower_bound * 1.005
    assert model.intercept == 0


@pytest.mark.parametrize(
    ("fit", "objective"), [(fit_logistic, log_loss), (fit_svm, svm_objective)]
)
def test_correctly_classified_outlier_does_not_stall_convergence(spark, fit, objective):
    matrix, labels = generate_counts_and_labels()
    baseline_model = fit_from_arrays(spark, fit, matrix, labels)
    matrix = np.vstack([matrix, [1e11, 1e9, 1.01e11, -1, 0]])
    labels = np.append(labels, True)
    assert (
        fit_from_arrays(spark, fit, matrix, labels).objective
        <= objective(matrix, labels, baseline_model.weights) * 1.005
    )


def test_separable_classes_yield_finite_weights_and_near_zero_loss(spark):
    model = fit_from_arrays(
        spark, fit_logistic, np.array([[3, 1], [5, 4], [1, 2], [4, 5]]), [1, 1, 0, 0]
    )
    assert np.isfinite(model.weights).all() and model.objective < 0.001


def test_nearly_separable_classes_converge_within_relative_tolerance(spark):
    matrix = np.random.default_rng(10).integers(1, 200, (2_000, 2)) + [0.5, 0]
    labels = matrix[:, 0] > matrix[:, 1]
    matrix[0], labels[0] = 0, True
    irreducible_loss = np.log(2) / labels.sum() / 2
    assert fit_from_arrays(
        spark, fit_logistic, matrix, labels
    ).objective == pytest.approx(irreducible_loss, rel=1e-4)


def test_all_zero_features_yield_zero_weights(spark):
    for fit, objective in ((fit_logistic, np.log(2)), (fit_svm, 1)):
        model = fit_from_arrays(spark, fit, np.zeros((3, 2)), [1, 0, 0])
        assert model.weights == (0, 0) and model.objective == pytest.approx(objective)


def test_fit_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both labels"):
        fit_from_arrays(spark, fit_svm, np.ones((2, 2)), [1, 1])


@pytest.mark.parametrize(
    "model", [LinearModel("logistic", (0.1, -1 / 3), 0.0, 0.5), None]
)
def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))
