"""Test sampler invariants row by row against independently computed distances."""

import numpy as np
import pytest

from shoptrail.ml import sampling
from shoptrail.queries.features import TRAIN_FEATURES_SQL
from tests.helpers import (
    NO_COALESCING,
    area_under_roc,
    create_df,
    create_points_df,
    collect_sorted_rows,
    run_queries,
    run_sql,
    settings,
)

OVERSAMPLERS = [sampling.smote, sampling.borderline_smote, sampling.svm_smote]


class OverlappingClasses:
    """Dataset of overlapping classes with safe, borderline and isolated minority samples, plus some duplicates."""

    def __init__(self):
        rng = np.random.default_rng(7)
        self.labels = (np.arange(1_500) % 10 == 0).astype(int)
        self.matrix = rng.poisson(3 + 3 * self.labels[:, None], (1_500, 4)).astype(
            float
        )
        self.matrix[[10, 20, 21]] = self.matrix[0]
        distances = np.linalg.norm(self.matrix[:, None] - self.matrix, axis=2)
        np.fill_diagonal(distances, np.inf)
        self.n_majority = (
            self.labels[np.argsort(distances, kind="stable")[:, :10]] == 0
        ).sum(axis=1)
        self.minority_neighbours = np.argsort(
            np.where(self.labels == 1, distances, np.inf), kind="stable"
        )[:, :5]

    def points(self, spark):
        return create_points_df(spark, range(1_500), self.labels, self.matrix)

    def oversample(self, spark, oversampler):
        """Run the oversampler, assert the invariants all oversamplers share, and return the original and synthetic rows."""
        resampled = (
            oversampler(self.points(spark)).toArrow().to_pandas().sort_values("row_no")
        )
        originals = resampled[~resampled.is_synthetic]
        synthetic = resampled[resampled.is_synthetic].astype(
            {"base_id": int, "neighbour_id": int}
        )
        assert np.array_equal(np.stack(originals.features), self.matrix)
        assert np.array_equal(originals.label, self.labels)
        assert originals[["base_id", "neighbour_id", "step"]].isna().all(axis=None)
        assert (
            list(synthetic.row_no) == list(range(1, 1_201))
            and (synthetic.label == 1).all()
        )

        base = self.matrix[synthetic.base_id]
        neighbour = self.matrix[synthetic.neighbour_id]
        assert np.allclose(
            np.stack(synthetic.features),
            base + synthetic.step.to_numpy()[:, None] * (neighbour - base),
        )
        neighbour_mask = (
            self.minority_neighbours[synthetic.base_id]
            == synthetic.neighbour_id.to_numpy()[:, None]
        )
        assert neighbour_mask.any(axis=1).all() and neighbour_mask.mean(
            axis=0
        ) == pytest.approx([0.2] * 5, abs=0.05)
        assert np.sort(synthetic.step.abs()) == pytest.approx(
            np.linspace(0, 1, 1_200), abs=0.06
        )
        return originals, synthetic


@pytest.fixture(scope="module")
def classes():
    return OverlappingClasses()


def test_smote_draws_base_samples_from_entire_minority_class(spark, classes):
    _, synthetic = classes.oversample(spark, sampling.smote)
    assert set(synthetic.base_id) <= set(np.flatnonzero(classes.labels))
    assert (
        synthetic.base_id.nunique() >= 148
        and synthetic.base_id.value_counts().max() < 24
    )
    assert synthetic.step.between(0, 1, inclusive="left").all()


def test_borderline_smote_uses_only_borderline_base_samples(spark, classes):
    _, synthetic = classes.oversample(spark, sampling.borderline_smote)
    is_borderline = (
        (classes.labels == 1) & (classes.n_majority >= 5) & (classes.n_majority < 10)
    )
    assert set(synthetic.base_id) == set(np.flatnonzero(is_borderline))
    assert synthetic.step.between(0, 1, inclusive="left").all()


def test_svm_smote_uses_support_vectors_and_extrapolates_from_safe_samples(
    spark, classes
):
    originals, synthetic = classes.oversample(spark, sampling.svm_smote)
    margin = originals.margin.to_numpy()
    assert area_under_roc(classes.labels, margin) > max(
        area_under_roc(classes.labels, x) for x in classes.matrix.T
    )
    is_support_vector = (
        (classes.labels == 1) & (margin <= 1) & (classes.n_majority < 10)
    )
    assert set(synthetic.base_id) == set(np.flatnonzero(is_support_vector))
    is_safe = classes.n_majority[synthetic.base_id] < 5
    assert (
        is_safe.any()
        and (synthetic.step[is_safe] <= 0).all()
        and (synthetic.step[~is_safe] >= 0).all()
    )
    assert synthetic.margin.isna().all()


@pytest.mark.parametrize("sampler", [sampling.undersample, sampling.smote])
def test_sampling_depends_on_seed_but_not_partitioning(spark, classes, sampler):
    points_df = classes.points(spark)
    baseline_rows = collect_sorted_rows(sampler(points_df))
    with settings(spark, NO_COALESCING):
        assert collect_sorted_rows(sampler(points_df.repartition(5))) == baseline_rows
    assert collect_sorted_rows(sampler(points_df, seed=18)) != baseline_rows


@pytest.mark.parametrize("oversampler", OVERSAMPLERS[1:])
def test_falls_back_to_smote_without_eligible_base_samples(spark, oversampler):
    isolated_df = create_points_df(
        spark,
        range(60),
        [i in (10, 50) for i in range(60)],
        [[i, 0] for i in range(60)],
    )
    assert collect_sorted_rows(
        oversampler(isolated_df).drop("margin")
    ) == collect_sorted_rows(sampling.smote(isolated_df))


@pytest.mark.parametrize("labels", [[1, 0, 0], [1, 1, 0], [0, 0, 0], []])
def test_no_synthetic_rows_when_positives_are_not_minority_or_fewer_than_two(
    spark, labels
):
    points_df = create_points_df(spark, range(3), labels, [[1, 2], [3, 4], [5, 7]])
    for oversampler in OVERSAMPLERS:
        assert [row[:3] for row in collect_sorted_rows(oversampler(points_df))] == [
            (False, *row) for row in enumerate(labels)
        ]


def test_undersampling_draws_uniformly_with_replacement(spark):
    pairs_df = create_df(
        spark,
        [(-7 * i, 1 if i >= 4 else 0) for i in range(2_004)] + [(1, None)],
        "row_id long, label int",
    )
    rows = collect_sorted_rows(sampling.undersample(pairs_df))
    assert [row[:2] for row in rows] == [
        (label, draw) for label in (0, 1) for draw in range(1, 2_001)
    ]
    assert [row_id for *_, row_id in rows[2_000:]] == [
        -7 * i for i in range(2_003, 3, -1)
    ]
    sampled_ids, counts = np.unique(
        [row_id for *_, row_id in rows[:2_000]], return_counts=True
    )
    assert list(sampled_ids) == [-21, -14, -7, 0] and counts == pytest.approx(
        [500] * 4, abs=70
    )


@pytest.mark.parametrize("label", [0, 1])
def test_undersampling_returns_no_rows_for_single_class(spark, label):
    assert (
        collect_sorted_rows(
            sampling.undersample(
                create_df(spark, [(1, label), (2, label)], "row_id long, label int")
            )
        )
        == []
    )


def test_sampling_queries_balance_classes_on_edge_case_data(spark, awkward_dir):
    query_names = [
        "undersample",
        "smote",
        "borderline_smote",
        "svm_smote",
        "correlation_matrix_oversampled",
    ]
    results = {
        name: future.result()
        for name, future in run_queries(spark, awkward_dir, query_names).items()
    }
    features = run_sql(awkward_dir, TRAIN_FEATURES_SQL)
    labels = features["label"].to_pylist()

    assert set(
        collect_sorted_rows(results["undersample"].select(features.column_names))
    ) <= set(collect_sorted_rows(features))
    assert sorted(results["undersample"]["label"].to_pylist()) == sorted(
        [0, 1] * labels.count(1)
    )
    for name in query_names[1:4]:
        assert sorted(results[name]["label"].to_pylist()) == sorted(
            [0, 1] * labels.count(0)
        )

    balanced = results["svm_smote"].to_pandas()
    expected = np.corrcoef(balanced.label, np.stack(balanced.features)[:, 0])[0, 1]
    correlations = {
        (a, b): r
        for a, b, _, r in collect_sorted_rows(results["correlation_matrix_oversampled"])
    }
    assert len(correlations) == 121 and correlations[
        "label", "age_range"
    ] == pytest.approx(expected)
