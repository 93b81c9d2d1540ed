"""Test that models train on every row with its original values, regardless of data layout or cluster size."""

from functools import partial

import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shoptrail.ml.classifiers import (
    gradient_boosted_trees,
    linear_svm,
    logistic_regression,
    random_forest,
    score_pairs,
)
from shoptrail.ml.training_sets import training_vectors, with_vectors
from shoptrail.schemas import FEATURE_COLUMNS, MODEL_FEATURE_COLUMNS
from tests.helpers import NO_BROADCAST, collect_sorted_rows, settings


@pytest.fixture
def train(spark):
    """Build a training set with one sparse predictive feature, one noise feature and constant features.

    `shopping_carts` is 1 to 10 in 2.5% of rows and 0 otherwise. The label is 1 when it exceeds 5.
    """
    carts = F.when(F.col("id") % 40 == 0, F.floor(F.col("id") / 40) % 10 + 1).otherwise(
        0
    )
    features = dict.fromkeys(FEATURE_COLUMNS, F.lit(1)) | {
        "total_logs": F.col("id") % 7,
        "shopping_carts": carts,
    }
    return spark.range(4_000).withColumns(
        {"label": (carts > 5).cast("int"), **features}
    )


def test_duplicate_vectors_are_preserved_and_evenly_partitioned(train):
    vectors = training_vectors(train, ["gender"], min_rows_per_task=1_000)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            vectors.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        len(partition_sizes) == 4
        and sum(partition_sizes) == 4_000
        and max(partition_sizes) < 1_200
    )


@pytest.mark.parametrize("fit", [random_forest, gradient_boosted_trees])
def test_tree_models_learn_threshold_on_sparse_feature(train, fit):
    model = fit(train, ["total_logs", "shopping_carts"], trees=5, depth=3)
    assert score_pairs(model, train).filter("prob <> label").isEmpty()


def test_random_forest_is_independent_of_partitioning_and_parallelism(
    spark, train, monkeypatch
):
    def fit_and_score(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        with settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
            model = random_forest(train.repartition(num_cores), trees=5, depth=3)
        return collect_sorted_rows(score_pairs(model, train))

    two_core_scores = fit_and_score(2)
    assert (
        len(two_core_scores) == 4_000
        and len({score for *_, score in two_core_scores}) > 1
    )
    assert fit_and_score(5) == two_core_scores


@pytest.mark.parametrize(
    "fit",
    [
        partial(random_forest, trees=3),
        partial(gradient_boosted_trees, trees=3),
        logistic_regression,
        linear_svm,
    ],
)
def test_all_classifiers_support_favourite_times_feature(train, fit):
    assert "favourite_times" not in MODEL_FEATURE_COLUMNS
    sample_df = train.filter("id < 20").withColumns(
        {"label": F.col("id") % 2, "favourite_times": F.col("id") % 2 * 5}
    )
    assert (
        score_pairs(fit(sample_df, ["gender", "favourite_times"]), sample_df)
        .filter("prob <> label")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "broadcasts", [{}, NO_BROADCAST], ids=["few_points", "many_points"]
)
def test_random_forest_deduplicates_vectors_and_scores_every_pair(
    spark, train, monkeypatch, broadcasts
):
    model = random_forest(train, ["total_logs", "shopping_carts"], trees=5, depth=3)
    pairs = train.withColumn(
        "shopping_carts", F.nullif("shopping_carts", F.lit(0))
    ).union(train.filter("id < 50"))
    original_transform = model.ensemble.transform
    scored_row_counts = []
    expected_df = original_transform(with_vectors(pairs, model.columns)).select(
        "id", vector_to_array("probability")[1]
    )

    def spy_transform(vectors):
        scored_row_counts.append(vectors.count())
        return original_transform(vectors)

    monkeypatch.setattr(model.ensemble, "transform", spy_transform)
    with settings(spark, broadcasts):
        scores = collect_sorted_rows(score_pairs(model, pairs).select("id", "score"))
    assert len(scores) == 4_050 and scores == collect_sorted_rows(expected_df)
    assert scored_row_counts == [7 * 11]
