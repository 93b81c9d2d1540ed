"""Tests that gradient boosting on merged, weighted rows produces the same scores as training on all rows."""

import pytest
from pyspark.sql import functions as F

from shoptrail.ml import classifiers
from shoptrail.ml.classifiers import gradient_boosted_trees, score_pairs
from shoptrail.ml.training_sets import training_vectors
from tests.helpers import collect_sorted_rows

COLUMNS = ["age_range", "gender", "total_logs"]
# Exceeds the sample size Spark ML uses to find split thresholds.
N_ROWS = 12_000
# With this seed, Spark ML samples fewer rows than expected and pads with zeros, creating an empty bin for age 0.
SEED = 9


def create_training_table(spark):
    """Create training data with an age of null or 1 (never 0), a constant, and a count with more values than bins."""
    features_df = spark.range(N_ROWS).selectExpr(
        "id",
        "IF(id % 3 = 0, NULL, 1) AS age_range",
        "0 AS gender",
        "id % 200 / 4 AS total_logs",
    )
    return features_df.withColumn(
        "label",
        F.expr("INT(PMOD(HASH(id), 100) < total_logs + NVL(age_range, 0) * 40)"),
    )


def test_merging_preserves_total_weight_and_scores_including_unseen_values(
    spark, monkeypatch
):
    train_df = create_training_table(spark)
    captured_dfs = []
    baseline_model = gradient_boosted_trees(train_df, COLUMNS, trees=4, seed=SEED)

    def training_vectors_spy(*args, **kwargs):
        captured_dfs.append(training_vectors(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(classifiers, "MIN_ROWS_TO_MERGE", N_ROWS)
    monkeypatch.setattr(classifiers, "training_vectors", training_vectors_spy)
    merged_model = gradient_boosted_trees(train_df, COLUMNS, trees=4, seed=SEED)
    n_merged, total_weight = captured_dfs[0].agg(F.count("*"), F.sum("count")).first()
    assert total_weight == N_ROWS and n_merged < 150

    unseen_values = {
        "age_range": F.col("id") % 5 - 2,
        "total_logs": F.col("id") / 7 - 5,
    }
    for pairs_df in (train_df, train_df.filter("id < 500").withColumns(unseen_values)):
        expected, actual = (
            dict(
                collect_sorted_rows(score_pairs(model, pairs_df).select("id", "score"))
            )
            for model in (baseline_model, merged_model)
        )
        assert len(set(expected.values())) > 8 and actual == pytest.approx(
            expected, abs=1e-12
        )


def test_skips_binning_and_merging_below_row_threshold(spark):
    train_df = spark.range(450_000).selectExpr(
        "id", "id % 2 AS gender", "INT(id % 4 = 0) AS label"
    )
    assert not gradient_boosted_trees(train_df, ["gender"], trees=1, depth=1).edges
