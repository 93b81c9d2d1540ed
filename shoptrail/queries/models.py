"""Queries for repeat-buyer model predictions, weights and evaluation metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import model_studies, repeat_buyers, targeting
from shoptrail.ml.classifiers import MODELS
from shoptrail.ml.linear import LinearModel, MissingLabelError, fit_logistic, fit_svm
from shoptrail.ml.vectors import to_labelled_points
from shoptrail.operators.reshape import create_small_df
from shoptrail.plans.features import split_by_source
from shoptrail.queries.feature_tables import (
    INPUT_TABLES,
    build_all_features,
    materialize_train_features,
    build_train_features,
)
from shoptrail.schemas import DOUBLE, MODEL_FEATURE_COLUMNS, STRING, build_schema
from shoptrail.sources.readers import get_table_path
from shoptrail.sources.workspace import materialize, new_workspace_path


def predict_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end prediction job: read the four input tables and write predictions for all five models."""
    input_paths = [get_table_path(data_dir, table) for table in INPUT_TABLES]
    return repeat_buyers.predict_repeat_buyers(
        spark, *input_paths, new_workspace_path(spark, "repeat-buyers")
    )


def _predict_with_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    train_df, test_df = split_by_source(
        materialize(build_all_features(spark, data_dir), "features")
    )
    output_dir = new_workspace_path(spark, "repeat-buyers")
    return repeat_buyers.train_and_predict(
        train_df, test_df, output_dir, {model: MODELS[model]}
    ).drop("model")


def repeat_buyers_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat buyers with a random forest trained on undersampled pairs."""
    return _predict_with_model(spark, data_dir, "forest")


def repeat_buyers_forest_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat buyers with a random forest trained on oversampled pairs."""
    return _predict_with_model(spark, data_dir, "forest_oversampled")


def repeat_buyers_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat buyers with a logistic regression trained on undersampled pairs."""
    return _predict_with_model(spark, data_dir, "logistic")


def repeat_buyers_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat buyers with a linear SVM trained on undersampled pairs."""
    return _predict_with_model(spark, data_dir, "svm")


def repeat_buyers_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat buyers with gradient-boosted trees trained on oversampled pairs."""
    return _predict_with_model(spark, data_dir, "boosted_trees")


def holdout_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all five models on held-out users."""
    return repeat_buyers.compare_models(
        materialize_train_features(spark, data_dir),
        new_workspace_path(spark, "comparison"),
    )


def sampler_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest scores for held-out and test pairs, plus holdout AUC, for each of the four samplers."""
    input_paths = [get_table_path(data_dir, table) for table in INPUT_TABLES]
    return model_studies.compare_samplers(
        spark, *input_paths, new_workspace_path(spark, "samplers")
    )


def feature_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping each of the ten features affects logistic regression performance on held-out users."""
    return model_studies.run_feature_ablation(
        materialize_train_features(spark, data_dir)
    )


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest score and calibrated repeat-purchase probability for each held-out and test pair."""
    train_df, test_df = split_by_source(
        materialize(build_all_features(spark, data_dir), "features")
    )
    return model_studies.calibrate_scores(
        train_df, test_df, new_workspace_path(spark, "calibration")
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    features_df = materialize_train_features(spark, data_dir)
    return repeat_buyers.forest_feature_importance(
        features_df, new_workspace_path(spark, "importance")
    )


def _fit_model_weights(
    spark: SparkSession, data_dir: str, fit: Callable[[DataFrame], LinearModel]
) -> DataFrame:
    try:
        model = fit(
            to_labelled_points(
                build_train_features(spark, data_dir), MODEL_FEATURE_COLUMNS
            )
        )
        rows = [
            (feature, weight, model.objective)
            for feature, weight in zip(MODEL_FEATURE_COLUMNS, model.weights)
        ]
    except MissingLabelError:
        rows = []
    return create_small_df(
        spark, rows, build_schema(feature=STRING, weight=DOUBLE, objective=DOUBLE)
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on all labelled pairs and return its weights and loss."""
    return _fit_model_weights(spark, data_dir, fit_logistic).withColumnRenamed(
        "objective", "loss"
    )


def svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced linear SVM on all labelled pairs and return its weights and objective value."""
    return _fit_model_weights(spark, data_dir, fit_svm)


def merchant_target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a scoring model, then return each merchant's ten most likely repeat buyers."""
    train_df, test_df = split_by_source(
        materialize(build_all_features(spark, data_dir, fill="constant"), "features")
    )
    model_dir = new_workspace_path(spark, "model")
    targeting.train_scoring_model(train_df, model_dir)
    return targeting.merchant_target_lists(test_df, model_dir)
