"""Holdout experiments: sampler comparison, feature ablation and probability calibration.

Users whose id is a multiple of five form the holdout set. Only the remaining users are resampled and used for training.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.concurrency import run_concurrently
from shoptrail.jobs.features import load_or_build_features
from shoptrail.jobs.repeat_buyers import fit_and_apply
from shoptrail.jobs.runs import Run
from shoptrail.ml.classifiers import (
    MODELS,
    Classifier,
    ModelSpec,
    validate_names,
    random_forest,
    score_pairs,
)
from shoptrail.ml.evaluation import (
    balanced_log_losses,
    calibrate_isotonic,
    evaluate,
    holdout_split,
)
from shoptrail.ml.linear import LinearModel, MissingLabelError, fit_logistic
from shoptrail.ml.sampling import SAMPLERS, SEED
from shoptrail.ml.vectors import to_labelled_points
from shoptrail.operators.reshape import create_small_df
from shoptrail.plans.features import union_train_test
from shoptrail.schemas import (
    DOUBLE,
    FEATURE_COLUMNS,
    LONG,
    PAIR_KEY_COLUMNS,
    STRING,
    build_schema,
)
from shoptrail.sources.workspace import materialize
from shoptrail.sources.writers import write_predictions

ABLATION_SCHEMA = build_schema(
    left_out=STRING,
    feature=STRING,
    weight=DOUBLE,
    train_loss=DOUBLE,
    holdout_loss=DOUBLE,
    loss_increase=DOUBLE,
)
ABLATION_BASELINE = "none"


def compare_samplers(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    profiles_path: str,
    log_path: str,
    output_dir: str,
    samplers: Iterable[str] = SAMPLERS,
    resume: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Train one random forest per sampler and write its test predictions to ``predictions/<sampler>``.

    Returns each sampler's scores for the holdout and test pairs, with its training row count and holdout
    ``auc``. With ``resume``, features and training sets completed by the interrupted run are reused.
    """
    model_specs = {
        sampler: ModelSpec(sampler, random_forest)
        for sampler in validate_names(samplers, SAMPLERS, "sampler")
    }
    input_paths = train_path, test_path, profiles_path, log_path
    run = Run.begin(spark, "compare_samplers", input_paths, output_dir, resume)
    labelled, test = load_or_build_features(run, input_paths, output_dir)
    train, holdout = holdout_split(labelled)

    def evaluate_sampler(
        sampler: str, model: Classifier | None, n_train: int
    ) -> DataFrame:
        scored = materialize(
            score_pairs(model, union_train_test(holdout, test)), "scores"
        )
        is_test = F.col("source") == "test"
        write_predictions(
            scored.filter(is_test),
            f"{output_dir}/predictions/{sampler}",
            overwrite=True,
        )
        auc_col = F.lit(evaluate(scored.filter(~is_test)).auc).cast(DOUBLE).alias("auc")
        n_train_col = F.lit(n_train).cast(LONG).alias("n_train")
        return scored.select(
            "source", "row_id", "label", n_train_col, "prob", "score", auc_col
        )

    return fit_and_apply(
        train, evaluate_sampler, output_dir, model_specs, run, seed
    ).withColumnRenamed("model", "sampler")


def run_feature_ablation(
    features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Fit a class-balanced logistic regression on all features, then refit with each feature excluded in turn.

    Returns each model's weights and its training and holdout losses. ``loss_increase`` is the holdout loss minus the
    baseline's. The result is empty unless the training set contains both classes.
    """
    columns = validate_names(columns, FEATURE_COLUMNS, "feature")
    if len(columns) < 2:
        raise ValueError("Name at least two features to compare")
    train, holdout = holdout_split(features)

    def fit_without(excluded_column: str) -> LinearModel:
        selected_columns = [name for name in columns if name != excluded_column]
        return fit_logistic(to_labelled_points(train, selected_columns)).on_columns(
            selected_columns
        )

    ablations = [ABLATION_BASELINE, *columns]
    try:
        models = run_concurrently(
            features.sparkSession, [partial(fit_without, name) for name in ablations]
        )
    except MissingLabelError:
        return create_small_df(features.sparkSession, [], ABLATION_SCHEMA)
    losses = balanced_log_losses(models, holdout)
    rows = [
        (
            name,
            feature,
            weight,
            model.objective,
            loss,
            None if loss is None else loss - losses[0],
        )
        for name, model, loss in zip(ablations, models, losses)
        for feature, weight in zip(model.columns, model.weights)
    ]
    return create_small_df(features.sparkSession, rows, ABLATION_SCHEMA)


def calibrate_scores(
    labelled: DataFrame, test: DataFrame, output_dir: str
) -> DataFrame:
    """Calibrate the random forest's scores, which resampling inflates, and write the test probabilities to ``chances``.

    Returns the raw ``score`` and calibrated probability (``chance``) for the holdout and test pairs. The result is empty
    unless the training set contains both classes and the holdout set is non-empty. Overwrites existing output.
    """
    train, holdout = holdout_split(labelled)

    def calibrate(_name: str, model: Classifier | None, _n_train: int) -> DataFrame:
        scored = materialize(
            score_pairs(model, union_train_test(holdout, test)), "scores"
        )
        is_test = F.col("source") == "test"
        calibrated = calibrate_isotonic(scored, scored.filter(~is_test))
        predictions = calibrated.filter(is_test).withColumn("prob", F.col("chance"))
        write_predictions(predictions, f"{output_dir}/chances", overwrite=True)
        return calibrated.select(
            "source", "row_id", *PAIR_KEY_COLUMNS, "label", "score", "chance"
        )

    return fit_and_apply(
        train, calibrate, output_dir, {"forest": MODELS["forest"]}
    ).drop("model")
