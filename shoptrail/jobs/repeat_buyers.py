"""Predict which of a merchant's sale-day buyers will become repeat buyers."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.concurrency import run_concurrently
from shoptrail.jobs.features import load_or_build_features
from shoptrail.jobs.rebalance import rebalance
from shoptrail.jobs.runs import Run
from shoptrail.ml.classifiers import MODELS, Classifier, ModelSpec, score_pairs
from shoptrail.ml.evaluation import evaluate, holdout_split
from shoptrail.ml.sampling import SEED, NeighbourSearchCache, class_sizes
from shoptrail.ml.vectors import to_labelled_points
from shoptrail.operators.ranking import top_k
from shoptrail.operators.reshape import create_small_df, union_all
from shoptrail.schemas import DOUBLE, MODEL_FEATURE_COLUMNS, STRING, build_schema
from shoptrail.sources.workspace import materialize
from shoptrail.sources.writers import write_csv, write_predictions

METRICS_SCHEMA = build_schema(model=STRING, auc=DOUBLE, precision=DOUBLE, recall=DOUBLE)
IMPORTANCES_SCHEMA = build_schema(feature=STRING, importance=DOUBLE)


def fit_and_apply(
    train_df: DataFrame,
    apply_fn: Callable[[str, Classifier | None, int], DataFrame],
    output_dir: str,
    models: Mapping[str, ModelSpec],
    run: Run | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Rebalance once per sampler with ``seed``, and fit the models concurrently.

    As soon as a model is fitted, ``apply_fn`` is called with its name, the model and its training row count. Every
    model is None unless both labels are present. The results are unioned and tagged with a ``model`` column.
    """
    spark = train_df.sparkSession
    search_cache = NeighbourSearchCache(to_labelled_points(train_df))

    def run_sampler(sampler: str) -> DataFrame:
        balanced_df = rebalance(train_df, sampler, output_dir, run, seed, search_cache)
        class_counts = class_sizes(balanced_df)

        def run_model(name: str) -> DataFrame:
            model = (
                models[name].fit(balanced_df, models[name].columns)
                if all(class_counts)
                else None
            )
            return apply_fn(name, model, sum(class_counts)).select(
                F.lit(name).alias("model"), "*"
            )

        model_names = [name for name, spec in models.items() if spec.sampler == sampler]
        return union_all(
            *run_concurrently(spark, [partial(run_model, name) for name in model_names])
        )

    samplers = dict.fromkeys(spec.sampler for spec in models.values())
    return union_all(
        *run_concurrently(
            spark, [partial(run_sampler, sampler) for sampler in samplers]
        )
    )


def train_and_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    models: Mapping[str, ModelSpec] = MODELS,
    run: Run | None = None,
) -> DataFrame:
    """Train each model from stored feature tables, overwrite ``predictions/<model>`` and return all predictions.

    Only the training set is rebalanced. Rebalanced sets that ``run`` has already completed are reused.
    """

    def predict(name: str, model: Classifier | None, _n_train: int) -> DataFrame:
        scored_df = materialize(score_pairs(model, test_df), "scores")
        write_predictions(scored_df, f"{output_dir}/predictions/{name}", overwrite=True)
        return scored_df

    return fit_and_apply(train_df, predict, output_dir, models, run)


def predict_repeat_buyers(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    profiles_path: str,
    log_path: str,
    output_dir: str,
    models: Mapping[str, ModelSpec] = MODELS,
    resume: bool = False,
) -> DataFrame:
    """Build and save the features, rebalance the training set, fit the models and write their predictions.

    With ``resume``, the last run in ``output_dir`` is resumed if its inputs are unchanged. Its completed feature
    tables and training sets are reused, so the log is not read again. Otherwise existing outputs are overwritten.
    Returns every model's predictions.
    """
    inputs = train_path, test_path, profiles_path, log_path
    run = Run.begin(spark, "predict_repeat_buyers", inputs, output_dir, resume)
    return train_and_predict(
        *load_or_build_features(run, inputs, output_dir), output_dir, models, run
    )


def compare_models(
    features: DataFrame, output_dir: str, models: Mapping[str, ModelSpec] = MODELS
) -> DataFrame:
    """Evaluate the models on an 80/20 train/holdout split by user, and write a ``metrics`` table.

    Only the training set is rebalanced. Returns the scores of the holdout pairs with each model's ``auc``.
    """
    train_df, holdout_df = holdout_split(features)
    metrics = {}

    def evaluate_model(name: str, model: Classifier | None, _n_train: int) -> DataFrame:
        scored_df = materialize(
            score_pairs(model, holdout_df).select("row_id", "label", "prob", "score"),
            "scores",
        )
        metrics[name] = evaluate(scored_df)
        return scored_df.withColumn("auc", F.lit(metrics[name].auc).cast(DOUBLE))

    scores = fit_and_apply(train_df, evaluate_model, output_dir, models)
    report = create_small_df(
        features.sparkSession,
        [(name, *metrics[name]) for name in models],
        METRICS_SCHEMA,
    )
    write_csv(report, f"{output_dir}/metrics", overwrite=True)
    return scores


def forest_feature_importance(features: DataFrame, output_dir: str) -> DataFrame:
    """Return the undersampled forest's impurity-based feature importances, with each feature's rank in ``place``."""

    def get_importances(
        _name: str, forest: Classifier | None, _n_train: int
    ) -> DataFrame:
        importances = (
            []
            if forest is None
            else forest.ensemble.featureImportances.toArray().tolist()
        )
        return create_small_df(
            features.sparkSession,
            list(zip(MODEL_FEATURE_COLUMNS, importances)),
            IMPORTANCES_SCHEMA,
        )

    importances_df = fit_and_apply(
        features, get_importances, output_dir, {"forest": MODELS["forest"]}
    )
    return top_k(
        importances_df.drop("model"),
        "importance",
        "feature",
        len(MODEL_FEATURE_COLUMNS),
    )
