"""Training, class rebalancing configuration and scoring for the five repeat-buyer models.

The training functions take a materialized, class-balanced feature table and the feature ``columns`` to train on. Each
model stores its columns and uses the same ones for scoring.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import REPEAT_BUYER
from shoptrail.ml.bins import Edges, bin_edges, bin_features
from shoptrail.ml.linear import LinearModel, fit_svm
from shoptrail.ml.sampling import OVERSAMPLERS, SAMPLERS, SEED
from shoptrail.ml.training_sets import training_rows, training_vectors, with_vectors
from shoptrail.ml.vectors import assemble_features, feature_array
from shoptrail.operators.skew import lookup_join
from shoptrail.schemas import FEATURE_COLUMNS, MODEL_FEATURE_COLUMNS
from shoptrail.sources.workspace import materialize

BINS = 32
# Below this row count, merging rows by bin costs more than it saves in boosting.
MIN_ROWS_TO_MERGE = 1_000_000

_MIN_BOOSTED_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class TreeModel:
    """A fitted Spark ML tree ensemble and its input feature columns.

    Features in ``edges`` are replaced with their bin indices before vector assembly.
    """

    ensemble: Model
    columns: tuple[str, ...]
    edges: Edges = field(default_factory=dict, hash=False)


Classifier = TreeModel | LinearModel


def random_forest(
    train: DataFrame,
    columns: Sequence[str] = MODEL_FEATURE_COLUMNS,
    trees: int = 100,
    depth: int = 10,
    seed: int = SEED,
) -> TreeModel:
    """Fit a random forest with Gini impurity, 32 bins and sqrt(n_features) candidate features per split."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=BINS,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
        # Cache each row's node IDs to avoid sending the partial trees to the executors at every level.
        cacheNodeIds=True,
    )
    return TreeModel(
        forest.fit(training_vectors(train, columns, min_rows_per_task=1_000)),
        tuple(columns),
    )


def gradient_boosted_trees(
    train: DataFrame,
    columns: Sequence[str] = MODEL_FEATURE_COLUMNS,
    trees: int = 100,
    depth: int = 3,
    seed: int = SEED,
) -> TreeModel:
    """Fit gradient-boosted trees with log loss, a learning rate of 0.1 and 32 bins.

    Rows with the same label and bins have the same residual in every tree. For large tables they are aggregated into
    one row weighted by their count, which gives the same trees up to rounding and makes each pass much faster.
    """
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        maxBins=BINS,
        stepSize=0.1,
        lossType="logistic",
        seed=seed,
    )
    if train.count() < MIN_ROWS_TO_MERGE:
        return TreeModel(
            gbt.fit(training_vectors(train, columns, _MIN_BOOSTED_ROWS_PER_TASK)),
            tuple(columns),
        )

    merged_df, edges = _merge_by_bins(train, columns, seed)
    # Spark ML samples maxBins squared rows to find splits. The sample must cover every row or it could miss a rare bin.
    gbt.setWeightCol("count").setMaxBins(max(math.isqrt(merged_df.count()) + 1, BINS))
    vectors = training_vectors(
        merged_df, columns, _MIN_BOOSTED_ROWS_PER_TASK, keep=["count"]
    )
    return TreeModel(gbt.fit(vectors), tuple(columns), edges)


def _merge_by_bins(
    train: DataFrame, columns: Sequence[str], seed: int
) -> tuple[DataFrame, Edges]:
    """Group the training rows by label and feature bins, returning each group's ``count`` and the bin edges."""
    cached_df = training_rows(train, columns, _MIN_BOOSTED_ROWS_PER_TASK).persist()
    try:
        edges = bin_edges(cached_df, columns, BINS, seed)
        return (
            materialize(
                bin_features(cached_df, edges).groupBy("label", *edges).count(),
                "merged-rows",
            ),
            edges,
        )
    finally:
        cached_df.unpersist()


def logistic_regression(
    train: DataFrame,
    columns: Sequence[str] = MODEL_FEATURE_COLUMNS,
    iterations: int = 50,
) -> LinearModel:
    """Fit a logistic regression using L-BFGS, with no intercept or regularization."""
    regression = LogisticRegression(
        maxIter=iterations, regParam=0.0, fitIntercept=False
    )
    model = regression.fit(training_vectors(train, columns, min_rows_per_task=100_000))
    weights = tuple(model.coefficients.toArray().tolist())
    return LinearModel(
        "logistic", weights, 0.0, model.summary.objectiveHistory[-1], tuple(columns)
    )


def linear_svm(
    train: DataFrame,
    columns: Sequence[str] = MODEL_FEATURE_COLUMNS,
    iterations: int = 100,
) -> LinearModel:
    """Fit a linear SVM with an L2 penalty of 0.01 and no intercept."""
    return fit_svm(assemble_features(train, columns), max_passes=iterations).on_columns(
        columns
    )


def validate_names(
    names: Iterable[str], choices: Iterable[str], kind: str
) -> tuple[str, ...]:
    """Deduplicate ``names``, preserving order. Raise ``ValueError`` if there are none or any is not in ``choices``."""
    names = tuple(dict.fromkeys(names))
    choices = list(choices)
    if not names or not set(names) <= set(choices):
        raise ValueError(f"Unknown {kind} in {list(names)}: choose from {choices}")
    return names


@dataclass(frozen=True)
class ModelSpec:
    """A model's training configuration: rebalancing sampler, fit function and feature columns."""

    sampler: str
    fit: Callable[[DataFrame, Sequence[str]], Classifier]
    columns: Sequence[str] = MODEL_FEATURE_COLUMNS

    def __post_init__(self):
        validate_names([self.sampler], SAMPLERS, "sampler")
        validate_names(self.columns, FEATURE_COLUMNS, "feature")


MODELS = {
    "forest": ModelSpec("undersample", random_forest),
    "forest_oversampled": ModelSpec("svm_smote", random_forest),
    "logistic": ModelSpec("undersample", logistic_regression),
    "svm": ModelSpec("undersample", linear_svm),
    "boosted_trees": ModelSpec("svm_smote", gradient_boosted_trees),
}


def get_model_specs(
    names: Iterable[str] = MODELS,
    columns: Sequence[str] = MODEL_FEATURE_COLUMNS,
    oversampler: str = "svm_smote",
) -> dict[str, ModelSpec]:
    """Return the named models' specs with the given ``columns``, using ``oversampler`` for those that oversample."""
    validate_names([oversampler], OVERSAMPLERS, "oversampler")
    columns = validate_names(columns, FEATURE_COLUMNS, "feature")

    def apply_overrides(spec: ModelSpec) -> ModelSpec:
        return ModelSpec(
            oversampler if spec.sampler in OVERSAMPLERS else spec.sampler,
            spec.fit,
            columns,
        )

    return {
        name: apply_overrides(MODELS[name])
        for name in validate_names(names, MODELS, "model")
    }


def _score_rows(model: TreeModel, features: DataFrame) -> DataFrame:
    predictions = model.ensemble.transform(
        with_vectors(bin_features(features, model.edges), model.columns)
    )
    return predictions.withColumn("score", vector_to_array("probability")[REPEAT_BUYER])


def _score_distinct_points(model: TreeModel, features: DataFrame) -> DataFrame:
    """Score each distinct feature vector once and join the scores back to the rows.

    Count features produce many duplicate vectors, and a join is cheaper than evaluating deep trees.
    """
    imputed_df = features.withColumns(
        {name: feature_array([name])[0] for name in model.columns}
    )
    join_keys = list(dict.fromkeys(model.columns))
    # Repartition explicitly: the data is small, so AQE would coalesce it into one or two partitions.
    points = (
        imputed_df.select(join_keys)
        .distinct()
        .repartition(features.sparkSession.sparkContext.defaultParallelism)
    )
    scores = _score_rows(model, points).select(*join_keys, "score")
    return lookup_join(imputed_df, materialize(scores, "point-scores"), join_keys)


def score_pairs(model: Classifier | None, features: DataFrame) -> DataFrame:
    """Replace the feature columns with the predicted class ``prob`` (0 or 1) and its ``score``.

    The score is the repeat-purchase probability, or the margin for an SVM. The result is empty if ``model`` is None.
    Random forest scoring scans ``features`` several times, so pass a materialized table.
    """
    if model is None:
        scored_df = features.limit(0).withColumn("score", F.lit(0.0))
        threshold = 0.0
    elif isinstance(model, LinearModel):
        scored_df = assemble_features(features, model.columns).withColumn(
            "score", model.score(F.col("features"))
        )
        threshold = model.threshold
    elif (
        isinstance(model.ensemble, RandomForestClassificationModel)
        and not features.isStreaming
    ):
        scored_df = _score_distinct_points(model, features)
        threshold = 0.5
    else:
        scored_df = _score_rows(model, features)
        threshold = 0.5
    passthrough_columns = [
        name for name in features.columns if name not in FEATURE_COLUMNS
    ]
    return scored_df.select(
        *passthrough_columns,
        (F.col("score") > threshold).cast("double").alias("prob"),
        "score",
    )
