"""Persist a model for routine scoring and use it to build merchant target lists.

The model uses constant-imputed features, so a pair's score does not depend on the other pairs in the batch.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shoptrail.ml.classifiers import score_pairs
from shoptrail.ml.linear import LinearModel, MissingLabelError, fit_logistic
from shoptrail.ml.vectors import to_labelled_points
from shoptrail.operators.aggregates import count_by
from shoptrail.operators.filters import drop_null_rows
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.schemas import MODEL_FEATURE_COLUMNS, PAIR_KEY_COLUMNS
from shoptrail.sources.files import Folder

_MODEL_FILE = "model.json"


def save_model(spark: SparkSession, model: LinearModel | None, model_dir: str) -> None:
    """Save a model as JSON, or ``null`` if none could be fitted. ``model_dir`` must not already contain a model."""
    Folder(spark, model_dir).add_text(_MODEL_FILE, json.dumps(model and asdict(model)))


def load_model(spark: SparkSession, model_dir: str) -> LinearModel | None:
    """Load the model written by ``save_model``. Returns None if no model could be fitted."""
    folder = Folder(spark, model_dir)
    if _MODEL_FILE not in folder.names():
        raise FileNotFoundError(f"No scoring model has been saved in {model_dir}")
    data = json.loads(folder.read_text(_MODEL_FILE))
    return data and LinearModel(
        **data
        | {name: tuple(data[name]) for name in data.keys() & {"weights", "columns"}}
    )


def train_scoring_model(train_features: DataFrame, model_dir: str) -> None:
    """Fit and save a class-balanced logistic model on all labelled pairs. Saves None if either class is missing."""
    try:
        model = fit_logistic(to_labelled_points(train_features, MODEL_FEATURE_COLUMNS))
    except MissingLabelError:
        model = None
    save_model(train_features.sparkSession, model, model_dir)


def merchant_target_lists(
    test_features: DataFrame, model_dir: str, k: int = 10
) -> DataFrame:
    """Return each merchant's top ``k`` likely repeat buyers according to the saved model, with its candidate count."""
    model = load_model(test_features.sparkSession, model_dir)
    candidates = drop_null_rows(test_features, PAIR_KEY_COLUMNS)
    scores = (
        score_pairs(model, candidates).select(*PAIR_KEY_COLUMNS, "score").distinct()
    )
    candidate_counts = count_by(
        candidates.select(*PAIR_KEY_COLUMNS).distinct(),
        "merchant_id",
        name="n_candidates",
    )
    return top_k_per_group(scores, "merchant_id", "score", "user_id", k).join(
        candidate_counts, "merchant_id"
    )
