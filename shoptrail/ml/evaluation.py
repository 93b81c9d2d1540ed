"""Model evaluation and calibration on holdout data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import LABELS, REPEAT_BUYER
from shoptrail.ml.linear import LinearModel
from shoptrail.ml.vectors import feature_array
from shoptrail.operators.aggregates import conditional_counts
from shoptrail.operators.filters import filter_labelled


class Metrics(NamedTuple):
    """Binary classification metrics. Undefined metrics are None."""

    auc: float | None
    precision: float | None
    recall: float | None


def holdout_split(features: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split the labelled pairs into training and holdout sets by user, so that no user appears in both.

    Users whose ID is a multiple of ``modulus`` are held out. Pairs with a null ``user_id`` go to the training set.
    """
    is_holdout = (F.col("user_id") % modulus).eqNullSafe(0)
    labelled_df = filter_labelled(features)
    return labelled_df.filter(~is_holdout), labelled_df.filter(is_holdout)


def evaluate(df: DataFrame) -> Metrics:
    """Compute the exact ROC AUC of ``score`` (ties count as half) and the precision and recall of ``prob``."""
    actual = F.col("label") == REPEAT_BUYER
    predicted = F.col("prob") == REPEAT_BUYER
    counts = conditional_counts(
        df, {"actual": actual, "predicted": predicted, "hits": actual & predicted}
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName="areaUnderROC", numBins=0
    )
    return Metrics(
        auc=evaluator.evaluate(df) if 0 < counts["actual"] < counts["total"] else None,
        precision=counts["hits"] / counts["predicted"] if counts["predicted"] else None,
        recall=counts["hits"] / counts["actual"] if counts["actual"] else None,
    )


def balanced_log_losses(
    models: Sequence[LinearModel], labelled_df: DataFrame
) -> list[float | None]:
    """Compute each model's macro-averaged log loss in one pass. Each result is None unless both classes are present."""

    def log_loss(model: LinearModel) -> Column:
        error = F.when(F.col("label") == REPEAT_BUYER, -1).otherwise(1) * model.margin(
            feature_array(model.columns)
        )
        return F.greatest(error, F.lit(0.0)) + F.log1p(F.exp(-F.abs(error)))

    means = (
        labelled_df.groupBy("label")
        .agg(*(F.avg(log_loss(model)) for model in models))
        .drop("label")
        .collect()
    )
    return (
        [sum(losses) / 2 for losses in zip(*means)]
        if len(means) == len(LABELS)
        else [None] * len(models)
    )


def calibrate_isotonic(scored_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Add the calibrated probability ``chance``, using isotonic regression of the holdout labels on ``score``.

    Values are interpolated linearly between holdout scores and are constant outside their range. The result is empty
    if ``holdout_df`` is empty.
    """
    if holdout_df.isEmpty():
        return scored_df.limit(0).withColumn("chance", F.col("score"))
    positive_rates = holdout_df.groupBy("score").agg(
        F.avg("label").alias("rate"), F.count("*").alias("n")
    )
    regression = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="n", predictionCol="chance"
    )
    return regression.fit(positive_rates).transform(scored_df)
