"""Streaming model inference for user-merchant pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.targeting import load_model
from shoptrail.ml.classifiers import score_pairs
from shoptrail.operators.profiles import deduplicate_profiles
from shoptrail.operators.reshape import conform_schema, create_small_df
from shoptrail.plans.features import build_constant_filled_features
from shoptrail.schemas import DOUBLE, LONG, build_schema
from shoptrail.sources.files import SUCCESS_MARKER, Folder
from shoptrail.sources.workspace import materialize
from shoptrail.sources.writers import create_writer
from shoptrail.streaming.runner import StreamingJob, start_foreach_batch

PREDICTIONS_SCHEMA = build_schema(
    row_id=LONG, user_id=LONG, merchant_id=LONG, prob=DOUBLE, score=DOUBLE
)

# Maximum number of user ids to push down to the feature tables. A larger filter would scan most of the data anyway.
MAX_USERS_IN_FILTER = 1_000


def read_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the Parquet output of ``stream_score_pairs``, which has one ``batch=N`` partition per micro-batch."""
    if not Folder(spark, table_dir).exists():
        return create_small_df(spark, [], PREDICTIONS_SCHEMA)
    return (
        spark.read.schema(PREDICTIONS_SCHEMA)
        .parquet(table_dir)
        .select(PREDICTIONS_SCHEMA.names)
    )


def _build_user_pushdown_filter(batch_df: DataFrame) -> Column:
    """Build a ``user_id`` predicate matching all users in the batch, so scans of a sorted table can skip most pages."""
    users = (
        batch_df.select("user_id")
        .dropna()
        .distinct()
        .limit(MAX_USERS_IN_FILTER + 1)
        .collect()
    )
    return (
        F.lit(True)
        if len(users) > MAX_USERS_IN_FILTER
        else F.col("user_id").isin([user_id for (user_id,) in users])
    )


def stream_score_pairs(
    pairs: DataFrame,
    profiles: DataFrame,
    activity: DataFrame,
    model_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingJob:
    """Look up each incoming pair's features, score it with the saved model and append the prediction.

    ``activity`` is a table of pair activity counts. It and the deduplicated profiles are sorted by ``user_id`` and
    materialized once, before the stream starts. Each micro-batch writes only its own partition, and batches that were
    already written are skipped. If no model could be fitted, no predictions are produced.
    """
    spark = pairs.sparkSession
    table_dir = f"{output_dir}/table"
    model = load_model(spark, model_dir)
    feature_tables = [
        materialize(df.orderBy("user_id"), "by-user")
        for df in (deduplicate_profiles(profiles), activity)
    ]

    def score_batch(batch_id: int, batch_df: DataFrame) -> bool:
        batch_dir = f"{table_dir}/batch={batch_id}"
        if Folder(spark, batch_dir).has(SUCCESS_MARKER):
            return False
        user_filter = _build_user_pushdown_filter(batch_df)
        features = build_constant_filled_features(
            batch_df, *(df.filter(user_filter) for df in feature_tables)
        )
        create_writer(
            conform_schema(score_pairs(model, features), PREDICTIONS_SCHEMA)
        ).parquet(batch_dir)
        return True

    pair_stream = pairs.select("row_id", "user_id", "merchant_id")
    query = start_foreach_batch(
        pair_stream, "append", score_batch, output_dir, interval
    )
    return StreamingJob([query], lambda: read_predictions(spark, table_dir))
