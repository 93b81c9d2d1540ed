"""Feature table builders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.features import FillStrategy, build_pair_features, union_train_test
from shoptrail.sources.readers import read_tables
from shoptrail.sources.workspace import materialize

INPUT_TABLES = ("train_pairs", "test_pairs", "user_info", "user_log")


def build_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forward-filled features for the training pairs."""
    return build_pair_features(
        *read_tables(spark, data_dir, "train_pairs", "user_info", "user_log")
    )


def materialize_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the result of ``build_train_features`` to avoid recomputing it on repeated reads."""
    return materialize(build_train_features(spark, data_dir), "train-features")


def build_all_features(
    spark: SparkSession, data_dir: str, fill: FillStrategy = "forward"
) -> DataFrame:
    """Build features for the union of the train and test pairs, with a ``source`` column identifying the split."""
    train_pairs, test_pairs, profiles, log = read_tables(spark, data_dir, *INPUT_TABLES)
    return build_pair_features(
        union_train_test(train_pairs, test_pairs), profiles, log, fill
    )
