"""Build, save and load the train and test feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.runs import Run
from shoptrail.plans.features import build_pair_features, union_train_test
from shoptrail.schemas import (
    LOG_RECORD_SCHEMA,
    TEST_FEATURES_SCHEMA,
    TEST_PAIRS_SCHEMA,
    TRAIN_FEATURES_SCHEMA,
    TRAIN_PAIRS_SCHEMA,
    USER_INFO_SCHEMA,
)
from shoptrail.sources.readers import read_input, scan_csv
from shoptrail.sources.workspace import materialize
from shoptrail.sources.writers import write_features

_SCHEMAS = {"train": TRAIN_FEATURES_SCHEMA, "test": TEST_FEATURES_SCHEMA}


def features_path(output_dir: str, source: str) -> str:
    """Return the path of the 'train' or 'test' feature table."""
    return f"{output_dir}/{source}_features"


def save_features(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    profiles_path: str,
    log_path: str,
    output_dir: str,
) -> DataFrame:
    """Write the forward-filled train and test features as CSV with headers, aggregating the log only once.

    Overwrites existing output. Returns the union of both reloaded tables, with a ``source`` column.
    """
    pairs = union_train_test(
        read_input(spark, train_path, TRAIN_PAIRS_SCHEMA),
        read_input(spark, test_path, TEST_PAIRS_SCHEMA),
    )
    profiles = read_input(spark, profiles_path, USER_INFO_SCHEMA)
    log = read_input(spark, log_path, LOG_RECORD_SCHEMA)
    features = materialize(build_pair_features(pairs, profiles, log), "features")
    for source, schema in _SCHEMAS.items():
        split_df = features.filter(F.col("source") == source)
        write_features(
            split_df, schema, features_path(output_dir, source), overwrite=True
        )
    return union_train_test(*load_features(spark, output_dir))


def load_features(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the saved train and test features with their declared schemas."""
    train, test = (
        scan_csv(spark, features_path(output_dir, source), schema)
        for source, schema in _SCHEMAS.items()
    )
    return train, test


def load_or_build_features(
    run: Run, input_paths: Sequence[str], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the train and test features, building them from the four ``input_paths`` if this run has not saved them."""
    table_paths = [features_path(output_dir, source) for source in _SCHEMAS]
    run.once(table_paths, lambda: save_features(run.spark, *input_paths, output_dir))
    # Both tables are scanned repeatedly downstream, and Parquet is much cheaper to read than CSV.
    train, test = (
        materialize(df, "features") for df in load_features(run.spark, output_dir)
    )
    return train, test
