"""Rebalance the training pairs, save the result and report the class sizes."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.codes import ONE_TIME_BUYER, REPEAT_BUYER
from shoptrail.jobs.runs import Run
from shoptrail.ml.sampling import (
    OVERSAMPLERS,
    SEED,
    NeighbourSearchCache,
    class_sizes,
    undersample,
)
from shoptrail.ml.vectors import to_labelled_points, unpack_features
from shoptrail.operators.reshape import create_small_df
from shoptrail.schemas import INT, LONG, STRING, UNDERSAMPLED_SCHEMA, build_schema
from shoptrail.sources.readers import scan_csv
from shoptrail.sources.writers import create_writer, write_csv, write_features

logger = logging.getLogger(__name__)

CLASS_SIZES_SCHEMA = build_schema(stage=STRING, label=INT, n=LONG)


def _report_class_sizes(
    before_df: DataFrame, after_df: DataFrame, output_dir: str
) -> None:
    report = []
    for stage, df in (("before", before_df), ("after", after_df)):
        n_repeat, n_one_time = class_sizes(df)
        logger.info(
            "%d repeat and %d one-time buyers %s rebalancing into %s",
            n_repeat,
            n_one_time,
            stage,
            output_dir,
        )
        report += [(stage, REPEAT_BUYER, n_repeat), (stage, ONE_TIME_BUYER, n_one_time)]
    write_csv(
        create_small_df(before_df.sparkSession, report, CLASS_SIZES_SCHEMA),
        f"{output_dir}/class_sizes",
        overwrite=True,
    )


def save_undersampled(
    train_features: DataFrame, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Write the undersampled pairs to ``rows`` as CSV with a header, report ``class_sizes`` and return the pairs."""
    write_features(
        undersample(train_features, seed),
        UNDERSAMPLED_SCHEMA,
        f"{output_dir}/rows",
        overwrite=True,
    )
    balanced_df = load_undersampled(train_features.sparkSession, output_dir)
    _report_class_sizes(train_features, balanced_df, output_dir)
    return balanced_df


def load_undersampled(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the saved undersampled pairs with their declared schema."""
    return scan_csv(spark, f"{output_dir}/rows", UNDERSAMPLED_SCHEMA)


def save_oversampled(
    train_features: DataFrame,
    oversampler: Callable[..., DataFrame],
    output_dir: str,
    seed: int = SEED,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Write the oversampled points to ``rows`` as Parquet, report ``class_sizes`` and return the points."""
    points = oversampler(
        to_labelled_points(train_features), seed=seed, searches=searches
    )
    create_writer(points).parquet(f"{output_dir}/rows")
    balanced_df = train_features.sparkSession.read.schema(points.schema).parquet(
        f"{output_dir}/rows"
    )
    _report_class_sizes(train_features, balanced_df, output_dir)
    return balanced_df


def load_oversampled(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the saved oversampled points as a feature table."""
    points = spark.read.parquet(f"{output_dir}/rows")
    return unpack_features(points.select("is_synthetic", "row_no", "label", "features"))


def rebalance(
    train_df: DataFrame,
    sampler: str,
    output_dir: str,
    run: Run | None = None,
    seed: int = SEED,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Rebalance with the named sampler, save to ``undersampled`` or ``oversampled/<sampler>`` and return the features.

    Output that ``run`` has already completed with this seed is reused. Oversamplers of the same table can share
    ``searches``, the neighbour search cache for its ``to_labelled_points`` output.
    """
    if sampler == "undersample":
        folder = f"{output_dir}/undersampled"
        save = partial(save_undersampled, train_df, folder, seed)
        load = load_undersampled
    else:
        folder = f"{output_dir}/oversampled/{sampler}"
        save = partial(
            save_oversampled, train_df, OVERSAMPLERS[sampler], folder, seed, searches
        )
        load = load_oversampled
    if run is None:
        save()
    else:
        run.once([f"{folder}/rows", f"{folder}/class_sizes"], save, seed=seed)
    return load(train_df.sparkSession, folder)
