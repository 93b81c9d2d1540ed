"""Convert feature columns to and from arrays of doubles, the format used by samplers and models."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.filters import filter_labelled
from shoptrail.plans.features import FEATURE_DEFAULTS
from shoptrail.schemas import FEATURE_COLUMNS, MODEL_FEATURE_COLUMNS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an unscaled array, replacing nulls with each feature's default."""
    return F.array(
        *(
            F.coalesce(name, F.lit(FEATURE_DEFAULTS[name])).cast("double")
            for name in columns
        )
    )


def assemble_features(
    df: DataFrame, columns: Sequence[str] = MODEL_FEATURE_COLUMNS
) -> DataFrame:
    """Add the ``feature_array`` of the given columns as ``features``."""
    return df.withColumn("features", feature_array(columns))


def to_labelled_points(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Convert the labelled rows of a feature table to points with ``row_id``, ``label`` and ``features``."""
    return assemble_features(filter_labelled(df), columns).select(
        "row_id", "label", "features"
    )


def unpack_features(
    points: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Replace the ``features`` array with one named column per element."""
    return points.withColumns(
        {name: F.col("features")[index] for index, name in enumerate(columns)}
    ).drop("features")


def to_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert an Arrow batch of feature arrays to a NumPy matrix with one row per point."""
    return features.flatten().to_numpy().reshape(len(features), -1)
