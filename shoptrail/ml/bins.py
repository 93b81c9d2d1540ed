"""Feature binning that matches Spark ML's trees. Rows with identical bins are indistinguishable to a tree."""

import math
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.numbers import random_fraction
from shoptrail.ml.training_sets import with_vectors
from shoptrail.ml.vectors import feature_array

# Maps each feature to the ascending upper bounds of its bins, excluding the last bin.
Edges = Mapping[str, Sequence[float]]

_MAX_TREE_DEPTH = 30


def bin_edges(df: DataFrame, columns: Sequence[str], max_bins: int, seed: int) -> Edges:
    """Return Spark ML's candidate split thresholds for ``max_bins``, ``seed`` and the current layout of ``df``.

    Spark ML only exposes the thresholds that a tree uses, so this fits one tree per feature on a target that differs
    for each value, forcing a split at every threshold. ``df`` is scanned many times and should be cached.
    """

    def find_edges(name: str) -> list[float]:
        train_df = with_vectors(df, [name]).withColumn(
            "label", random_fraction(F.col(name), seed, "bin")
        )
        tree = DecisionTreeRegressor(
            maxDepth=_MAX_TREE_DEPTH, maxBins=max_bins, seed=seed
        ).fit(train_df)
        return sorted(
            map(float, re.findall(r"If \(feature 0 <= (\S+)\)", tree.toDebugString))
        )

    return dict(
        zip(
            columns,
            run_concurrently(
                df.sparkSession, [partial(find_edges, name) for name in columns]
            ),
        )
    )


def bin_features(features: DataFrame, edges: Edges) -> DataFrame:
    """Replace each feature in ``edges`` with its bin index, imputing missing values with the default fill value."""
    for name, upper_bounds in edges.items():
        if upper_bounds:
            # Tree bins include their upper bound, whereas Bucketizer buckets include their lower bound.
            splits = [
                -math.inf,
                *(math.nextafter(bound, math.inf) for bound in upper_bounds),
                math.inf,
            ]
            bucketizer = Bucketizer(splits=splits, inputCol=name, outputCol="_bin")
            features = bucketizer.transform(
                features.withColumn(name, feature_array([name])[0])
            )
        features = features.withColumn(
            name, F.col("_bin") if upper_bounds else F.lit(0.0)
        ).drop("_bin")
    return features
