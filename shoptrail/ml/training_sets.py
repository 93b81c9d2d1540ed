"""Partition a balanced feature table for Spark ML training, which makes hundreds of passes over the data."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.ml.vectors import assemble_features
from shoptrail.sources.workspace import checkpoint

# Small tables use at most this many partitions. Large tables use enough to keep each partition cacheable.
_TASKS_FOR_SMALL_TABLES = 8
_MAX_ROWS_PER_TASK = 250_000


def with_vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``assemble_features`` and convert ``features`` to a Spark ML vector."""
    return assemble_features(df, columns).withColumn(
        "features", array_to_vector("features")
    )


def training_rows(
    train: DataFrame, columns: Sequence[str], min_rows_per_task: int
) -> DataFrame:
    """Select ``label`` and the given columns, deterministically partitioned and sorted for training.

    Bagging samples rows by position, so partitioning and sort order are derived from the data alone. This keeps the
    model independent of storage layout and cluster size. The samplers number their rows, so hashing the whole row
    also distributes duplicate points evenly.
    """
    n_rows = train.count()
    min_partitions = min(math.ceil(n_rows / min_rows_per_task), _TASKS_FOR_SMALL_TABLES)
    n_partitions = max(min_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK), 1)
    hashed = train.select(
        F.xxhash64(*train.columns).alias("row_hash"), "label", *columns
    )
    return (
        hashed.repartition(n_partitions, "row_hash")
        .sortWithinPartitions(hashed.columns)
        .drop("row_hash")
    )


def training_vectors(
    train: DataFrame,
    columns: Sequence[str],
    min_rows_per_task: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``training_rows`` as ``label``, ``features`` and ``keep`` columns, checkpointed to survive executor loss."""
    partitioned = training_rows(train, [*columns, *keep], min_rows_per_task)
    return checkpoint(
        with_vectors(partitioned, columns).select("label", "features", *keep)
    )
