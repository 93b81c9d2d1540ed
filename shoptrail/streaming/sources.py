"""Streaming file sources, and table replay for backfills."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.ordering import position_range
from shoptrail.sources.workspace import new_workspace_path

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory using an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the ``schema`` columns of a Parquet table as a stream of ``batches`` micro-batches.

    A micro-batch consists of whole files. The table is read in place if it has enough files to distribute across
    the batches. Otherwise it is first copied into smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) <= (batches - 1) ** 2:
        path = new_workspace_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / batches**2)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / batches)
    )


def split_by_position(
    df: DataFrame, position_col: str, batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive, non-overlapping ranges of ``position_col`` that cover every row."""
    low, high = position_range(df, position_col)
    width = (high - low) // batches + 1
    starts = range(low, high + 1, width)
    return [
        df.filter(F.col(position_col).between(start, min(start + width - 1, high)))
        for start in starts
    ]
