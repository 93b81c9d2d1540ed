"""Helpers for projecting, casting, unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def project_columns(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order, then apply the optional ``rename`` mapping."""
    return df.select(*columns).withColumnsRenamed(dict(rename or {}))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def expand_rows(
    df: DataFrame, rows: Iterable[Mapping[str, object]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into ``rows``, each a mapping of column names to expressions or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as model weights."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
