"""Writers for output files, and readers for their custom formats.

Every writer fails if the output directory already exists, unless ``overwrite`` is True.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.reshape import conform_schema
from shoptrail.schemas import LONG

# Line formats for an id and its score in a ranking file.
TSV_LINE_FORMAT = "%s\t%s"
TUPLE_LINE_FORMAT = "(%s,%s)"

PREDICTION_COLUMNS = ("user_id", "merchant_id", "prob")


def create_writer(df: DataFrame, overwrite: bool = True) -> DataFrameWriter:
    """Create a writer that fully overwrites or fails on an existing directory, and writes a ``_SUCCESS`` marker."""
    return df.write.mode("overwrite" if overwrite else "errorifexists").options(
        **{
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
    )


def _write_ranking(
    ranking: DataFrame, key: str, line_format: str, path: str, overwrite: bool
) -> None:
    create_writer(
        ranking.select(F.format_string(line_format, key, "score")), overwrite
    ).text(path)


def _to_single_sorted_partition(leaderboard: DataFrame) -> DataFrame:
    return leaderboard.coalesce(1).sortWithinPartitions("place")


def write_ranking_tsv(
    leaderboard: DataFrame, key: str, path: str, overwrite: bool = False
) -> None:
    """Write a top-k leaderboard as one headerless file of ``id<TAB>score`` lines in rank order."""
    _write_ranking(
        _to_single_sorted_partition(leaderboard), key, TSV_LINE_FORMAT, path, overwrite
    )


def write_ranking_tuples(
    leaderboard: DataFrame, key: str, path: str, overwrite: bool = False
) -> None:
    """Write a top-k leaderboard as one headerless file of ``(id,score)`` lines in rank order."""
    _write_ranking(
        _to_single_sorted_partition(leaderboard),
        key,
        TUPLE_LINE_FORMAT,
        path,
        overwrite,
    )


def write_full_ranking(
    ranking: DataFrame, key: str, path: str, overwrite: bool = False
) -> None:
    """Write a sorted ranking of any size as ``id<TAB>score`` lines, in rank order across the part files."""
    _write_ranking(ranking, key, TSV_LINE_FORMAT, path, overwrite)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id`` and ``score`` from ranking files in TSV or tuple format."""
    fields = F.split(F.btrim("value", F.lit("()")), "[\t,]")
    return spark.read.text(path).select(
        fields[0].cast(LONG).alias("id"), fields[1].cast(LONG).alias("score")
    )


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write CSV with a header, one file per partition. Nulls are written as empty fields."""
    create_writer(df, overwrite).csv(path, header=True, escape='"')


def write_features(
    features: DataFrame, schema: StructType, path: str, overwrite: bool = False
) -> None:
    """Write a feature table as CSV with a header, in the column order of the schema used to read it back."""
    write_csv(conform_schema(features, schema), path, overwrite)


def write_predictions(
    predictions: DataFrame, path: str, overwrite: bool = False
) -> None:
    """Write a model's predictions as headed CSV of ``user_id,merchant_id,prob``."""
    write_csv(predictions.select(*PREDICTION_COLUMNS), path, overwrite)
