"""Readers for inputs stored as Parquet tables or CSV exports with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.arrays import collection_literal
from shoptrail.operators.lines import drop_header, parse_csv
from shoptrail.operators.ranges import RangeBounds
from shoptrail.schemas import LINES_SCHEMA, POSITION_COLUMNS, TABLE_SCHEMAS, drop_fields
from shoptrail.sources.workspace import materialize

_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named Parquet table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read each of the named tables with ``read_table``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame with a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no`` and ``line``, numbered from 1 across all files in path order.

    The files are scanned once and materialized with ids that are consecutive within each file split. A line number
    is that id plus a per-split offset, which avoids sorting or shuffling the lines.
    """
    lines_with_ids = spark.read.text(path).select(
        F.col("value").alias("line"),
        *(F.col(f"_metadata.{name}") for name in _FILE_SPLIT_COLUMNS),
        F.monotonically_increasing_id().alias("tag"),
    )
    lines = materialize(lines_with_ids, "lines")

    offsets, n_lines = {}, 0
    for *_, max_id, n_split_lines in sorted(
        lines.groupBy(*_FILE_SPLIT_COLUMNS).agg(F.max("tag"), F.count("*")).collect()
    ):
        n_lines += n_split_lines
        offsets[max_id] = n_lines - max_id
    max_ids = sorted(offsets)
    split_index = RangeBounds(
        collection_literal(max_ids, "array<bigint>"), len(max_ids)
    ).range_of(F.col("tag"))
    offset = F.get(
        collection_literal([offsets[line_id] for line_id in max_ids], "array<bigint>"),
        split_index,
    )
    return lines.select((F.col("tag") + offset).alias("line_no"), "line")


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header using an explicit schema. Blank and unparsable fields become null."""
    return spark.read.csv(path, header=True, schema=schema, escape='"')


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring the schema from all rows."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(
        file_path.endswith(".parquet")
        for file_path in spark.read.text(path).inputFiles()
    )


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a raw export from text files or from a Parquet table of ``line_no`` and ``line``.

    Numbering text files requires materializing a copy, so ``line_no`` is included only if ``numbered`` is True.
    """
    if _contains_parquet(spark, path):
        lines = spark.read.schema(LINES_SCHEMA).parquet(path)
        return lines.select(LINES_SCHEMA.names if numbered else "line")
    return scan_numbered_lines(spark, path) if numbered else scan_lines(spark, path)


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a typed input from Parquet or from CSV with a header. For CSV, line numbers populate the position column."""
    if _contains_parquet(spark, path):
        return spark.read.schema(schema).parquet(path).select(schema.names)
    record_schema = drop_fields(schema, *POSITION_COLUMNS)
    position_renames = {
        "line_no": name for name in schema.names if name in POSITION_COLUMNS
    }
    lines = drop_header(
        read_lines(spark, path, numbered=bool(position_renames)),
        ",".join(record_schema.names),
    )
    records = parse_csv(lines.filter(F.col("line") != ""), record_schema)
    return records.withColumnsRenamed(position_renames).select(schema.names)
