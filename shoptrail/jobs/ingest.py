"""Ingest raw exports into typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.days import is_calendar_day
from shoptrail.operators.lines import LOG_HEADER, parse_log_lines, find_rejected_lines
from shoptrail.schemas import (
    LOG_RECORD_SCHEMA,
    STRING,
    TABLE_SCHEMAS,
    USER_LOG_SCHEMA,
    build_schema,
)
from shoptrail.sources.readers import read_input, read_lines, get_table_path
from shoptrail.sources.writers import create_writer

# Fallback partition for rows with a missing or malformed day, whose raw value is unsafe as a directory name.
UNDATED = "undated"

_STORED_LOG = StructType([*USER_LOG_SCHEMA, *build_schema(day=STRING)])


def import_exports(
    spark: SparkSession,
    exports: Mapping[str, str],
    data_dir: str,
    overwrite: bool = False,
) -> None:
    """Convert CSV exports, keyed by table name, to the Parquet tables in ``data_dir`` used by the queries.

    All records are kept, with unparsable fields set to null. The log and profiles are also stored as raw lines.
    """
    for table, path in exports.items():
        create_writer(read_input(spark, path, TABLE_SCHEMAS[table]), overwrite).parquet(
            get_table_path(data_dir, table)
        )
        if (raw_table := f"{table}_lines") in TABLE_SCHEMAS:
            create_writer(read_lines(spark, path, numbered=True), overwrite).parquet(
                get_table_path(data_dir, raw_table)
            )


def ingest_log(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write valid lines as typed rows partitioned by day, and quarantine the rest with a rejection reason.

    Each line goes to exactly one of the two outputs. Overwrites existing output. Returns the ingested table.
    """
    day = F.when(is_calendar_day(F.col("time_stamp")), F.col("time_stamp")).otherwise(
        UNDATED
    )
    # Rebalance to avoid small files on regular days while still splitting the skewed sale day across many tasks.
    valid_df = parse_log_lines(lines).withColumn("day", day).hint("rebalance", "day")
    rejected_df = find_rejected_lines(lines, LOG_RECORD_SCHEMA, LOG_HEADER)
    run_concurrently(
        lines.sparkSession,
        [
            lambda: create_writer(valid_df).partitionBy("day").parquet(table_dir),
            lambda: create_writer(rejected_df).parquet(quarantine_dir),
        ],
    )
    return read_ingested_log(lines.sparkSession, table_dir)


def read_ingested_log(
    spark: SparkSession, table_dir: str, day: str | None = None
) -> DataFrame:
    """Read the ingested log with its declared schema, optionally filtered to one day's partition."""
    log = spark.read.schema(_STORED_LOG).parquet(table_dir)
    return (log if day is None else log.filter(F.col("day") == day)).drop("day")
