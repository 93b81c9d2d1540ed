"""Incrementally upsert batches into stored tables without reprocessing earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.shoppers import age_band
from shoptrail.operators.filters import drop_null_rows
from shoptrail.operators.lines import parse_profile_lines, with_fields
from shoptrail.operators.profiles import normalize_unknowns
from shoptrail.schemas import (
    DEMOGRAPHIC_COLUMNS,
    INT,
    LONG,
    STRING,
    USER_INFO_SCHEMA,
    build_schema,
)
from shoptrail.sources.stored_table import StoredTable

ITEM_SCORES = build_schema(
    time_stamp=STRING, item_id=LONG, score=LONG, n_rows=LONG, last_seq=LONG
)
CURRENT_PROFILES = build_schema(
    user_id=LONG, line_no=LONG, age_range=INT, gender=INT, age_band=STRING
)


def _aggregate_scores(rows: DataFrame) -> DataFrame:
    return rows.groupBy("time_stamp", "item_id").agg(
        F.sum("score").alias("score"),
        F.sum("n_rows").alias("n_rows"),
        F.max("last_seq").alias("last_seq"),
    )


def item_scores_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the table that stores the score, row count and latest ``log_seq`` per day and item."""
    return StoredTable(spark, table_dir, ITEM_SCORES, _aggregate_scores)


def upsert_item_scores(table: StoredTable, batch_id: int | str, log: DataFrame) -> bool:
    """Merge a batch of log rows from any dates into the daily item scores. Returns False if the batch is a replay."""
    updates = drop_null_rows(log, ["time_stamp", "item_id", "action_type"]).withColumns(
        {
            "score": F.col("action_type"),
            "n_rows": F.lit(1),
            "last_seq": F.col("log_seq"),
        }
    )
    return table.merge(batch_id, updates)


def _with_age_band(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("age_band", age_band(F.col("age_range")))


def _latest_profiles(rows: DataFrame) -> DataFrame:
    latest_exprs = [
        F.max_by(name, "line_no").alias(name)
        for name in ("line_no", *DEMOGRAPHIC_COLUMNS)
    ]
    return _with_age_band(rows.groupBy("user_id").agg(*latest_exprs))


def profiles_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the table that stores the latest cleaned profile for each user."""
    return StoredTable(spark, table_dir, CURRENT_PROFILES, _latest_profiles)


def upsert_profiles(table: StoredTable, batch_id: int | str, lines: DataFrame) -> bool:
    """Merge a batch of raw profile lines into the current profiles. Returns False if the batch is a replay.

    All of a user's fields come from the line with the highest ``line_no``, regardless of batch order. Lines with too
    many fields or without an integer id, such as headers, are skipped.
    """
    profiles = parse_profile_lines(
        with_fields(lines).filter(F.size("fields") <= len(USER_INFO_SCHEMA))
    )
    return table.merge(batch_id, _with_age_band(normalize_unknowns(profiles)))
