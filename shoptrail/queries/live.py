"""Queries that replay stored tables through the streaming jobs until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.jobs.targeting import train_scoring_model
from shoptrail.operators.activity import pair_activity
from shoptrail.operators.profiles import deduplicate_profiles
from shoptrail.plans.features import build_constant_filled_features
from shoptrail.queries.demographics import KNOWN_BUYERS_SQL
from shoptrail.queries.features import PAIR_ACTIVITY_SQL
from shoptrail.queries.leaderboards import (
    HOT_ITEMS_FIRST_ACTION_SQL,
    HOT_ITEMS_SQL,
    YOUNG_MERCHANTS_SQL,
)
from shoptrail.queries.sql_fragments import PARSED_LOG_SQL
from shoptrail.schemas import TABLE_SCHEMAS, USER_LOG_SCHEMA
from shoptrail.sources.readers import read_table, read_tables, get_table_path
from shoptrail.sources.workspace import materialize, new_workspace_path
from shoptrail.streaming import counts, ingest, leaderboards, scoring
from shoptrail.streaming.sources import replay_table


def _replay_input_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_table(spark, get_table_path(data_dir, table), TABLE_SCHEMAS[table])


def _replay_log(spark: SparkSession, data_dir: str, *ids: str) -> DataFrame:
    """Replay the log as a stream, reading only the given ID columns, ``time_stamp`` and ``action_type``."""
    schema = StructType(
        [USER_LOG_SCHEMA[name] for name in (*ids, "time_stamp", "action_type")]
    )
    return replay_table(spark, get_table_path(data_dir, "user_log"), schema)


STREAM_INGEST_LOG_SQL = PARSED_LOG_SQL


def stream_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and parse a stream of raw log lines into typed records."""
    return ingest.stream_ingest_log(
        _replay_input_table(spark, data_dir, "user_log_lines"),
        new_workspace_path(spark, "live"),
    ).wait()


STREAM_HOT_ITEMS_SQL = HOT_ITEMS_SQL


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item leaderboard from the log stream."""
    return leaderboards.stream_hot_items(
        _replay_log(spark, data_dir, "item_id"), new_workspace_path(spark, "live")
    ).wait()


STREAM_HOT_ITEMS_FIRST_ACTION_SQL = HOT_ITEMS_FIRST_ACTION_SQL


def stream_hot_items_first_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item leaderboard from the log stream, counting each shopper once per item."""
    log_stream = _replay_log(spark, data_dir, "log_seq", "user_id", "item_id")
    return leaderboards.stream_hot_items_first_action(
        log_stream, new_workspace_path(spark, "live")
    ).wait()


STREAM_YOUNG_MERCHANTS_SQL = YOUNG_MERCHANTS_SQL


def stream_young_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant leaderboard for shoppers under 30 from the log stream."""
    log_stream = _replay_log(spark, data_dir, "user_id", "seller_id")
    profiles_df = read_table(spark, data_dir, "user_info")
    return leaderboards.stream_young_merchants(
        log_stream, profiles_df, new_workspace_path(spark, "live")
    ).wait()


STREAM_BUYER_COUNTS_SQL = (
    f"SELECT age_range, gender, count(*) AS n FROM ({KNOWN_BUYERS_SQL}) GROUP BY ALL"
)


def stream_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale-day buyers in the log stream by age code and gender."""
    log_stream = _replay_log(spark, data_dir, "user_id")
    profiles_df = read_table(spark, data_dir, "user_info")
    return counts.stream_buyer_counts(
        log_stream, profiles_df, new_workspace_path(spark, "live")
    ).wait()


STREAM_PAIR_ACTIVITY_SQL = PAIR_ACTIVITY_SQL


def stream_pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored activity counts per user and merchant from the log stream."""
    log_stream = _replay_log(
        spark, data_dir, "user_id", "item_id", "cat_id", "seller_id"
    )
    return counts.stream_pair_activity(
        log_stream, new_workspace_path(spark, "live")
    ).wait()


STREAM_DAILY_ACTIONS_SQL = """
    SELECT time_stamp, count(*) AS n_rows,
           count(*) FILTER (action_type = 0) AS n_clicks, count(*) FILTER (action_type = 1) AS n_carts,
           count(*) FILTER (action_type = 2) AS n_purchases, count(*) FILTER (action_type = 3) AS n_favourites
    FROM user_log WHERE time_stamp IS NOT NULL GROUP BY time_stamp
"""


def stream_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions in the log stream by day and type, updating the totals for late-arriving rows."""
    return counts.stream_daily_actions(
        _replay_log(spark, data_dir), new_workspace_path(spark, "live")
    ).wait()


def stream_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a scoring model, then apply it to the stream of test pairs."""
    train_df, profiles_df, log_df = read_tables(
        spark, data_dir, "train_pairs", "user_info", "user_log"
    )
    activity_df = materialize(pair_activity(log_df), "activity")
    model_dir = new_workspace_path(spark, "model")
    train_scoring_model(
        build_constant_filled_features(
            train_df, deduplicate_profiles(profiles_df), activity_df
        ),
        model_dir,
    )
    pairs_stream = _replay_input_table(spark, data_dir, "test_pairs")
    return scoring.stream_score_pairs(
        pairs_stream,
        profiles_df,
        activity_df,
        model_dir,
        new_workspace_path(spark, "live"),
    ).wait()
