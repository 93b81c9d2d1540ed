"""Sketch-based estimates over the whole log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import estimates
from shoptrail.sources.readers import read_table
from shoptrail.sources.workspace import materialize


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor and buyer counts per merchant."""
    return estimates.approx_merchant_reach(read_table(spark, data_dir, "user_log"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate daily, monthly and overall active users and buyers."""
    daily_sketches = materialize(
        estimates.build_daily_user_sketches(read_table(spark, data_dir, "user_log")),
        "daily-sketches",
    )
    return estimates.estimate_active_users(daily_sketches)


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: items with at least 0.1% of the total popularity score."""
    return estimates.approx_hot_items(read_table(spark, data_dir, "user_log"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that split each activity count into 32 equal-frequency bins."""
    return estimates.approx_activity_quantiles(read_table(spark, data_dir, "user_log"))
