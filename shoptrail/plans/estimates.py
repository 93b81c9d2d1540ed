"""Approximate metrics from mergeable sketches, whose size does not grow with the log."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import CLICK, PURCHASE
from shoptrail.functions.days import is_four_digits
from shoptrail.operators.activity import pair_activity
from shoptrail.operators.filters import drop_null_rows
from shoptrail.operators.reshape import expand_rows
from shoptrail.schemas import ACTIVITY_COLUMNS
from shoptrail.sources.workspace import materialize

# HyperLogLog with 2**14 registers: at most 16 KB, a standard error of 0.8%, and near exact for small counts.
HLL_BITS = 14

# A frequent-items sketch with a capacity of this factor / min_share has an error below min_share / 4.
_SKETCH_CAPACITY_FACTOR = 21
# Sketches are first merged in groups of this many tasks, so that no single task has to merge them all.
_TASKS_PER_MERGE = 512


def _build_user_sketch_aggs() -> list[Column]:
    buyer_id = F.when(F.col("action_type") == PURCHASE, F.col("user_id"))
    return [
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("user_id", HLL_BITS).alias("user_sketch"),
        F.hll_sketch_agg(buyer_id, HLL_BITS).alias("buyer_sketch"),
    ]


def approx_merchant_reach(log: DataFrame) -> DataFrame:
    """Estimate distinct ``visitors`` and ``buyers`` per merchant, along with an exact log row count."""
    sketches = (
        drop_null_rows(log, ["seller_id"])
        .groupBy("seller_id")
        .agg(*_build_user_sketch_aggs())
    )
    return sketches.select(
        "seller_id",
        "n_rows",
        F.hll_sketch_estimate("user_sketch").alias("visitors"),
        F.hll_sketch_estimate("buyer_sketch").alias("buyers"),
    )


def build_daily_user_sketches(log: DataFrame) -> DataFrame:
    """Aggregate the log by day into a row count and HyperLogLog sketches of active users and buyers."""
    return (
        drop_null_rows(log, ["user_id", "time_stamp"])
        .groupBy("time_stamp")
        .agg(*_build_user_sketch_aggs())
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``users`` and ``buyers`` per day, per month and overall, using only the daily sketches.

    A day may have several sketch rows, for example an extra one for late-arriving data. Days that are not four
    digits cannot be assigned to a month and are excluded.
    """
    valid_sketches = daily_sketches.filter(is_four_digits(F.col("time_stamp")))
    periods = [
        {"level": "day", "period": F.col("time_stamp")},
        {"level": "month", "period": F.substring("time_stamp", 1, 2)},
        {"level": "all", "period": "all"},
    ]
    return (
        expand_rows(
            valid_sketches, periods, keep=["n_rows", "user_sketch", "buyer_sketch"]
        )
        .groupBy("level", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("users"),
            F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )


def approx_hot_items(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find items with at least ``min_share`` of total popularity (heavy hitters), in one pass with bounded memory.

    All such items are returned, and none below half that share. The error in ``score`` is at most a quarter of that
    share, and ``total`` is exact. Spark's frequent-items sketch is unweighted, so each action code is decomposed into
    powers of two, with one sketch per ``weight``: two for the known codes, and 31 at most.
    """
    capacity = F.lit(math.ceil(_SKETCH_CAPACITY_FACTOR / min_share))
    action_code = F.col("action_type")
    bits = F.sequence(F.lit(0), F.length(F.bin(action_code)) - 1)
    weights = F.array_remove(
        F.transform(
            bits, lambda bit: action_code.bitwiseAND(F.pow(2, bit).cast("long"))
        ),
        0,
    )
    sketches = (
        log.filter(F.col("item_id").isNotNull() & (action_code > CLICK))
        .withColumn("merge_group", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .withColumn("weight", F.explode(weights))
        .groupBy("weight", "merge_group")
        .agg(
            F.sum("weight").alias("popularity"),
            F.call_function(
                "approx_top_k_accumulate", F.col("item_id"), capacity
            ).alias("sketch"),
        )
        .groupBy("weight")
        .agg(
            F.sum("popularity").alias("popularity"),
            F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
                "sketch"
            ),
        )
        .withColumn(
            "frequent",
            F.call_function("approx_top_k_estimate", F.col("sketch"), capacity),
        )
    )
    sketches = materialize(sketches.drop("sketch"), "item-sketches")
    return (
        sketches.select("weight", F.inline("frequent"))
        .groupBy(F.col("item").alias("item_id"))
        .agg(F.sum(F.col("count") * F.col("weight")).alias("score"))
        .withColumn("total", sketches.agg(F.sum("popularity")).scalar())
        .filter(F.col("score") >= 0.75 * min_share * F.col("total"))
    )


def approx_activity_quantiles(
    log: DataFrame, bins: int = 32, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the ``threshold`` values that split each activity count into equal-frequency bins over ``n`` pairs."""
    probabilities = [i / bins for i in range(1, bins)]
    thresholds = [
        F.percentile_approx(name, probabilities, round(1 / rank_error)).alias(name)
        for name in ACTIVITY_COLUMNS
    ]
    return (
        pair_activity(log)
        .select(*ACTIVITY_COLUMNS)
        # One task merges all sketches, so rebalance to build them in a few full partitions, not in every upstream task.
        .hint("rebalance")
        .agg(F.count("*").alias("n"), *thresholds)
        .unpivot("n", list(ACTIVITY_COLUMNS), "feature", "thresholds")
        .select("feature", F.posexplode("thresholds").alias("index", "threshold"), "n")
        .select("feature", (F.col("index") + 1).alias("cut"), "threshold", "n")
    )
