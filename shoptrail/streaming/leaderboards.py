"""Streaming leaderboards for the sale day.

Each micro-batch produces score deltas only for the affected keys. These are merged into a running total per key, so
keys outside the top k retain their full score. There is no watermark: late data always counts towards its event day.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.codes import SALE_DAY
from shoptrail.operators.aggregates import action_score, count_by
from shoptrail.operators.filters import drop_null_rows, filter_day, filter_non_clicks
from shoptrail.operators.joins import weighted_profiles
from shoptrail.operators.ranking import LEADERBOARD_SIZE, top_k
from shoptrail.plans.leaderboards import compute_merchant_scores, select_young_shoppers
from shoptrail.schemas import INT, LONG, build_schema
from shoptrail.sources.stored_table import StoredTable
from shoptrail.sources.workspace import materialize
from shoptrail.streaming.runner import StreamingJob, start_foreach_batch

ITEM_LEADERBOARD_SCHEMA = build_schema(place=INT, item_id=LONG, score=LONG)
MERCHANT_LEADERBOARD_SCHEMA = build_schema(place=INT, seller_id=LONG, score=LONG)

_LEADERBOARD_SCHEMAS = {
    "item_id": ITEM_LEADERBOARD_SCHEMA,
    "seller_id": MERCHANT_LEADERBOARD_SCHEMA,
}
_FIRST_ACTION_DELTAS_SCHEMA = build_schema(
    item_id=LONG, user_id=LONG, log_seq=LONG, score=LONG
)


def _sum_scores(rows: DataFrame, key: str) -> DataFrame:
    return count_by(rows, key, weight="score", name="score")


def _create_score_totals_table(
    spark: SparkSession, output_dir: str, key: str
) -> StoredTable:
    schema = build_schema(**{key: LONG}, score=LONG)
    return StoredTable(
        spark, f"{output_dir}/totals", schema, lambda rows: _sum_scores(rows, key)
    )


def _start_leaderboard_stream(
    stream: DataFrame,
    compute_deltas: Callable[[DataFrame], DataFrame],
    totals: StoredTable,
    key: str,
    k: int,
    output_dir: str,
    interval: str | None,
) -> StreamingJob:
    leaderboard = StoredTable(
        stream.sparkSession, f"{output_dir}/table", _LEADERBOARD_SCHEMAS[key]
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> bool:
        is_new_batch = totals.merge(batch_id, compute_deltas(batch_df))
        leaderboard.replace(
            batch_id, top_k(_sum_scores(totals.read(), key), "score", key, k)
        )
        return is_new_batch

    return StreamingJob(
        [start_foreach_batch(stream, "update", upsert_batch, output_dir, interval)],
        leaderboard.read,
    )


def stream_hot_items(
    log: DataFrame,
    output_dir: str,
    day: str = SALE_DAY,
    k: int = LEADERBOARD_SIZE,
    interval: str | None = None,
) -> StreamingJob:
    """Publish the day's top items after each micro-batch."""
    actions = filter_day(log, day).select("item_id", "action_type")
    totals = _create_score_totals_table(log.sparkSession, output_dir, "item_id")
    return _start_leaderboard_stream(
        actions,
        lambda rows: action_score(rows, "item_id"),
        totals,
        "item_id",
        k,
        output_dir,
        interval,
    )


def compute_first_action_deltas(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Compute item score deltas from the first non-click action per user and item. Requires update output mode.

    The first micro-batch containing a user-item pair emits the pair's earliest action in that batch, with a null
    ``user_id``. If an earlier action arrives late, a correction row with ``user_id`` set holds the score difference
    from the initial action. Only the correction with the lowest ``log_seq`` applies. ``current_timestamp`` identifies
    the batch, since Spark records it in the checkpoint and reuses it on replay.
    """
    actions = drop_null_rows(
        filter_non_clicks(filter_day(log, day)), ["user_id", "item_id"]
    )
    first_actions = (
        actions.withColumn("batch_time", F.current_timestamp())
        .groupBy("user_id", "item_id")
        .agg(
            F.min(F.struct("batch_time", "log_seq", "action_type")).alias("opening"),
            F.min(F.struct("log_seq", "action_type")).alias("earliest"),
            F.max("batch_time").alias("batch_time"),
        )
    )
    is_new = F.col("opening.batch_time") == F.col("batch_time")
    baseline_score = F.when(is_new, 0).otherwise(
        F.col("opening.action_type").cast(LONG)
    )
    return first_actions.filter(
        is_new | (F.col("earliest.log_seq") < F.col("opening.log_seq"))
    ).select(
        "item_id",
        F.when(~is_new, F.col("user_id")).alias("user_id"),
        "earliest.log_seq",
        (F.col("earliest.action_type") - baseline_score).alias("score"),
    )


def _combine_first_action_deltas(rows: DataFrame) -> DataFrame:
    score = F.when(F.col("user_id").isNull(), F.sum("score")).otherwise(
        F.min_by("score", "log_seq")
    )
    return rows.groupBy("item_id", "user_id").agg(
        score.alias("score"), F.min("log_seq").alias("log_seq")
    )


def stream_hot_items_first_action(
    log: DataFrame,
    output_dir: str,
    day: str = SALE_DAY,
    k: int = LEADERBOARD_SIZE,
    interval: str | None = None,
) -> StreamingJob:
    """Publish the day's top items by first non-click action after each micro-batch.

    A late-arriving action with a lower ``log_seq`` replaces the previously counted one.
    """
    totals = StoredTable(
        log.sparkSession,
        f"{output_dir}/totals",
        _FIRST_ACTION_DELTAS_SCHEMA,
        _combine_first_action_deltas,
    )
    return _start_leaderboard_stream(
        compute_first_action_deltas(log, day),
        lambda rows: rows,
        totals,
        "item_id",
        k,
        output_dir,
        interval,
    )


def stream_young_merchants(
    log: DataFrame,
    profiles: DataFrame,
    output_dir: str,
    day: str = SALE_DAY,
    k: int = LEADERBOARD_SIZE,
    interval: str | None = None,
) -> StreamingJob:
    """Publish the day's top merchants among shoppers under 30 after each micro-batch.

    Their profiles are materialized once, before the stream starts. Each micro-batch is joined to them with a batch
    join, which, unlike a streaming join, can pre-aggregate and salt skewed user keys.
    """
    young_shoppers = materialize(
        weighted_profiles(select_young_shoppers(profiles)), "young-shoppers"
    )
    actions = filter_day(log, day).select("user_id", "seller_id", "action_type")
    totals = _create_score_totals_table(log.sparkSession, output_dir, "seller_id")
    return _start_leaderboard_stream(
        actions,
        lambda rows: compute_merchant_scores(rows, young_shoppers),
        totals,
        "seller_id",
        k,
        output_dir,
        interval,
    )
