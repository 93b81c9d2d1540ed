"""Streaming counts and activity features. There is no watermark, so late data is never dropped."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.codes import CART, CLICK, FAVOURITE, PURCHASE, SALE_DAY
from shoptrail.operators.activity import ACTION_COUNTS, DISTINCT_COUNTS, pair_actions
from shoptrail.operators.filters import drop_null_rows, filter_day, filter_purchases
from shoptrail.operators.joins import weighted_profiles
from shoptrail.operators.profiles import filter_known_users_strict
from shoptrail.operators.reshape import conform_schema, expand_rows, union_all
from shoptrail.plans.demographics import count_known_users
from shoptrail.schemas import (
    DEMOGRAPHIC_COLUMNS,
    INT,
    LONG,
    PAIR_KEY_COLUMNS,
    PAIR_ACTIVITY_SCHEMA,
    STRING,
    build_schema,
)
from shoptrail.sources.stored_table import StoredTable
from shoptrail.sources.workspace import materialize
from shoptrail.streaming.runner import StreamingJob, start_foreach_batch

_DAILY_COUNT_ACTIONS = {
    "n_clicks": CLICK,
    "n_carts": CART,
    "n_purchases": PURCHASE,
    "n_favourites": FAVOURITE,
}

DAILY_ACTIONS_SCHEMA = build_schema(
    time_stamp=STRING, n_rows=LONG, **dict.fromkeys(_DAILY_COUNT_ACTIONS, LONG)
)
BUYER_COUNTS_SCHEMA = build_schema(age_range=INT, gender=INT, n=LONG)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines them
    map-side. A row is new if its first and last batch timestamps are equal. ``current_timestamp`` identifies the
    batch, since Spark records it in the checkpoint and reuses it on replay.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    batch_times = timestamped.groupBy(*stream.columns).agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last")
    )
    return batch_times.filter(F.col("first") == F.col("last")).select(*stream.columns)


def _sum_by_keys(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def buyer_counts_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the output table of ``stream_buyer_counts``."""
    return StoredTable(
        spark,
        table_dir,
        BUYER_COUNTS_SCHEMA,
        partial(_sum_by_keys, DEMOGRAPHIC_COLUMNS),
    )


def pair_activity_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the output table of ``stream_pair_activity``."""
    return StoredTable(
        spark, table_dir, PAIR_ACTIVITY_SCHEMA, partial(_sum_by_keys, PAIR_KEY_COLUMNS)
    )


def stream_daily_actions(
    log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Publish daily counts of rows, clicks, carts, purchases and favourites after each micro-batch."""
    action_counts = [
        F.count_if(F.col("action_type") == code).alias(name)
        for name, code in _DAILY_COUNT_ACTIONS.items()
    ]
    totals = (
        drop_null_rows(log, ["time_stamp"])
        .groupBy("time_stamp")
        .agg(F.count("*").alias("n_rows"), *action_counts)
    )
    table = StoredTable(log.sparkSession, f"{output_dir}/table", DAILY_ACTIONS_SCHEMA)
    return StreamingJob(
        [start_foreach_batch(totals, "complete", table.replace, output_dir, interval)],
        table.read,
    )


def stream_buyer_counts(
    log: DataFrame,
    profiles: DataFrame,
    output_dir: str,
    day: str = SALE_DAY,
    interval: str | None = None,
) -> StreamingJob:
    """Incrementally update the day's distinct buyer counts by age range and gender after each micro-batch."""
    table = buyer_counts_table(log.sparkSession, f"{output_dir}/table")
    known_profiles = materialize(
        weighted_profiles(filter_known_users_strict(profiles)), "known-profiles"
    )

    def upsert_batch(batch_id: int, new_buyers: DataFrame) -> bool:
        # Evaluating the batch updates the state store, so it must run exactly once even if the join rescans or skips it.
        new_buyers.persist().count()
        try:
            return table.merge(
                batch_id,
                count_known_users(
                    new_buyers, known_profiles, *DEMOGRAPHIC_COLUMNS, name="n"
                ),
            )
        finally:
            new_buyers.unpersist()

    buyers = deduplicate_stream(
        drop_null_rows(filter_purchases(filter_day(log, day)).select("user_id"))
    )
    return StreamingJob(
        [start_foreach_batch(buyers, "update", upsert_batch, output_dir, interval)],
        table.read,
    )


def _compute_activity_increments(log: DataFrame) -> DataFrame:
    """Compute increments to the eight activity counts from each action and each pair's new items, categories and days."""
    actions = pair_actions(log)
    action_increments = drop_null_rows(actions, ["item_id"]).select(
        *PAIR_KEY_COLUMNS,
        F.lit(True).alias("total_logs"),
        *(
            (F.col("action_type") == code).alias(name)
            for name, code in ACTION_COUNTS.items()
        ),
    )
    columns = DISTINCT_COUNTS.values()
    projections = [
        {name: F.when(F.lit(name == selected), F.col(name)) for name in columns}
        for selected in columns
    ]
    distinct_increments = deduplicate_stream(
        expand_rows(actions, projections, keep=PAIR_KEY_COLUMNS)
    ).select(
        *PAIR_KEY_COLUMNS,
        *(
            F.col(column).isNotNull().alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ),
    )
    return conform_schema(
        union_all(action_increments, distinct_increments), PAIR_ACTIVITY_SCHEMA
    ).fillna(0)


def stream_pair_activity(
    log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Maintain the eight activity counts per user-merchant pair in a stored table, upserting changed pairs.

    State is keyed by pair and distinct value, so even a hot user such as a crawler is spread across all partitions.
    """
    table = pair_activity_table(log.sparkSession, f"{output_dir}/table")
    query = start_foreach_batch(
        _compute_activity_increments(log), "update", table.merge, output_dir, interval
    )
    return StreamingJob([query], table.read)
