"""The eight count metrics that describe user activity at a merchant.

Three of them are distinct counts. Rows are first grouped by key and counted value, which distributes even a hot key
such as a crawler across all tasks, and those groups are then counted per key. Both steps use partial aggregation
before their shuffle, and the log is read once.

A task holds its groups in memory, and a file split of a few dozen megabytes produces ten million of them. A full log is
therefore first repartitioned to a fixed number of rows per partition, and every later step keeps that partition count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import CART, CLICK, FAVOURITE, PURCHASE
from shoptrail.functions.numbers import indicator_weight, sum_or_zero
from shoptrail.operators.filters import drop_null_rows
from shoptrail.operators.skew import fits_broadcast
from shoptrail.schemas import ACTIVITY_COLUMNS, PAIR_KEY_COLUMNS
from shoptrail.sources.workspace import materialize

# Distinct-count metrics, mapped to the log column they count.
DISTINCT_COUNTS = {
    "unique_item_ids": "item_id",
    "categories": "cat_id",
    "browse_days": "time_stamp",
}
# Row counts per action type. Like total_logs, they exclude rows with a null item_id.
ACTION_COUNTS = {
    "one_clicks": CLICK,
    "shopping_carts": CART,
    "purchase_times": PURCHASE,
    "favourite_times": FAVOURITE,
}
# Target number of rows per task when aggregating a full log.
ROWS_PER_TASK = 500_000


def pair_actions(log: DataFrame) -> DataFrame:
    """Rename ``seller_id`` to ``merchant_id`` to match the pair tables, and drop rows with a null pair key."""
    return drop_null_rows(
        log.withColumnRenamed("seller_id", "merchant_id"), PAIR_KEY_COLUMNS
    )


def _count_rows(count: str) -> Column:
    if count in ACTION_COUNTS:
        return F.count(
            F.when(F.col("action_type") == ACTION_COUNTS[count], F.col("item_id"))
        ).alias(count)
    return F.count("item_id").alias(count)


def _action_count_exprs() -> list[Column]:
    by_action = [
        F.count_if(F.col("action_type") == code).alias(name)
        for name, code in ACTION_COUNTS.items()
    ]
    return [F.count("*").alias("total_logs"), *by_action]


def _count_by_value(
    log: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count total and per-action rows by key and value, with one grouping set per column. Other columns are null."""
    return log.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    ).agg(*_action_count_exprs())


def _num_partitions(log: DataFrame) -> int:
    return max(
        math.ceil(log.count() / ROWS_PER_TASK),
        log.sparkSession.sparkContext.defaultParallelism,
    )


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in df.columns if name not in keys)
    )


def _count_partitioned(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_exprs: Sequence[Column],
    n_partitions: int,
) -> DataFrame:
    """Apply the additive ``agg_exprs`` to each key's ``_count_by_value`` counts, using ``n_partitions`` at every step.

    Each grouping includes the partitioning columns, so Spark adds no extra shuffle. Grouping sets would discard the
    known partitioning. Hot keys are salted first by input partition id, and then by value.
    """
    rows = log.select(
        *keys, *columns, "action_type", F.spark_partition_id().alias("_origin")
    )
    column_indices = F.lit(list(range(len(columns))))
    exploded = rows.repartition(n_partitions, *keys, "_origin").withColumn(
        "_turn", F.explode(column_indices)
    )
    masked = exploded.withColumns(
        {
            name: F.when(F.col("_turn") == i, F.col(name))
            for i, name in enumerate(columns)
        }
    )
    partial_counts = (
        masked.groupBy(*keys, *columns, "_origin")
        .agg(*_action_count_exprs())
        .drop("_origin")
    )

    salt = F.pmod(F.hash(*keys, *columns), F.lit(n_partitions))
    salted = partial_counts.withColumn("_piece", salt).repartitionById(
        n_partitions, "_piece"
    )
    counts_by_salt = (
        _sum_by(salted, *keys, *columns, "_piece")
        .groupBy(*keys, "_piece")
        .agg(*agg_exprs)
        .drop("_piece")
    )
    return _sum_by(counts_by_salt.repartition(n_partitions, *keys), *keys)


def _sum_partial_counts(count: str) -> Column:
    if count in DISTINCT_COUNTS:
        return F.count(DISTINCT_COUNTS[count]).alias(count)
    return F.sum(indicator_weight(F.col("item_id").isNotNull(), F.col(count))).alias(
        count
    )


def _filter_to_pairs(actions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the actions of the given pairs.

    Pair keys that are too large to broadcast are materialized first. Both sides of the join are then plain shuffles,
    which lets adaptive query execution split a skewed pair's actions across many tasks.
    """
    keys = pairs.select(*PAIR_KEY_COLUMNS).distinct()
    lookup = (
        F.broadcast(keys) if fits_broadcast(keys) else materialize(keys, "needed-pairs")
    )
    return actions.join(lookup, list(PAIR_KEY_COLUMNS), "left_semi")


def pair_activity(
    log: DataFrame,
    metrics: Sequence[str] = ACTIVITY_COLUMNS,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Compute the given metrics for every user-merchant pair in the log, or only for the ``needed`` pairs."""
    actions = (
        pair_actions(log)
        if needed is None
        else _filter_to_pairs(pair_actions(log), needed)
    )
    if not DISTINCT_COUNTS.keys() & set(metrics):
        return actions.groupBy(*PAIR_KEY_COLUMNS).agg(*map(_count_rows, metrics))
    columns = list(
        dict.fromkeys(DISTINCT_COUNTS.get(metric, "item_id") for metric in metrics)
    )
    agg_exprs = [_sum_partial_counts(metric) for metric in metrics]
    if needed is None:
        return _count_partitioned(
            actions, PAIR_KEY_COLUMNS, columns, agg_exprs, _num_partitions(log)
        )
    return (
        _count_by_value(actions, PAIR_KEY_COLUMNS, columns)
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(*agg_exprs)
    )


def merchant_activity(log: DataFrame) -> DataFrame:
    """Compute the eight metrics per merchant across all users, plus distinct ``visitors`` and ``buyers``."""
    columns = [*DISTINCT_COUNTS.values(), "user_id"]
    agg_exprs = [
        *map(_sum_partial_counts, ACTIVITY_COLUMNS),
        F.count("user_id").alias("visitors"),
        F.count(F.when(F.col("purchase_times") > 0, F.col("user_id"))).alias("buyers"),
    ]
    return _count_partitioned(
        drop_null_rows(log, ["seller_id"]),
        ["seller_id"],
        columns,
        agg_exprs,
        _num_partitions(log),
    )


def total_logs(log: DataFrame) -> DataFrame:
    """Count actions per user and merchant."""
    return pair_activity(log, ["total_logs"])


def unique_item_ids(log: DataFrame) -> DataFrame:
    """Count distinct items per user and merchant."""
    return pair_activity(log, ["unique_item_ids"])


def categories(log: DataFrame) -> DataFrame:
    """Count distinct categories per user and merchant."""
    return pair_activity(log, ["categories"])


def browse_days(log: DataFrame) -> DataFrame:
    """Count distinct active days per user and merchant."""
    return pair_activity(log, ["browse_days"])


def action_counts(log: DataFrame) -> DataFrame:
    """Count clicks, cart additions, purchases and favourites per user and merchant."""
    return pair_activity(log, list(ACTION_COUNTS))
