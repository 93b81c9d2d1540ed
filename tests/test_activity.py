"""Tests that activity aggregations over the full log run in tasks of bounded size."""

import re

import pytest

from shoptrail.operators import activity
from shoptrail.plans.estimates import approx_activity_quantiles
from shoptrail.queries import live
from shoptrail.sources.workspace import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows, write_tables

ROWS_PER_TASK = 300


@pytest.fixture
def tasks(spark, monkeypatch):
    """Patch ``ROWS_PER_TASK`` and return a task count above the session's default parallelism."""
    monkeypatch.setattr(activity, "ROWS_PER_TASK", ROWS_PER_TASK)
    return spark.sparkContext.defaultParallelism + 9


def create_skewed_log(spark, n_tasks, partitions=1):
    """Create a synthetic single-merchant log where user 0 has a third of the rows and all other users have two each."""
    log_df = spark.range(n_tasks * ROWS_PER_TASK, numPartitions=partitions).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 3 + 1) AS user_id",
        "1L AS seller_id",
        "id % 100 AS item_id",
        "id % 5 AS cat_id",
        "'1111' AS time_stamp",
        "CAST(id % 3 AS INT) AS action_type",
    )
    return materialize(log_df, "log")


@pytest.mark.parametrize("growth", [1, 2])
def test_quantiles_scale_partitions_with_log_size_and_shuffle_before_aggregating(
    spark, tasks, growth
):
    tasks *= growth
    quantiles_df = approx_activity_quantiles(create_skewed_log(spark, tasks))
    plan = get_physical_plan(quantiles_df)
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
    assert (
        re.findall(r"Exchange \w+\((?:user_id|direct).*, (\d+)\), ", plan)
        == [str(tasks)] * 3
    )
    assert plan.index("partial_percentile_approx") < plan.index("REBALANCE")
    total_logs = [
        row[1:] for row in collect_sorted_rows(quantiles_df) if row[0] == "total_logs"
    ]
    assert total_logs == [(cut, 2, tasks * 100 + 1) for cut in range(1, 32)]


def test_skewed_pair_counts_are_exact_across_partitions(spark, tasks):
    counts_df = activity.pair_activity(create_skewed_log(spark, tasks, partitions=4))
    hot_key_rows = tasks * 100
    other_pairs = [
        (user, 1, 2, 2, 2, 1, 0, 1, 1, 0) for user in range(1, hot_key_rows + 1)
    ]
    assert collect_sorted_rows(counts_df) == [
        (0, 1, hot_key_rows, 100, 5, 1, hot_key_rows, 0, 0, 0),
        *other_pairs,
    ]
    assert counts_df.rdd.getNumPartitions() == tasks


def test_skewed_merchant_counts_are_exact_across_partitions(spark, tasks):
    counts_df = activity.merchant_activity(
        create_skewed_log(spark, tasks, partitions=4)
    )
    rows_per_action = tasks * 100
    assert collect_sorted_rows(counts_df) == [
        (
            1,
            3 * rows_per_action,
            100,
            5,
            1,
            rows_per_action,
            rows_per_action,
            rows_per_action,
            0,
            rows_per_action + 1,
            rows_per_action,
        )
    ]
    assert counts_df.rdd.getNumPartitions() == tasks


def test_live_scoring_materializes_activity_in_bounded_partitions(
    spark, tasks, tmp_path, monkeypatch
):
    partition_counts = {}

    def materialize_spy(df, purpose):
        partition_counts[purpose] = df.rdd.getNumPartitions()
        return materialize(df, purpose)

    monkeypatch.setattr(live, "materialize", materialize_spy)
    tables = {
        "user_log": [
            (row, row % 10, row, 1, 1, 1, "1111", row % 2 * 2)
            for row in range(tasks * ROWS_PER_TASK)
        ],
        "train_pairs": [(user, user, 1, user % 2) for user in range(8)],
        "test_pairs": [(user, user, 1, None) for user in (8, 9)],
    }
    scores_df = live.stream_score_pairs(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(scores_df.select("user_id", "prob")) == [
        (8, 0.0),
        (9, 1.0),
    ]
    assert partition_counts["activity"] == tasks
