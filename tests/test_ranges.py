"""Test prefix sums over sampled range partitions against a pure-Python reference."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.ranges import with_exclusive_prefix_sum
from tests.helpers import get_physical_plan, collect_sorted_rows


def create_skewed_df(spark, n_rows):
    """Create a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN md5(string(id)) END AS key"
    return spark.range(n_rows).selectExpr(key_expr, "id", "id % 7 - 2 AS value")


@pytest.mark.parametrize("n_rows", [0, 100, 40_000])
def test_exclusive_prefix_sum_equals_sum_of_preceding_rows(spark, n_rows):
    rows = collect_sorted_rows(
        with_exclusive_prefix_sum(
            create_skewed_df(spark, n_rows), ["key", "id"], "value", "before"
        )
    )
    assert [row[-1] for row in rows] == list(
        accumulate((row[2] for row in rows), initial=0)
    )[:n_rows]


def test_hot_keys_are_evenly_partitioned_in_one_shuffle(spark):
    result_df = with_exclusive_prefix_sum(
        create_skewed_df(spark, 40_000), ["key", "id"], "value", "before"
    )
    partition_sizes = [
        size
        for _, size in result_df.groupBy(F.spark_partition_id())
        .agg(F.count("before"))
        .collect()
    ]
    assert (
        get_physical_plan(result_df).count("Exchange") == 1
        and max(partition_sizes) < 40_000 / 5
    )
