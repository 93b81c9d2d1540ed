"""Test the optimizations for large, skewed inputs: salting, pushdown and partial aggregation."""

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import skew
from shoptrail.operators.activity import pair_activity
from shoptrail.operators.joins import join_profiles
from shoptrail.queries.catalog import QUERIES
from shoptrail.queries.features import PAIR_ACTIVITY_SQL
from shoptrail.sources.readers import read_table
from tests.helpers import (
    NO_BROADCAST,
    NO_COALESCING,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and another third have a null key."""
    bucket = F.col("id") % 3
    return spark.range(9_000).withColumn(
        "key", F.when(bucket == 0, 7).when(bucket == 1, F.col("id"))
    )


@pytest.fixture
def lookup(spark):
    return spark.range(4_000).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, facts, lookup, how):
    with settings(spark, NO_BROADCAST):
        salted_df = skew.salted_join(facts, lookup, ["key"], how, rows_per_piece=50)
        assert_same_rows(salted_df.toArrow(), facts.join(lookup, "key", how).toArrow())


def test_salting_distributes_hot_and_null_keys_across_partitions(spark, facts, lookup):
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        joined_df = skew.salted_join(facts, lookup, ["key"], "left", rows_per_piece=20)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_lookup_join_broadcasts_only_within_threshold(spark, facts, lookup):
    assert "_salt" not in get_physical_plan(skew.lookup_join(facts, lookup, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        assert "_salt" in get_physical_plan(skew.lookup_join(facts, lookup, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_small_fact_table_prefilters_large_lookup_with_semi_join(spark, lookup, how):
    small_facts_df = create_df(
        spark, [(1, 7), (2, 7), (3, None), (4, -1)], "id long, key long"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        joined_df = skew.lookup_join(small_facts_df, lookup, ["key"], how)
        assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            small_facts_df.join(lookup, "key", how).select(joined_df.columns)
        )


def test_join_profiles_avoids_many_to_many_row_explosion(spark):
    actions_df = spark.range(1_000).withColumn("user_id", F.lit(1))
    profiles_df = spark.range(5_000).select(
        F.lit(1).alias("user_id"), F.lit(2).alias("age_range")
    )
    assert collect_sorted_rows(
        join_profiles(actions_df, profiles_df).groupBy("n_profiles").count()
    ) == [(5_000, 1_000)]


@pytest.mark.parametrize(
    "broadcasts", [{}, NO_BROADCAST], ids=["few_pairs", "many_pairs"]
)
def test_pair_activity_scans_log_once_and_aggregates_only_requested_pairs(
    spark, awkward_dir, broadcasts
):
    log_df, pairs_df = (
        read_table(spark, awkward_dir, table) for table in ("user_log", "train_pairs")
    )
    with settings(spark, broadcasts | {"spark.sql.maxMetadataStringLength": 1_000}):
        activity_df = pair_activity(log_df, needed=pairs_df)
        plan = get_physical_plan(activity_df)
        assert plan.count("user_log.parquet") == 1 and plan.index(
            "Expand"
        ) < plan.index("LeftSemi")
        expected_sql = f"FROM ({PAIR_ACTIVITY_SQL}) SEMI JOIN train_pairs USING (user_id, merchant_id)"
        assert_same_rows(activity_df.toArrow(), run_sql(awkward_dir, expected_sql))


def test_aqe_skew_join_splits_hot_pair_when_requested_pairs_are_shuffled(spark):
    id_exprs = [
        "IF(id % 3 = 0, 0, id) AS user_id",
        "1L AS seller_id",
        "xxhash64(id) AS item_id",
        "id % 5 AS cat_id",
    ]
    log_df = spark.range(30_000, numPartitions=8).selectExpr(
        *id_exprs, "'1111' AS time_stamp", "0 AS action_type"
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        activity_df = pair_activity(
            log_df,
            needed=spark.range(2).selectExpr("id AS user_id", "1L AS merchant_id"),
        )
        assert [row[:5] for row in collect_sorted_rows(activity_df)] == [
            (0, 1, 10_000, 10_000, 5),
            (1, 1, 1, 1, 1),
        ]
        assert "skew=true" in get_physical_plan(activity_df)


@pytest.mark.parametrize("name", ["item_ranking", "assemble_features"])
def test_results_are_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, awkward_dir, name
):
    with settings(spark, NO_BROADCAST):
        result_df = QUERIES[name](spark, awkward_dir)
        expected_rows = collect_sorted_rows(result_df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert collect_sorted_rows(result_df) == expected_rows != []


def test_hot_items_prunes_columns_pushes_down_day_filter_and_avoids_global_sort(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_physical_plan(QUERIES["hot_items"](spark, sample_dir))
    assert "EqualTo(time_stamp,1111)" in plan
    assert "struct<item_id:bigint,time_stamp:string,action_type:int>" in plan
    assert (
        "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "name", ["daily_hot_items", "category_hot_items", "age_band_merchants"]
)
def test_per_group_leaderboards_apply_limit_before_shuffle(spark, sample_dir, name):
    limit_nodes = [
        line
        for line in get_physical_plan(QUERIES[name](spark, sample_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any("Partial" in line for line in limit_nodes)


@pytest.mark.parametrize(
    "name",
    [
        "first_actions",
        "fill_missing_days",
        "assemble_features",
        "merchant_activity",
        "merchant_buyer_shares",
    ],
)
def test_large_output_queries_avoid_single_partition_cross_joins_and_python_udfs(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not [
        node
        for node in ("SinglePartition", "Cartesian", "NestedLoop", "Python", "Arrow")
        if node in plan
    ]
