"""Test that order-dependent operators match pure-Python references regardless of partitioning."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.operators.ordering import forward_fill, keep_first, number_rows
from shoptrail.operators.ranking import sort_descending
from tests.helpers import (
    NO_COALESCING,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

SERIES_SCHEMA = "row_id long, source string, a long, b string"


def forward_fill_reference(rows):
    last_by_source, filled_rows = {}, []
    for row_id, source, *values in sorted(rows):
        previous = last_by_source.get(source, [None, None])
        last_by_source[source] = [
            old if new is None else new for old, new in zip(previous, values)
        ]
        filled_rows.append((row_id, source, *last_by_source[source]))
    return filled_rows


@pytest.mark.parametrize("stored_positions", [False, True])
def test_forward_fill_propagates_values_across_empty_ranges(spark, stored_positions):
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice("xy"),
            row_id if rng.random() < 0.02 else None,
            "b" * rng.randrange(3) or None,
        )
        for row_id in rng.sample(range(-2_000, 2_000), 800)
    ]
    df = create_df(spark, rows, SERIES_SCHEMA).repartition(5)
    positions_df = df if stored_positions else None
    filled_df = forward_fill(
        df, ["a", "b"], within=["source"], positions=positions_df, min_rows_per_range=32
    )
    assert collect_sorted_rows(filled_df) == forward_fill_reference(rows)


def test_forward_fill_shuffles_once_for_dense_and_sparse_positions(spark):
    def build_filled_df(gap):
        df = spark.range(3_000).selectExpr(
            f"id * {gap} AS row_id", "id", "IF(id % 700 = 5, id, NULL) AS a"
        )
        return forward_fill(df, ["a"], min_rows_per_range=100).drop("row_id")

    dense_df = build_filled_df(1)
    sparse_df = build_filled_df(2**33)
    assert (
        get_physical_plan(dense_df).count(" Exchange ")
        == get_physical_plan(sparse_df).count(" Exchange ")
        == 1
    )
    assert (
        collect_sorted_rows(dense_df)
        == collect_sorted_rows(sparse_df)
        == [(i, None if i < 5 else i - (i - 5) % 700) for i in range(3_000)]
    )


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.none() | st.integers(0, 9), max_size=30
    )
)
def test_forward_fill_handles_arbitrary_int64_positions(spark, values):
    rows = [(position, "x", value, None) for position, value in values.items()]
    assert collect_sorted_rows(
        forward_fill(create_df(spark, rows, SERIES_SCHEMA), ["a", "b"])
    ) == forward_fill_reference(rows)


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_keep_first_preserves_nulls_in_first_row(spark, value_type):
    rows = [(9, 1, 23, 2), (4, 1, 23, None), (7, 12, 3, None)]
    log_df = create_df(spark, rows, "log_seq long, user_id long, item_id long, v int")
    deduplicated_df = keep_first(log_df.withColumn("v", F.col("v").cast(value_type)))
    assert collect_sorted_rows(deduplicated_df) == [
        (4, 1, 23, None, 2),
        (7, 12, 3, None, 1),
    ]


def test_rows_are_numbered_and_sorted_across_partitions(spark):
    df = (
        spark.range(1_000)
        .withColumn("score", (F.col("id") % 100 == 0).cast("int"))
        .repartition(7)
    )
    expected_ids = sorted(range(1_000), key=lambda key: (key % 100 != 0, key))
    with settings(spark, NO_COALESCING):
        numbered_df = number_rows(df, [F.desc("score"), "id"], "place")
        assert [
            row.id for row in sort_descending(df, "score", "id").collect()
        ] == expected_ids
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df.select("place", "id")) == list(
        enumerate(expected_ids, start=1)
    )
