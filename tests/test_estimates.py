"""Tests comparing sketch estimates with exact counts, on a log large enough to force approximation."""

import numpy as np
import pytest

from shoptrail.plans import estimates
from shoptrail.queries.features import MERCHANT_ACTIVITY_SQL, PAIR_ACTIVITY_SQL
from shoptrail.schemas import ACTIVITY_COLUMNS
from shoptrail.sources.readers import read_table
from tests import marketplaces
from tests.helpers import collect_sorted_rows, run_queries, run_sql, write_tables

QUERY_NAMES = [
    "approx_merchant_reach",
    "approx_active_users",
    "approx_hot_items",
    "approx_activity_quantiles",
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    rng, n = np.random.default_rng(5), 120_000
    users = np.where(rng.random(n) < 0.3, rng.zipf(1.4, n), rng.integers(0, 90_000, n))
    items = np.where(rng.random(n) < 0.5, rng.zipf(1.3, n), rng.integers(0, 10**9, n))
    columns = (
        users,
        items,
        items % 40,
        rng.zipf(1.8, n) % 300,
        items % 9,
        rng.choice(["0511", "1110", "1111"], n),
    )
    regular_rows = zip(
        *(column.tolist() for column in (*columns, rng.integers(0, 4, n)))
    )
    edge_case_rows = [
        row[1:]
        for row in marketplaces.generate_edge_case_tables()["user_log"]
        if row[-1] != 2**31 - 1
    ]
    log_rows = [
        (position, *row)
        for position, row in enumerate([*regular_rows, *edge_case_rows])
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), {"user_log": log_rows})


@pytest.fixture(scope="module")
def results(spark, busy_dir):
    return run_queries(spark, busy_dir, QUERY_NAMES)


def assert_within_tolerance(estimate, exact):
    assert (estimate == 0) == (exact == 0)
    assert abs(estimate - exact) <= max(0.03 * exact, 2)


def test_merchant_reach_is_within_tolerance(results, busy_dir):
    row_counts_sql = (
        "SELECT seller_id, count(*) AS n_rows FROM user_log GROUP BY seller_id"
    )
    exact_sql = f"SELECT seller_id, n_rows, visitors, buyers FROM ({MERCHANT_ACTIVITY_SQL}) NATURAL JOIN ({row_counts_sql})"
    reach = collect_sorted_rows(results["approx_merchant_reach"].result())
    for estimated, exact in zip(
        reach, collect_sorted_rows(run_sql(busy_dir, exact_sql)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert_within_tolerance(estimated[2], exact[2])
        assert_within_tolerance(estimated[3], exact[3])


def test_distinct_active_users_per_period_are_within_tolerance(results, busy_dir):
    exact_sql = """
        SELECT level, period, count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (action_type = 2)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS level, unnest([time_stamp, time_stamp[:2], 'all']) AS period
              FROM user_log WHERE user_id IS NOT NULL AND regexp_full_match(time_stamp, '[0-9]{4}'))
        GROUP BY level, period
    """
    periods = collect_sorted_rows(results["approx_active_users"].result())
    for estimated, exact in zip(
        periods, collect_sorted_rows(run_sql(busy_dir, exact_sql)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert_within_tolerance(estimated[3], exact[3])
        assert_within_tolerance(estimated[4], exact[4])


@pytest.mark.parametrize("min_share", [0.001, 0.05])
def test_finds_all_hot_items_within_error_bound(spark, busy_dir, min_share):
    exact_sql = """
        SELECT item_id, sum(action_type)::BIGINT FROM user_log
        WHERE action_type > 0 AND item_id IS NOT NULL GROUP BY item_id
    """
    exact_scores = dict(collect_sorted_rows(run_sql(busy_dir, exact_sql)))
    threshold = min_share * sum(exact_scores.values())
    hot_items = collect_sorted_rows(
        estimates.approx_hot_items(read_table(spark, busy_dir, "user_log"), min_share)
    )

    assert (
        {item for item, _, _ in hot_items}
        >= {item for item, score in exact_scores.items() if score >= threshold}
        != set()
    )
    for item, score, total in hot_items:
        assert total == sum(exact_scores.values())
        assert (
            exact_scores[item] >= threshold / 2
            and abs(score - exact_scores[item]) <= threshold / 4
        )


def test_activity_quantiles_are_within_rank_error(results, busy_dir):
    pairs = run_sql(busy_dir, PAIR_ACTIVITY_SQL).to_pandas()
    quantiles = collect_sorted_rows(results["approx_activity_quantiles"].result())
    assert [row[:2] for row in quantiles] == [
        (feature, cut) for feature in sorted(ACTIVITY_COLUMNS) for cut in range(1, 32)
    ]
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[2]))
    for feature, cut, threshold, n in quantiles:
        assert n == len(pairs) and (pairs[feature] == threshold).any()
        assert (pairs[feature] < threshold).mean() <= cut / 32 + 0.001
        assert (pairs[feature] <= threshold).mean() >= cut / 32 - 0.001


def test_empty_log_returns_no_estimates(spark, empty_dir):
    assert [
        len(future.result())
        for future in run_queries(spark, empty_dir, QUERY_NAMES).values()
    ] == [0, 0, 0, 0]
