"""Test histograms and correlations on degenerate columns and numerical edge cases."""

import numpy as np
import pandas as pd
import pytest

from shoptrail.operators.correlation import correlation_matrix
from shoptrail.operators.statistics import compute_histogram
from tests.helpers import create_df, collect_sorted_rows


def test_histogram_assigns_edge_values_to_upper_bin_and_maximum_to_last_bin(spark):
    df = create_df(spark, [(v,) for v in (0, 2, 3, 6, 9, 9, None)], "v long")
    assert collect_sorted_rows(compute_histogram(df, "v", bins=3)) == [
        (0, 0.0, 3.0, 2),
        (1, 3.0, 6.0, 1),
        (2, 6.0, 9.0, 3),
    ]


def test_histogram_expands_range_for_constant_column(spark):
    df = create_df(spark, [(5,), (5,)], "v long")
    assert collect_sorted_rows(compute_histogram(df, "v", bins=2)) == [
        (0, 4.5, 5.0, 0),
        (1, 5.0, 5.5, 2),
    ]
    assert [n for *_, n in collect_sorted_rows(compute_histogram(df, "v"))] == [
        0,
        0,
        0,
        0,
        2,
        0,
        0,
        0,
        0,
    ]


def test_correlation_drops_nulls_pairwise_and_is_stable_with_large_offsets(spark):
    rng = np.random.default_rng(4)
    reference = pd.DataFrame({"id": np.arange(400.0), "constant": 0.1, "blank": np.nan})
    reference["noisy"] = (reference["id"] + rng.normal(0, 90, 400)).mask(
        rng.random(400) < 0.3
    )
    reference["flat_where_noisy"] = np.where(
        reference["noisy"].isna(), reference["id"], 3
    )
    rows = [
        (2**62 + int(i), c, None, None if np.isnan(n) else n, int(f))
        for i, c, _, n, f in reference.to_numpy()
    ]
    df = create_df(
        spark,
        rows,
        "id long, constant double, blank int, noisy double, flat_where_noisy int",
    )

    actual = collect_sorted_rows(
        correlation_matrix(df.repartitionByRange(5, "id"), df.columns)
    )
    expected = reference.corr()
    assert len(actual) == 25
    for a, b, n, r in actual:
        assert n == (reference[a].notna() & reference[b].notna()).sum()
        assert r == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-12)
        )


def test_correlation_handles_full_int64_range(spark):
    df = create_df(
        spark, [(-(2**63), 2), (2**63 - 1, 0), (2**63 - 1, 0), (0, 1)], "a long, b int"
    )
    assert [
        r for *_, r in collect_sorted_rows(correlation_matrix(df, ["a", "b"]))
    ] == pytest.approx([1, -1, -1, 1])
