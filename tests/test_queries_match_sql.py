"""Test that every query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from shoptrail.queries.catalog import QUERIES, get_reference_sql
from tests.helpers import NO_BROADCAST, assert_same_rows, run_queries, run_sql, settings

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Run the selected queries on one dataset. Edge-case data runs without broadcast joins to cover large-input code paths."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with settings(spark, NO_BROADCAST if request.param == "awkward_dir" else {}):
        return data_dir, run_queries(
            spark,
            data_dir,
            [name for name in QUERIES_WITH_SQL if name in selected_queries],
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(data_dir, get_reference_sql(name)))
