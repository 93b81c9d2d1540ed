"""Test the nearest-neighbour join against a brute-force search."""

import numpy as np
import pytest

from shoptrail.ml import cells
from shoptrail.ml.neighbours import nearest_neighbours
from tests.helpers import create_points_df, settings


def lattice(rng):
    """Generate small count vectors with many ties: a third are identical and two are extreme, crawler-like outliers."""
    matrix = rng.poisson(1.2, (1_500, 10)).astype(float)
    matrix[::3] = matrix[0]
    matrix[[1, 2], 2] = [3e12, 3e12 + 1]
    return matrix


def clusters(rng):
    return rng.normal(size=(1_200, 4)) * rng.choice(
        [0.01, 1, 50], (1_200, 1)
    ) + rng.choice([0, 1e6], (1_200, 1))


def assert_exact_neighbours(spark, make_points, cell_size):
    rng = np.random.default_rng(6)
    matrix = make_points(rng)
    row_ids = rng.permutation(len(matrix)) * 2**40 - 2**45
    labels = rng.random(len(matrix)) < 0.3
    labels[:3] = True
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        result = nearest_neighbours(
            create_points_df(spark, row_ids, labels, matrix), 10, 1, cell_size
        ).toArrow()

    neighbours_by_id = dict(
        zip(result["row_id"].to_pylist(), result["neighbours"].to_pylist())
    )
    assert len(result) == len(neighbours_by_id) == labels.sum()
    for index in np.flatnonzero(labels):
        distances = np.sqrt(np.square(matrix - matrix[index]).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((row_ids, distances))[:11] if i != index
        ][:10]
        expected = [
            (distances[i], row_ids[i], labels[i], list(matrix[i]))
            for i in nearest_indices
        ]
        assert [
            tuple(point.values()) for point in neighbours_by_id[row_ids[index]]
        ] == expected


@pytest.mark.parametrize(
    ("make_points", "cell_size"),
    [(lattice, 64), (lattice, 8), (lattice, 5_000), (clusters, 100)],
)
def test_neighbours_are_exact_for_any_cell_size(spark, make_points, cell_size):
    assert_exact_neighbours(spark, make_points, cell_size)


@pytest.mark.parametrize(
    ("make_points", "points_per_block"), [(lattice, 150), (clusters, 5_000)]
)
def test_neighbours_are_exact_when_max_cells_is_exceeded(
    spark, monkeypatch, make_points, points_per_block
):
    monkeypatch.setattr("shoptrail.ml.neighbours.MAX_CELLS", 2)
    monkeypatch.setattr("shoptrail.ml.neighbours.POINTS_PER_BLOCK", points_per_block)
    assert_exact_neighbours(spark, make_points, cell_size=16)


def test_large_block_search_uses_small_cells_and_prunes_most_comparisons(monkeypatch):
    search_sizes = []
    original_nearest_in_cell = cells.nearest_in_cell

    def nearest_in_cell_spy(queries, points, *limits):
        search_sizes.append((len(queries), len(points)))
        return original_nearest_in_cell(queries, points, *limits)

    points = np.random.default_rng(7).random((5_000, 2))
    block = cells.PointBlock(points, cell_size=50)
    search_radii = block.reach(points, 3)
    monkeypatch.setattr(cells, "nearest_in_cell", nearest_in_cell_spy)
    assert sum(
        len(query) for query, _, _ in block.search(points, 3, search_radii)
    ) >= 3 * len(points)
    assert (
        max(size for _, size in search_sizes) <= 50
        and np.prod(search_sizes, axis=1).sum() < len(points) ** 2 / 50
    )


def test_returns_all_other_points_when_fewer_than_k(spark):
    points_df = create_points_df(spark, [1, 2, 3], [1, 0, 0], [[0, 0], [3, 4], [0, 0]])
    neighbours_df = nearest_neighbours(points_df, 5, 1)
    assert neighbours_df.select("neighbours.row_id", "neighbours.distance").first() == (
        [3, 2],
        [0, 5],
    )
    assert (
        nearest_neighbours(points_df.filter("label = 1"), 5, 1).first()["neighbours"]
        == []
    )
