"""Partitioning of feature space into balanced k-d tree cells, and nearest-neighbour search within a task."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative floating-point tolerance, so that distance bounds never prune a true neighbour.
_SLACK = 1e-12
# Number of pairwise distances that a task holds in memory at a time.
_DISTANCES_PER_BLOCK = 2**16


@dataclass(frozen=True)
class CellTree:
    """A k-d tree that stores splits but no points. Each leaf is a cell, identified by its node index.

    An internal node routes a point to ``child[node]``, or to ``child[node] + 1`` if the point's ``axis`` coordinate
    exceeds ``cut``. A leaf has child 0. ``low`` and ``high`` are the corners of each node's bounding box.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def from_sample(cls, sample: np.ndarray, cell_size: int) -> "CellTree":
        """Build a tree by repeatedly splitting the sample near the median of the axis with the largest spread.

        Splitting stops when a cell has at most ``cell_size`` points or all of its points are identical.
        """
        subsets, nodes = [sample], []
        while len(nodes) < len(subsets):
            subset, subsets[len(nodes)] = subsets[len(nodes)], None
            if len(subset) <= cell_size or (subset == subset[0]).all():
                nodes.append((0, 0.0, 0))
                continue
            axis = np.argmax(np.abs(subset - np.median(subset, axis=0)).mean(axis=0))
            values, counts = np.unique(subset[:, axis], return_counts=True)
            threshold = values[
                np.argmin(np.abs(np.cumsum(counts[:-1]) - len(subset) / 2))
            ]
            nodes.append((axis, threshold, len(subsets)))
            subsets += [
                subset[subset[:, axis] <= threshold],
                subset[subset[:, axis] > threshold],
            ]
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell ID of each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while (active_idx := np.flatnonzero(self.child[nodes])).size:
            parents = nodes[active_idx]
            nodes[active_idx] = self.child[parents] + (
                points[active_idx, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def with_boxes(
        self, cells: np.ndarray, cell_low: np.ndarray, cell_high: np.ndarray
    ) -> "CellTree":
        """Return a copy with the given cell bounding boxes, propagated up to the internal nodes."""
        low = np.full((len(self.child), cell_low.shape[1]), np.inf)
        high = -low
        low[cells], high[cells] = cell_low, cell_high
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def cells_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, cell) pairs where the cell's bounding box intersects the point's search radius."""
        matches = []
        index = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        while index.size:
            box_offset = points[index] - np.clip(
                points[index], self.low[nodes], self.high[nodes]
            )
            in_range = np.square(box_offset).sum(axis=1) <= squared_radius[index] * (
                1 + _SLACK
            )
            is_leaf = self.child[nodes] == 0
            matches.append((index[in_range & is_leaf], nodes[in_range & is_leaf]))
            index = index[in_range & ~is_leaf]
            children = self.child[nodes[in_range & ~is_leaf]]
            index = np.concatenate([index, index])
            nodes = np.concatenate([children, children + 1])
        indexes, cells = zip(*matches)
        return np.concatenate(indexes), np.concatenate(cells)


class PointBlock:
    """A task's in-memory block of points, subdivided into cells of ``cell_size`` to bound the cost of each search."""

    def __init__(self, points: np.ndarray, cell_size: int):
        tree = CellTree.from_sample(points, cell_size)
        self._points = points
        self._members = _group_by_key(np.arange(len(points)), tree.locate(points))
        corners = (
            np.array([agg(points[idx], axis=0) for idx in self._members.values()])
            for agg in (np.min, np.max)
        )
        self._tree = tree.with_boxes(np.array(list(self._members)), *corners)

    def reach(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a squared radius per query that contains at least ``k`` points, or infinity if the block has fewer."""
        reach = np.full(len(queries), np.inf)
        if len(self._points) >= k:
            for cell, idx in _group_by_key(
                np.arange(len(queries)), self._tree.locate(queries)
            ).items():
                candidates = np.union1d(self._members[cell], np.arange(k))
                reach[idx] = nearest_in_cell(
                    queries[idx], self._points[candidates], k, reach[idx]
                )[2][k - 1 :: k]
        return reach

    def search(
        self, queries: np.ndarray, k: int, reach: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the ``nearest_in_cell`` result for each cell within the squared radius ``reach`` of any query."""
        for cell, idx in _group_by_key(
            *self._tree.cells_within(queries, reach)
        ).items():
            members = self._members[cell]
            query_idx, point_idx, squared_dist = nearest_in_cell(
                queries[idx], self._points[members], k, reach[idx]
            )
            yield idx[query_idx], members[point_idx], squared_dist


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))


def nearest_in_cell(
    queries: np.ndarray, points: np.ndarray, k: int, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest neighbours within the squared radius ``reach``.

    Returns (query index, point index, squared distance) arrays, sorted by query, distance and point. Matrix products
    give lower and upper bounds on all distances, so exact distances are only computed for the few unpruned candidates.
    """
    centre = np.median(points, axis=0)
    centred_queries = queries - centre
    centred_points = points - centre
    lhs = np.column_stack(
        [centred_queries, np.square(centred_queries).sum(axis=1), np.ones(len(queries))]
    )
    norms = np.stack([np.ones(len(points)), np.square(centred_points).sum(axis=1)])
    rhs_lower, rhs_upper = (
        np.vstack([-2 * centred_points.T, norms * (1 + eps)])
        for eps in (-_SLACK, _SLACK)
    )

    candidates = []
    block_size = max(_DISTANCES_PER_BLOCK // len(points), 1)
    for start in range(0, len(queries), block_size):
        block = lhs[start : start + block_size]
        limit = reach[start : start + block_size]
        if len(points) > k:
            limit = np.minimum(
                limit, np.partition(block @ rhs_upper, k - 1, axis=1)[:, k - 1]
            )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(block @ rhs_lower <= limit[:, None]), len(points)
        )
        candidates.append((query_idx + start, point_idx))

    query_idx, point_idx = map(np.concatenate, zip(*candidates))
    squared_dist = np.square(queries[query_idx] - points[point_idx]).sum(axis=1)
    order = np.lexsort((point_idx, squared_dist, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], point_idx[top_k], squared_dist[top_k]
