"""An exact k-nearest-neighbour join that uses spatial partitioning to compare each point only with nearby cells.

1. Duplicates are pruned. Among identical points only the lowest ``k + 1`` row ids can be neighbours, and identical
   queries share one result, so a point that makes up a third of the table costs no more than any other.
2. Feature space is split into cells of a few thousand points, and Spark shuffles the points by cell.
3. Each query searches its own cell, which gives an upper bound on the distance to its true neighbours.
4. Each query probes the cells whose bounding boxes fall within that radius, and the closest matches are merged.

The broadcast tree is capped in size, so its cells grow on very large tables. Spark then hash-partitions each cell into
blocks of bounded size, and each task splits its block into small cells again.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.ml.cells import CellTree, PointBlock
from shoptrail.ml.vectors import to_matrix
from shoptrail.operators.reshape import union_all
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SIZE = 2_048
# Caps the size of the broadcast tree and of the sample used to choose its splits.
MAX_CELLS = 32_768
# Approximate maximum number of points that a task holds in memory.
POINTS_PER_BLOCK = 250_000
_SAMPLE_PER_CELL = 32

# Sorts and joins use a 128-bit hash of the feature array as their key, which is many times faster than the array.
_VECTOR_KEY = ["hash_a", "hash_b"]
_PROBE_SCHEMA = (
    "hash_a long, hash_b long, features array<double>, block long, reach double"
)
_MATCH_SCHEMA = "hash_a long, hash_b long, squared double, row_id long, label int, features array<double>"


def nearest_neighbours(
    points: DataFrame, k: int, of_label: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the points labelled ``of_label``, each with its ``k`` nearest other points as ``neighbours``.

    ``points`` has ``row_id``, ``label`` and ``features``. Each neighbour is a struct of its Euclidean ``distance``
    and those three columns. Neighbours are ranked by distance, then row id. Duplicate points count separately.
    """
    hashed = points.withColumns(
        {name: F.xxhash64(F.lit(name), "features") for name in _VECTOR_KEY}
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*_VECTOR_KEY, "label").orderBy("row_id")
    )
    candidates = materialize(
        hashed.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1),
        "candidates",
    )
    is_query = F.col("label") == of_label
    queries = candidates.filter(is_query & (F.col("copy") == 1)).select(
        *_VECTOR_KEY, "features"
    )

    distance_rank = F.row_number().over(
        Window.partitionBy(*_VECTOR_KEY).orderBy("squared", "row_id")
    )
    neighbour = F.struct(
        F.sqrt("squared").alias("distance"), "row_id", "label", "features"
    )
    nearest = (
        _search_cells(
            queries,
            candidates.select("row_id", "label", "features", "hash_a"),
            k + 1,
            cell_size,
        )
        .withColumn("place", distance_rank)
        .filter(F.col("place") <= k + 1)
        .groupBy(*_VECTOR_KEY)
        .agg(F.sort_array(F.collect_list(neighbour)).alias("neighbours"))
    )
    joined = lookup_join(
        hashed.filter(is_query), materialize(nearest, "neighbours"), _VECTOR_KEY
    )
    excluding_self = F.filter(
        "neighbours", lambda point: point["row_id"] != F.col("row_id")
    )
    return joined.select(
        *points.columns, F.slice(excluding_self, 1, k).alias("neighbours")
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, cell_size: int
) -> DataFrame:
    """Return each query's top ``k`` matches in every cell that could contain one of its ``k`` nearest candidates."""
    n_candidates = candidates.count()
    # Sampled splits produce uneven cells, and only those well above the target size are worth splitting again.
    search = partial(_search_blocks, k, 2 * cell_size)
    if n_candidates <= cell_size:
        block = F.lit(0).cast("long")
        probes = queries.withColumns({"block": block, "reach": F.lit(math.inf)})
        return _partition_by_block(
            candidates.withColumn("block", block), probes, 1
        ).mapInArrow(search, _MATCH_SCHEMA)

    sc = candidates.sparkSession.sparkContext
    n_cells = min(math.ceil(n_candidates / cell_size), MAX_CELLS)
    samples_per_cell = min(_SAMPLE_PER_CELL, cell_size // 2)
    sample = (
        candidates.select("features")
        .sample(n_cells * samples_per_cell / n_candidates, seed=0)
        .toArrow()
    )
    tree = CellTree.from_sample(
        to_matrix(sample["features"].combine_chunks()), samples_per_cell
    )
    # Broadcast variables do not serialize class definitions, so broadcast the tree's arrays instead of the object.
    tree_bc = sc.broadcast(vars(tree))

    @F.arrow_udf("long")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.array(CellTree(**tree_bc.value).locate(to_matrix(features)))

    points_with_cell = candidates.withColumn("cell", assign_cell("features"))
    tree_with_boxes_bc = sc.broadcast(
        vars(tree.with_boxes(*_bounding_boxes(points_with_cell)))
    )
    blocks_per_cell = math.ceil(n_candidates / n_cells / POINTS_PER_BLOCK)
    block = assign_cell("features") * blocks_per_cell + F.pmod(
        "hash_a", F.lit(blocks_per_cell)
    )
    n_partitions = min(
        n_cells * blocks_per_cell,
        max(sc.defaultParallelism, n_candidates // POINTS_PER_BLOCK),
    )
    points = candidates.withColumn("block", block)
    colocated = _partition_by_block(
        points, queries.withColumn("block", block), n_partitions
    )
    probes = colocated.mapInArrow(
        partial(_choose_blocks, tree_with_boxes_bc, blocks_per_cell, k, 2 * cell_size),
        _PROBE_SCHEMA,
    )
    return _partition_by_block(points, probes, n_partitions).mapInArrow(
        search, _MATCH_SCHEMA
    )


def _bounding_boxes(
    points_with_cell: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell ids, and the minimum and maximum coordinates of each cell's points."""
    extents = (
        points_with_cell.select("cell", F.posexplode("features").alias("axis", "value"))
        .groupBy("cell", "axis")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .toArrow()
        .sort_by([("cell", "ascending"), ("axis", "ascending")])
    )
    cells = np.unique(extents["cell"].to_numpy())
    return cells, *(
        extents[bound].to_numpy().reshape(len(cells), -1) for bound in ("low", "high")
    )


def _partition_by_block(
    points: DataFrame, queries: DataFrame, n_partitions: int
) -> DataFrame:
    """Partition by block, sorting each block's points by row id ahead of its queries, whose row id is null."""
    partitioned = union_all(points, queries).repartition(n_partitions, "block")
    return partitioned.sortWithinPartitions("block", F.asc_nulls_last("row_id"))


def _queries_with_points(
    batches: Iterator[pa.RecordBatch], cell_size: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, PointBlock]]:
    """Yield query batches from ``_partition_by_block`` output, each with its block's points and their spatial index.

    Only one block's points are held in memory at a time. Queries are streamed, so their number is not limited.
    """
    current_block = None
    point_batches = []
    indexed_points = None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_query = batch["row_id"].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            np.r_[True, (blocks[1:] != blocks[:-1]) | (is_query[1:] != is_query[:-1])]
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if blocks[start] != current_block:
                current_block = blocks[start]
                point_batches = []
                indexed_points = None
            if not is_query[start]:
                point_batches.append(batch[start:end])
            elif point_batches:
                if indexed_points is None:
                    points = pa.concat_batches(point_batches)
                    indexed_points = points, PointBlock(
                        to_matrix(points["features"]), cell_size
                    )
                yield batch[start:end], *indexed_points


def _choose_blocks(
    tree: Broadcast,
    blocks_per_cell: int,
    k: int,
    cell_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each query with the blocks of all cells within ``reach``, the k-th smallest squared distance in its block."""
    for queries, _, block_index in _queries_with_points(batches, cell_size):
        query_vectors = to_matrix(queries["features"])
        squared_radii = block_index.reach(query_vectors, k)
        query_idx, cell_ids = CellTree(**tree.value).cells_within(
            query_vectors, squared_radii
        )
        query_cols = {
            name: queries[name].take(query_idx) for name in (*_VECTOR_KEY, "features")
        }
        for offset in range(blocks_per_cell):
            yield pa.record_batch(
                query_cols
                | {
                    "block": cell_ids * blocks_per_cell + offset,
                    "reach": squared_radii[query_idx],
                }
            )


def _search_blocks(
    k: int, cell_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, points, block_index in _queries_with_points(batches, cell_size):
        for query_idx, point_idx, squared_dist in block_index.search(
            to_matrix(queries["features"]), k, queries["reach"].to_numpy()
        ):
            query_cols = {name: queries[name].take(query_idx) for name in _VECTOR_KEY}
            match_cols = {
                name: points[name].take(point_idx)
                for name in ("row_id", "label", "features")
            }
            yield pa.record_batch(query_cols | {"squared": squared_dist} | match_cols)
