"""Near-duplicate detection with b-bit MinHash: LSH candidate generation, signature filtering and exact verification.

The clusters match those from comparing all pairs in every bucket, but the pairs are never materialised. Documents are
compared in tiles of bounded size, and each tile emits only a spanning forest of its duplicate edges.

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the most central document it shares a bucket with, and with others assigned to the same
   centre. This connects a cluster of near duplicates, however large, at a cost linear in its size.
3. Split buckets that still span multiple components into blocks and compare the blocks pairwise, so no edge is missed.
4. Where that would need too many comparisons (e.g. thousands of pages sharing a template), first rebucket the members
   by their rarest shingles. This prefix filtering never separates a duplicate pair.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import CHUNK_ROWS, iter_chunks, to_binary
from shoptrail.llm.columns import select_id_and_text, row_struct
from shoptrail.llm.components import connected_components
from shoptrail.llm.minhash import MinHash
from shoptrail.llm.tiles import (
    family_seats,
    neighbourhoods,
    assign_tiles,
    rarest_shingles,
    unsettled,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.workspace import materialize

# Buckets with more blocks than this outside their largest component go through step 4.
MAX_MINOR_BLOCKS = 8
# Maximum number of ids to broadcast when looking up candidate texts. Above this, the corpus is shuffled once.
MAX_BROADCAST_IDS = 2_000_000

_SKETCHES = (
    "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>"
)
_SHINGLES = "doc_id long, n_shingles long, bucket long"
_SEATS = "tile long, doc_id long, component long, signature binary"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null texts and texts
    without words never match. Rows that share an id are treated as one document with the edges of all their texts.
    A row with a null id never matches, has a null component and is kept.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _compute_sketches(minhash, batches), _SKETCHES
        ),
        "sketches",
    )
    eligible = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())

    duplicates = _find_identical_shingle_sets(eligible)
    deduplicated = eligible.join(
        duplicates, ["doc_id", "digest"], "left_anti"
    ).dropDuplicates(["doc_id", "digest"])
    deduplicated = materialize(deduplicated.drop("digest"), "distinct-sketches")
    neighbours = neighbourhoods(
        deduplicated.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
    )
    candidate_texts = _prepare_candidate_texts(neighbours, texts)

    def find_edges(assignments: DataFrame) -> DataFrame:
        return _find_duplicate_edges(
            assignments.join(deduplicated.select("doc_id", "signature"), "doc_id"),
            candidate_texts,
            minhash,
        )

    initial_components = connected_components(find_edges(family_seats(neighbours)))
    cross_edges = find_edges(
        _assign_remaining_candidates(
            neighbours, initial_components, candidate_texts, minhash
        )
    )
    edges = cross_edges.union(initial_components).union(
        duplicates.select("doc_id", "original")
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")

    component = F.coalesce("component", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all input columns and one row per non-null id."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("long"), row_struct(docs).alias("row"))
    rows_with_id = rows.filter(F.col("doc_id").isNotNull())
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    deduplicated = (
        rows_with_id.withColumn("place", row_num)
        .filter(F.col("place") == 1)
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a lower-id document. ``original`` holds the lowest such id."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("size")
    )
    duplicate_groups = materialize(
        groups.filter(F.col("size") > 1).drop("size"), "repeated-sets"
    )
    members = lookup_join(
        sketches.select("doc_id", "digest"), duplicate_groups, ["digest"]
    )
    return materialize(
        members.filter(F.col("doc_id") != F.col("original")), "equal-sets"
    )


def _assign_remaining_candidates(
    neighbours: DataFrame, components: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return tile assignments covering every candidate pair that could still merge two components."""
    members = unsettled(neighbours, components)
    is_oversized = F.col("n_minor") > MAX_MINOR_BLOCKS
    if members.filter(is_oversized).isEmpty():
        return assign_tiles(members)
    texts_to_rebucket = _lookup_texts(members.filter(is_oversized), texts)
    shingles = materialize(
        texts_to_rebucket.mapInArrow(
            lambda batches: _explode_shingles(minhash, batches), _SHINGLES
        ),
        "shingles",
    )
    rebucketed = unsettled(
        neighbourhoods(rarest_shingles(shingles, minhash.threshold)), components
    )
    return assign_tiles(members.filter(~is_oversized).union(rebucketed))


def _prepare_candidate_texts(neighbours: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the text lookup table for steps 2 to 4.

    If there are too many candidates to broadcast, materialise their texts to avoid shuffling the corpus at each step.
    """
    (n_candidates,) = neighbours.agg(F.approx_count_distinct("doc_id")).first()
    return (
        texts
        if n_candidates <= MAX_BROADCAST_IDS
        else materialize(_lookup_texts(neighbours, texts), "candidate-texts")
    )


def _lookup_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    ids = df.select("doc_id")
    return texts.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    ).distinct()


def _find_duplicate_edges(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all components that have a duplicate pair within a tile.

    Texts are fetched only for documents that pass the signature filter.
    """

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile")

    candidates = materialize(
        partition_by_tile(assignments).mapInArrow(
            lambda batches: _filter_candidates(minhash, batches), _SEATS
        ),
        "candidates",
    )
    with_texts = partition_by_tile(
        candidates.join(_lookup_texts(candidates, texts), "doc_id")
    )
    return materialize(
        with_texts.mapInArrow(
            lambda batches: _verify_candidates(minhash, batches), "a long, b long"
        ),
        "links",
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        sets = minhash.shingle_sets(chunk["text"])
        minima = minhash.minima(sets)
        signatures = minhash.signatures(minima)
        buckets = minhash.buckets(minima)
        offsets = np.arange(len(sets) + 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "signature": to_binary(
                    signatures.ravel(), offsets * signatures.shape[1]
                ),
                "buckets": pa.ListArray.from_arrays(
                    offsets * buckets.shape[1], buckets.ravel()
                ),
            }
        )


def _explode_shingles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        sets = minhash.shingle_sets(chunk["text"])
        sizes = [len(shingles) for shingles in sets]
        columns = (
            np.repeat(chunk["doc_id"], sizes),
            np.repeat(sizes, sizes),
            np.concatenate(sets).view(np.int64),
        )
        yield pa.record_batch(list(columns), ["doc_id", "n_shingles", "bucket"])


def _iter_tile_assignments(
    batch: pa.RecordBatch, *extra_columns: Iterable
) -> Iterator[tuple]:
    names = ("tile", "doc_id", "component", "signature")
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names),
        *extra_columns,
    )


def _iter_tile_candidates(
    minhash: MinHash, assignments: Iterable[tuple]
) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Yield each tile's rows, their components, and a mask of cross-component pairs that pass the signature filter."""
    for _, group in groupby(assignments, key=itemgetter(0)):
        tile = list(group)
        _, _, components, signatures, *_ = zip(*tile)
        components = np.array(components)
        estimates = minhash.estimates(
            np.frombuffer(b"".join(signatures), np.uint8).reshape(len(tile), -1)
        )
        yield tile, components, (estimates >= minhash.lowest_estimate) & (
            components[:, None] != components
        )


def _to_record_batches(
    rows: Iterable[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for _, chunk in groupby(
        enumerate(rows), key=lambda indexed_row: indexed_row[0] // CHUNK_ROWS
    ):
        yield pa.record_batch(list(zip(*(row for _, row in chunk))), names)


def _filter_candidates(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = _iter_tile_candidates(
        minhash, (row for batch in batches for row in _iter_tile_assignments(batch))
    )
    candidates = (
        tile[i]
        for tile, _, is_candidate in tiles
        for i in np.flatnonzero(is_candidate.any(axis=1))
    )
    return _to_record_batches(candidates, ["tile", "doc_id", "component", "signature"])


def _verify_candidates(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        chunks = iter_chunks(batches, "text")
        rows = (
            row
            for chunk in chunks
            for row in _iter_tile_assignments(
                chunk, minhash.shingle_sets(chunk["text"])
            )
        )
        for tile, components, is_candidate in _iter_tile_candidates(minhash, rows):
            adjacency = is_candidate & minhash.reach_threshold(
                [row[-1] for row in tile]
            )
            yield from _component_star_edges(adjacency, components)

    return _to_record_batches(iter_edges(), ["a", "b"])


def _component_star_edges(
    adjacency: np.ndarray, labels: np.ndarray
) -> set[tuple[int, int]]:
    """Return edges connecting each label to the minimum label reachable in a symmetric adjacency matrix."""
    min_labels = labels
    while True:
        propagated = np.where(adjacency, min_labels, min_labels[:, None]).min(axis=1)
        if (propagated == min_labels).all():
            return {
                (a, b) for a, b in zip(min_labels.tolist(), labels.tolist()) if a != b
            }
        min_labels = propagated
