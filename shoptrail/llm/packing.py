"""Best-fit packing of tokenised documents into training sequences, in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the sequences' gaps (remaining capacity), largest first, and
applies parenthesis matching: a gap opens and a piece closes. Each piece is thus matched to the smallest fitting gap not
used by a longer piece, with ties between equal-length pieces broken by rank. Matched rows are adjacent within a nesting
depth, and depth is a prefix sum, so each task processes only its own partition. Gaps are updated before the next round.

A gap has one slot for each time the longest pending piece fits into it, and each round opens only as many sequences as
a lower bound requires. A corpus takes about eight rounds, each materialised to shared storage.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.arrays import collection_literal, let
from shoptrail.llm.columns import row_struct
from shoptrail.llm.tokenizing import ID_BYTES, token_count
from shoptrail.operators.ranges import with_exclusive_prefix_sum
from shoptrail.sources.workspace import materialize

CAPACITY = 2048

_NEW_SEQUENCES_PER_TASK = 100_000


def split_into_pieces(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split the output of ``tokenize`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    """
    piece_bytes = capacity * ID_BYTES
    byte_positions = F.sequence(F.lit(1), F.length("ids"), F.lit(piece_bytes))
    chunks = let(
        F.col("ids"),
        lambda ids: F.transform(
            byte_positions, lambda pos: F.substring(ids, pos, piece_bytes)
        ),
    )
    pieces = tokens.select("doc_id", F.posexplode(chunks).alias("piece", "ids"))
    start = F.col("piece").cast("long") * capacity
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        token_count("ids").alias("length"),
        "ids",
    )


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and ``offset``. Pieces are contiguous within a sequence.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Every row is placed, including
    duplicates and rows with a null id. Equal-length pieces are ordered by a hash of the id, so reruns are reproducible.
    """
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("int")
    ).otherwise(F.raise_error(f"A piece's length must be from 1 to {capacity}"))
    with_ids = pieces.select(
        F.monotonically_increasing_id().alias("id"),
        length.alias("size"),
        F.xxhash64("doc_id", "piece").alias("rank"),
        row_struct(pieces).alias("row"),
    )
    staged = materialize(with_ids, "pieces", "zstd")

    # The state has one row per pending piece, and one per sequence with its remaining capacity.
    state = staged.select(F.lit(True).alias("is_piece"), "id", "size", "rank")
    placements = [
        staged.select(
            "id", F.col("id").alias("sequence_id"), F.col("id").alias("offset")
        ).limit(0)
    ]
    n_sequences = 0
    while True:
        piece_counts, gap_counts = _size_histograms(state, capacity)
        if not piece_counts.any():
            break
        n_new = _min_new_sequences(piece_counts, gap_counts)
        gap_counts[capacity] += n_new
        extended = _with_new_sequences(state, n_sequences, n_new, capacity)
        result = materialize(
            _apply_placements(
                _match_pieces_to_gaps(extended, piece_counts, gap_counts), capacity
            ),
            "packing-round",
        )
        n_sequences += n_new
        placements.append(
            result.filter(F.col("offset").isNotNull()).select(
                "id", "sequence_id", "offset"
            )
        )
        state = result.filter(F.col("offset").isNull()).select(state.columns)

    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        staged.join(reduce(DataFrame.union, placements), "id")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _size_histograms(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count pending pieces and gaps by size. Collects at most ``2 * capacity`` rows to the driver."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in state.groupBy("is_piece", "size").count().collect():
        counts[int(is_piece), size] = count
    return counts[1], counts[0]


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of additional sequences that any packing needs.

    Pieces of at least a given length fit only gaps of at least that length, which bounds both their total size and
    their count. Pieces over half the capacity cannot share a sequence, so they are placed first and shorter pieces
    then fill the remaining gaps.
    """

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity, lengths = len(piece_counts) - 1, np.flatnonzero(piece_counts)
    if 2 * lengths[-1] > capacity:
        lengths = lengths[2 * lengths > capacity]
    excess_tokens = suffix_sum((piece_counts - gap_counts) * np.arange(capacity + 1))[
        lengths
    ]
    n_gaps = suffix_sum(gap_counts)
    excess_pieces = suffix_sum(piece_counts)[lengths] - [
        n_gaps[length::length].sum() for length in lengths
    ]
    return int(
        max(
            0,
            *-(-excess_tokens // capacity),
            *-(-excess_pieces // (capacity // lengths)),
        )
    )


def _slots_per_gap(piece_counts: np.ndarray, gap_counts: np.ndarray) -> np.ndarray:
    """Return the number of pieces that a gap of each size can accept in this round.

    A gap too small for any piece gets no slots and is dropped from the state. Larger gaps get extra slots only when
    smaller gaps are insufficient, so the slot count never greatly exceeds the number of pieces and gaps.
    """
    min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]]
    sizes = np.arange(len(gap_counts))
    max_slots = sizes // max_length
    n_remaining = piece_counts.sum() - (
        np.cumsum(max_slots * gap_counts) - max_slots * gap_counts
    )
    return np.minimum(max_slots, -(-n_remaining // np.maximum(gap_counts, 1))).clip(
        min=1
    ) * (sizes >= min_length)


def _with_new_sequences(
    state: DataFrame, first_id: int, count: int, capacity: int
) -> DataFrame:
    ids = state.sparkSession.range(
        first_id, first_id + count, numPartitions=count // _NEW_SEQUENCES_PER_TASK + 1
    )
    return state.union(ids.select(F.lit(False), "id", F.lit(capacity), F.lit(0)))


def _match_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Add a ``gap`` column holding a sequence's own gap, a piece's matched gap, or null for an unmatched piece."""
    is_piece = F.col("is_piece")
    slots = _slots_per_gap(piece_counts, gap_counts)
    n_events = F.when(is_piece, 1).otherwise(
        F.get(collection_literal(slots.tolist(), "array<int>"), "size")
    )
    events = state.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), n_events)).alias("slot", "_")
    ).withColumns(
        {"largest_first": -F.col("size"), "step": F.when(is_piece, -1).otherwise(1)}
    )
    sort_cols = ["largest_first", "is_piece", "slot", "rank", "id"]
    with_depth = with_exclusive_prefix_sum(
        events,
        sort_cols,
        "step",
        "depth",
        n_rows=int(piece_counts.sum() + slots @ gap_counts),
    )

    # Slots and pieces alternate within a depth, so each window partition has at most two rows per size.
    depth_window = Window.partitionBy(F.col("depth") - is_piece.cast("int")).orderBy(
        "largest_first", "is_piece"
    )
    gap = F.struct("id", "size")
    matched = with_depth.withColumn(
        "gap", F.when(is_piece, F.lag(gap).over(depth_window)).otherwise(gap)
    )
    return matched.filter(F.col("slot") == 0).select(*state.columns, "gap")


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to matched pieces, and subtract their sizes from the gaps."""
    is_piece, size = F.col("is_piece"), F.col("size")
    # Each unmatched piece gets its own negative partition key, which cannot collide with a sequence id.
    sequence_window = Window.partitionBy(F.coalesce("gap.id", -1 - F.col("id")))
    ordered_window = sequence_window.orderBy(is_piece.desc(), size.desc(), "rank", "id")
    free_space = F.col("gap.size") - (
        F.sum(size).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
        - size
    )
    return matched.withColumn("room", free_space).select(
        "is_piece",
        "id",
        F.when(is_piece, size).otherwise(F.col("room").cast("int")).alias("size"),
        "rank",
        F.col("gap.id").alias("sequence_id"),
        F.when(is_piece, capacity - F.col("room")).alias("offset"),
    )
