"""Test that packing preserves all tokens and uses about as few sequences as sequential best-fit decreasing."""

import bisect
import random
from collections import Counter

import numpy as np
import pytest

from shoptrail.concurrency import run_concurrently
from shoptrail.llm.packing import assemble_sequences, pack_best_fit, split_into_pieces
from shoptrail.llm.tokenizing import tokenize
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_documents

CAPACITY = 256
LENGTH_GENERATORS = {
    "skewed": lambda rng: min(int(rng.lognormvariate(4, 0.8)) + 1, CAPACITY),
    "uniform": lambda rng: rng.randint(1, CAPACITY),
    "a_third_alike": lambda rng: rng.choice(
        [100, rng.randint(1, 200), rng.randint(1, 50)]
    ),
    "single_tokens": lambda rng: 1,
    "just_over_a_third": lambda rng: CAPACITY // 3 + 1,
}


def generate_lengths(kind):
    rng = random.Random(4)
    return [LENGTH_GENERATORS[kind](rng) for _ in range(2_000)]


def create_chunks_df(spark, id_length_pairs):
    rows = [(doc_id, 0, length) for doc_id, length in id_length_pairs]
    return (
        create_corpus_df(spark, rows, "doc_id long, piece int, n long")
        .drop("length")
        .withColumnRenamed("n", "length")
    )


def count_best_fit_bins(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else CAPACITY
            )
            - length,
        )
    return len(remaining_capacities)


def validate_and_count_sequences(packed_df):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= CAPACITY and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def packed(spark):
    tasks = [
        lambda kind=kind: pack_best_fit(
            create_chunks_df(spark, enumerate(generate_lengths(kind))), CAPACITY
        )
        for kind in LENGTH_GENERATORS
    ]
    return dict(zip(LENGTH_GENERATORS, run_concurrently(spark, tasks)))


@pytest.mark.parametrize("kind", LENGTH_GENERATORS)
def test_packs_all_chunks_within_one_percent_of_sequential_best_fit(packed, kind):
    assert collect_sorted_rows(packed[kind].select("doc_id", "length")) == list(
        enumerate(generate_lengths(kind))
    )
    assert validate_and_count_sequences(packed[kind]) <= 1.01 * count_best_fit_bins(
        generate_lengths(kind)
    )


def test_packing_is_independent_of_row_order_and_partitioning(
    spark, packed, monkeypatch
):
    monkeypatch.setattr("shoptrail.operators.ranges.MIN_ROWS_PER_SUM", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repacked_df = pack_best_fit(
            create_chunks_df(
                spark, list(enumerate(generate_lengths("a_third_alike")))[::-1]
            ),
            CAPACITY,
        )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(
        packed["a_third_alike"]
    )


def test_assembled_sequences_match_input_tokens(spark, vocabulary, encode):
    rows = [*generate_documents(30), *EDGE_CASE_ROWS]
    packed_df = pack_best_fit(
        split_into_pieces(
            tokenize(create_corpus_df(spark, rows), vocabulary, end_id=0), CAPACITY
        ),
        CAPACITY,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df)

    actual_chunks = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    )
    assert actual_chunks == Counter(
        (doc_id, start // CAPACITY, start, *token_ids[start : start + CAPACITY])
        for doc_id, token_ids in ((row[0], [*encode(row[1]), 0]) for row in rows)
        for start in range(0, len(token_ids), CAPACITY)
    )


def test_document_at_exact_capacity_is_not_split(spark, vocabulary):
    tokens_df = tokenize(
        create_corpus_df(spark, [(1, "a a a", None, None), (2, "a a a a", None, None)]),
        vocabulary,
        end_id=0,
    )
    assert collect_sorted_rows(
        split_into_pieces(tokens_df, 4).select("doc_id", "piece", "length")
    ) == [(1, 0, 4), (2, 0, 4), (2, 1, 1)]


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        pack_best_fit(create_chunks_df(spark, []), CAPACITY)
        .select("sequence_id", "offset")
        .isEmpty()
    )
    with pytest.raises(Exception, match="length must be from 1 to 256"):
        pack_best_fit(create_chunks_df(spark, [(1, CAPACITY + 1)]), CAPACITY)
