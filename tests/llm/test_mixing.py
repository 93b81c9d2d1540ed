"""Test source mixing against a sequential reference implementation of weighted fair queuing."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.mixing import LONG_DOC_FRACTION, cycling_weights, plan_mix
from tests.helpers import (
    NO_BROADCAST,
    NO_COALESCING,
    create_df,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_documents,
    split_on_whitespace,
)

ROWS = [
    *generate_documents(600),
    *EDGE_CASE_ROWS,
    (700, "a source that runs dry", None, "tiny"),
    (701, "unweighted", None, "x"),
]
WEIGHTS = {
    "a": 1.0,
    "b": 2.0,
    "c": 0.5,
    "d": 3.0,
    "tiny": 5.0,
    None: 1.0,
    "absent": 9.0,
}
TOKEN_BUDGET = 40_000


def create_weights_df(spark, weights):
    return create_df(
        spark, [*weights.items(), ("x", math.nan)], "source string, weight double"
    )


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        create_corpus_df(spark, ROWS), create_weights_df(spark, WEIGHTS), TOKEN_BUDGET
    )


def build_three_epochs(shuffled_rows):
    """Yield a source's documents for three epochs. Long documents sort first or last in the epoch that hits the target."""
    end_offsets = list(accumulate(row.size for row in shuffled_rows))
    for epoch in range(3):
        sort_keys = {}
        for row, end_offset in zip(shuffled_rows, end_offsets):
            remaining_tokens = row.target - epoch * end_offsets[-1]
            if (
                0 <= remaining_tokens < end_offsets[-1]
                and row.size > row.target * LONG_DOC_FRACTION
            ):
                sort_keys[row.entry] = (
                    -row.size
                    if max(end_offset - row.size / 2, row.size) <= remaining_tokens
                    else row.size
                )
        yield from sorted(shuffled_rows, key=lambda row: sort_keys.get(row.entry, 0))


def test_schedule_matches_fair_queue_truncated_at_budget(mix):
    queue = (
        mix.queue.select("flow.source", "entry", "size", "target")
        .orderBy("words_before")
        .collect()
    )
    candidates = []
    for tie_breaker, source in enumerate(sorted(WEIGHTS, key=lambda name: name or "")):
        cumulative_size = 0
        for row in build_three_epochs(
            [row for row in queue if row.source == source and row.size]
        ):
            cumulative_size += row.size
            candidates.append(
                (cumulative_size / WEIGHTS[source], tie_breaker, row.entry, row.size)
            )
    expected, position = [], 0
    for *_, entry, size in sorted(candidates):
        if position + size > TOKEN_BUDGET:
            break
        expected.append((position, entry))
        position += size
    assert collect_sorted_rows(mix.schedule.select("position", "entry")) == expected


def test_sources_approximate_targets_and_exhausted_source_budget_is_redistributed(mix):
    report = mix.report().toPandas().fillna({"source": "null"})
    assert sorted(report["size"]) == sorted(
        len(split_on_whitespace(text)) for _, text, *_ in ROWS
    )
    assert (
        report.taken == report.copies * report["size"]
    ).all() and report.copies.max() == 3

    source_stats = report.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(
        TOKEN_BUDGET
    ) and source_stats.target.b == pytest.approx(2 * source_stats.target.a)
    assert (
        list(source_stats.target[["tiny", "null", "x"]])
        == list(source_stats.taken[["tiny", "null", "x"]])
        == [15, 18, 0]
    )
    assert (
        source_stats.taken >= source_stats.target - source_stats.longest
    ).all() and source_stats.taken.sum() <= TOKEN_BUDGET


def test_long_documents_do_not_cause_source_starvation(spark):
    sizes = {
        "books": [5_000] * 40 + [10] * 60,
        "essays": [400] + [10] * 11,
        "notes": [10] * 40,
    }
    rows = [
        (doc_id, "word " * n_words, None, source)
        for source in sizes
        for doc_id, n_words in enumerate(sizes[source])
    ]
    mix = plan_mix(
        create_corpus_df(spark, rows),
        create_weights_df(spark, dict.fromkeys(sizes, 1.0)),
        budget=1_500,
    )
    by_source = mix.report().toPandas().groupby("source")
    assert by_source.taken.sum().to_dict() == dict.fromkeys(sizes, 500)
    assert by_source.copies.agg(set).to_dict() == {
        "books": {0, 1},
        "essays": {0, 1},
        "notes": {1, 2},
    }


def test_mix_returns_input_rows_at_scheduled_positions(spark, mix):
    docs = create_corpus_df(spark, ROWS)
    assert mix.rows(docs).dtypes == docs.dtypes and set(
        collect_sorted_rows(mix.rows(docs))
    ) <= set(collect_sorted_rows(docs))
    mixed_rows = collect_sorted_rows(
        mix.rows(docs, position="position").select("position", "text")
    )
    position = 0
    for start, text in mixed_rows:
        assert start == position
        position += len(split_on_whitespace(text))
    assert len(mixed_rows) == mix.schedule.count()


def test_salting_distributes_hot_key_across_partitions(spark, monkeypatch):
    docs = create_corpus_df(
        spark,
        [
            *generate_documents(20),
            *EDGE_CASE_ROWS[:-1],
            *[(500, "again and again", None, "a")] * 2_000,
        ],
    )
    mix = plan_mix(docs, create_weights_df(spark, WEIGHTS))
    unsalted = collect_sorted_rows(mix.rows(docs, position="position"))
    monkeypatch.setattr("shoptrail.llm.mixing.ROWS_PER_PIECE", 20)
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        salted = collect_sorted_rows(
            mix.rows(docs, position="position").withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert Counter(row[:-1] for row in salted) == Counter(unsalted)
    assert max(Counter(row[-1] for row in salted).values()) < len(salted) / 4


def test_mix_depends_on_seed_but_not_on_row_order_or_partitioning(
    spark, mix, monkeypatch
):
    def collect_mix_report(rows, seed):
        replanned_mix = plan_mix(
            create_corpus_df(spark, rows),
            create_weights_df(spark, WEIGHTS),
            TOKEN_BUDGET,
            seed=seed,
        )
        return Counter(collect_sorted_rows(replanned_mix.report()))

    monkeypatch.setattr("shoptrail.operators.ranges.MIN_ROWS_PER_SUM", 1)
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_mix_report(ROWS[::-1], seed=0)
            == Counter(collect_sorted_rows(mix.report()))
            != collect_mix_report(ROWS, seed=1)
        )


def test_cycling_weights_orders_sources_by_code_point_with_nulls_last(spark):
    sources = ["Z", "a", "é", "\uffff", "\U0001f600", None]
    docs = create_corpus_df(
        spark, [(1, "text", None, source) for source in sources * 2]
    )
    assert dict(collect_sorted_rows(cycling_weights(docs))) == dict(
        zip(sources, [1, 2, 3, 1, 2, 3])
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no_rows", "no_words"])
def test_empty_or_blank_corpus_produces_empty_mix(spark, rows):
    docs = create_corpus_df(spark, rows)
    mix = plan_mix(docs, cycling_weights(docs))
    assert collect_sorted_rows(mix.report().select("size", "target", "taken")) == [
        (0, 0.0, 0)
    ] * len(rows)
    assert mix.rows(docs).isEmpty()
