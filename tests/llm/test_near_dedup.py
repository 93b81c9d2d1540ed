"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import near_dedup, tiles
from shoptrail.llm.components import connected_components
from shoptrail.llm.minhash import MinHash
from shoptrail.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import NO_BROADCAST, create_df, collect_sorted_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_documents,
    apply_random_edits,
    generate_text,
)

STRICT_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def build_shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def compute_expected_components(edges):
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(rows, minhash):
    shingle_sets = [
        (doc_id, build_shingle_set(text, minhash.shingle_words))
        for doc_id, text, *_ in rows
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    threshold_pct = round(100 * minhash.threshold)
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(candidates, 2)
    )
    components = compute_expected_components(
        (a, b)
        for a, b, n_shared, total in pairs
        if 100 * n_shared >= threshold_pct * (total - n_shared)
    )
    return Counter(
        (i, len(shingles), components.get(i, i), components.get(i, i) == i)
        for i, shingles in shingle_sets
    )


def generate_near_duplicate_corpus():
    """Generate near-threshold clusters, an edit chain, below-threshold boilerplate, exact duplicates and edge cases."""
    rng = random.Random(5)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        base_text,
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(120)),
        *chain,
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(6, 14))}" for _ in range(60)
    ]
    for original in (generate_text(rng, 100) for _ in range(30)):
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(3)
        ]
    texts += [
        "Short text",
        "short\tTEXT ",
        "short",
        "É",
        "é",
        *[generate_text(rng, 30)] * 80,
    ]
    ids = rng.sample(range(1_000, 5_000), len(texts))
    return [
        *generate_documents(40),
        *((doc_id, text, None, None) for doc_id, text in zip(ids, texts)),
        *EDGE_CASE_ROWS,
    ]


def test_duplicate_groups_match_brute_force(spark):
    rows = generate_near_duplicate_corpus()
    assert Counter(
        collect_sorted_rows(
            find_near_duplicates(create_corpus_df(spark, rows), STRICT_MINHASH)
        )
    ) == deduplicate_brute_force(rows, STRICT_MINHASH)


def test_finds_all_duplicates_across_blocks_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tiles, "FAMILY_BLOCK", 4)
    monkeypatch.setattr(tiles, "PAIRING_BLOCK", 6)
    monkeypatch.setattr(near_dedup, "MAX_MINOR_BLOCKS", 1_000)
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_IDS", 0)
    rows = generate_near_duplicate_corpus()
    with settings(
        spark, NO_BROADCAST | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert Counter(
            collect_sorted_rows(find_near_duplicates(create_corpus_df(spark, rows)))
        ) == deduplicate_brute_force(rows, MinHash())


def test_finds_all_duplicates_when_candidates_are_rebucketed_by_rarest_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup,
        "family_seats",
        lambda neighbours: tiles.family_seats(neighbours).limit(0),
    )
    monkeypatch.setattr(near_dedup, "MAX_MINOR_BLOCKS", 0)
    rows = generate_near_duplicate_corpus()
    assert Counter(
        collect_sorted_rows(
            find_near_duplicates(create_corpus_df(spark, rows), STRICT_MINHASH)
        )
    ) == deduplicate_brute_force(rows, STRICT_MINHASH)


def test_scans_corpus_only_twice_when_candidates_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MAX_MINOR_BLOCKS", 0)
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_IDS", 0)
    rows = generate_near_duplicate_corpus()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_corpus_df(spark, rows)
    result_df = find_near_duplicates(
        docs.mapInArrow(count_rows, docs.schema), STRICT_MINHASH
    )
    assert Counter(collect_sorted_rows(result_df)) == deduplicate_brute_force(
        rows, STRICT_MINHASH
    )
    assert rows_read.value == 2 * len(rows)


def test_boilerplate_buckets_keep_only_documents_that_can_reach_threshold(spark):
    unique_shingle_counts = {1: 0, 2: 15, 3: 16, 4: 60}
    rows = [
        (doc_id, 85 + n_unique, shingle)
        for doc_id, n_unique in unique_shingle_counts.items()
        for shingle in [*range(85), *range(1_000 * doc_id, 1_000 * doc_id + n_unique)]
    ]
    candidates_df = tiles.rarest_shingles(
        create_df(spark, rows, "doc_id long, n_shingles long, bucket long"), 0.85
    )
    assert collect_sorted_rows(candidates_df.select("doc_id").distinct()) == [
        (1,),
        (2,),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(6), 200)
    docs = create_corpus_df(
        spark, [(2, text, None, None), (1, f"{text} more", None, None), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(docs))
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [
        None,
        -(2**63),
        1,
        *range(9_001, 9_007),
        2**63 - 1,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive():
    shingle_sets = [
        np.arange(size, dtype=np.uint64) for size in (20_000, 17_000, 16_999)
    ]
    assert STRICT_MINHASH.reach_threshold(shingle_sets)[0, 1:].tolist() == [True, False]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("n_shared", [0, 100, 180])
def test_b_bit_minhash_estimates_are_unbiased(bits, n_shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = (0, 200 - n_shared)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(s, s + 200))
        for pair in range(100)
        for s in starts
    ]
    signatures = minhash.signatures(
        minhash.minima(minhash.shingle_sets(pa.array(texts)))
    )
    assert signatures.shape == (200, 32 * bits)
    mean = minhash.estimates(signatures).diagonal(1)[::2].mean()
    assert mean == pytest.approx(n_shared / (400 - n_shared), abs=0.02)


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    edges = [
        *((node, node + 1) for node in range(200)),
        *((999, node) for node in range(500, 700)),
        *[(-5, 800)] * 3,
    ]
    components_df = connected_components(
        create_df(spark, [*edges, (900, 900)], "a long, b long")
    )
    assert dict(collect_sorted_rows(components_df)) == compute_expected_components(
        edges
    ) | {900: 900}
