"""Test document fingerprints against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.fingerprints import (
    containment,
    containment_in_corpus,
    fingerprint,
    fingerprint_documents,
    merge_fingerprints,
    jaccard_similarity,
    to_hex,
)
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    split_on_whitespace,
)

BOOK, OTHER = (generate_text(random.Random(seed), 20_000).split() for seed in (7, 8))


def compute_similarities(spark, left, right):
    pair_df = create_df(spark, [(left, right)], "a string, b string")
    a = fingerprint(F.col("a"))
    b = fingerprint(F.col("b"))
    return tuple(
        pair_df.select(
            containment(a, b), containment(b, a), jaccard_similarity(a, b)
        ).first()
    )


def test_fingerprint_equals_hashes_below_sampling_threshold(spark):
    text = F.lit(" ".join(BOOK))
    all_hashes, sampled_hashes = (
        spark.range(1)
        .select(fingerprint(text, fraction=1), fingerprint(text, fraction=1 / 8))
        .first()
    )
    assert len(all_hashes) == len(
        {tuple(BOOK[start : start + 5]) for start in range(len(BOOK) - 4)}
    )
    assert sampled_hashes == [value for value in all_hashes if value + 2**63 < 2**61]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.1)


def test_containment_detects_passage_in_100x_larger_document(spark):
    approx_size_ratio = pytest.approx(0.01, abs=0.006)
    assert compute_similarities(spark, " ".join(BOOK[5_000:5_200]), " ".join(BOOK)) == (
        1.0,
        approx_size_ratio,
        approx_size_ratio,
    )


def test_estimates_partial_overlap(spark):
    estimates = compute_similarities(
        spark, " ".join(BOOK[:8_000]), " ".join(BOOK[4_000:])
    )
    assert estimates == pytest.approx((0.5, 0.25, 0.2), abs=0.05)


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("Kari  tumo\n", "kari TUMO", (1, 1, 1)),
        ("kari", "tumo", (0, 0, 0)),
        (None, " ", (1, 1, 1)),
        ("", "kari", (1, 0, 0)),
    ],
)
def test_short_and_empty_texts(spark, left, right, expected):
    assert compute_similarities(spark, left, right) == expected


def test_merged_fingerprint_estimates_containment_in_corpus(spark):
    def fingerprint_texts(texts):
        return fingerprint_documents(
            create_corpus_df(
                spark, [(i, " ".join(t), None, None) for i, t in enumerate(texts)]
            )
        )

    corpus_fingerprint = merge_fingerprints(
        fingerprint_texts(
            BOOK[start : start + 1_004] for start in range(0, 20_000, 1_000)
        )
    )
    containment_df = containment_in_corpus(
        fingerprint_texts([BOOK, BOOK[:3_000] + OTHER[:3_000], OTHER, []]),
        corpus_fingerprint,
    )
    assert collect_sorted_rows(containment_df) == [
        (0, 1.0),
        (1, pytest.approx(0.5, abs=0.06)),
        (2, pytest.approx(0, abs=0.01)),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprints_every_row_and_only_blank_text_has_no_hashes(spark, rows):
    docs = fingerprint_documents(
        create_corpus_df(spark, rows).withColumn("fingerprint", F.lit("stale"))
    )
    actual_rows = docs.select(
        "text", "fingerprint", to_hex(F.col("fingerprint"))
    ).collect()
    assert len(actual_rows) == len(rows)
    for text, hashes, hex_string in actual_rows:
        assert bool(hashes) == bool(
            split_on_whitespace(text)
        ) and hex_string == "".join(f"{value % 2**64:016X}" for value in hashes)
