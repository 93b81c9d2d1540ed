"""Test quality scoring accuracy on held-out data. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.quality import fit_quality_model, score_quality
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_documents,
    split_on_whitespace,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}?!" for word in words],
    lambda words: [word for word in words[:4] for _ in range(15)],
    lambda words: [f"{word} >> {len(word) * 37}" for word in words],
]


def generate_labelled_documents(n_docs, seed):
    """Generate documents and their quality labels, corrupting every third document."""
    rng = random.Random(seed)
    rows = [
        (
            doc_id,
            (
                text
                if doc_id % 3
                else " ".join(rng.choice(TEXT_CORRUPTIONS)(text.split()))
            ),
            *rest,
        )
        for doc_id, text, *rest in generate_documents(n_docs, seed)
    ]
    return rows, [(doc_id, int(doc_id % 3 > 0)) for doc_id, *_ in rows]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = generate_labelled_documents(400, seed=1)
    edge_case_labels = [
        (None, 1),
        (9_001, 1),
        (9_004, None),
        (9_005, 1),
        (9_005, 0),
        (9_006, 7),
        (123_456, 0),
    ]
    return fit_quality_model(
        create_corpus_df(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        300,
        32,
    )


def test_classifies_held_out_documents_accurately(spark, model):
    rows, labels = generate_labelled_documents(600, seed=2)
    scores = collect_sorted_rows(score_quality(create_corpus_df(spark, rows), model))
    assert model.examples.shape == (300, 32)
    assert (
        np.mean(
            [
                (score > 0.5) == label
                for (_, score), (_, label) in zip(scores, labels, strict=True)
            ]
        )
        > 0.98
    )


def test_score_matches_similarity_weighted_exact_knn_vote(spark):
    rows = generate_documents(40)
    labels = np.random.default_rng(3).integers(0, 2, 40)
    small_model = fit_quality_model(
        create_corpus_df(spark, rows),
        create_df(spark, enumerate(labels.tolist()), LABELS_SCHEMA),
        n_dimensions=8,
    )
    for similarities, score in zip(
        small_model.examples @ small_model.examples.T,
        small_model.score(pa.array([row[1] for row in rows]), 5),
    ):
        nearest_indices = np.argsort(-similarities)[:5]
        assert score == pytest.approx(
            np.average(labels[nearest_indices], weights=similarities[nearest_indices]),
            abs=1e-4,
        )


def test_scores_all_edge_case_rows_and_blank_texts_score_zero(spark, model):
    scores = collect_sorted_rows(
        score_quality(create_corpus_df(spark, EDGE_CASE_ROWS), model)
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {
        dict(scores)[doc_id]
        for doc_id, text, *_ in EDGE_CASE_ROWS
        if not split_on_whitespace(text)
    } == {0}
    assert score_quality(create_corpus_df(spark, []), model).count() == 0


def test_non_blank_text_gets_neutral_score_without_labels(spark):
    docs = create_corpus_df(
        spark, [(1, "kari tumo", None, None), (2, None, None, None)]
    )
    assert collect_sorted_rows(
        score_quality(
            docs, fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA))
        )
    ) == [(1, 0.5), (2, 0.0)]
