"""Document quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic space.

Features are hashed words and word-shape bigrams, such as a capitalised word followed by one ending in a comma, or a
repeated word. The space is fitted by latent semantic analysis (LSA) on a bounded labelled sample. The sample's vectors
are broadcast, and documents are scored in blocks using exact, brute-force nearest neighbour search.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    Words,
    iter_chunks,
    from_binary,
    hash_strings,
    mix64,
    to_binary,
)
from shoptrail.llm.columns import select_id_and_text
from shoptrail.llm.sampling import bounded_sample

# Number of hash buckets for each feature type (words and word-shape bigrams).
BUCKETS = 1024
# Number of documents compared with the training examples at a time.
BLOCK_ROWS = 256

# A word shape collapses each run of capitals, other letters or digits to one symbol and keeps all other characters.
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)
_POWER_ITERATIONS = 4


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA ``projection`` and the labelled ``examples`` as unit vectors in the latent space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(self, texts: pa.StringArray, n_neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        term_weights = _term_weights(texts)
        vectors = _normalize_rows(term_weights @ self.projection)
        blocks = (
            vectors[start : start + BLOCK_ROWS]
            for start in range(0, len(vectors), BLOCK_ROWS)
        )
        return np.concatenate(
            [self._vote(block, n_neighbours) for block in blocks]
        ) * term_weights.any(axis=1)

    def _vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        default_scores = np.full(len(vectors), 0.5)
        if not len(self.labels):
            return default_scores
        n_neighbours = min(n_neighbours, len(self.labels))
        similarities = vectors @ self.examples.T
        nearest = np.argpartition(similarities, -n_neighbours, axis=1)[
            :, -n_neighbours:
        ]
        weights = (
            np.take_along_axis(similarities, nearest, axis=1)
            .clip(min=0)
            .astype(np.float64)
        )
        total = weights.sum(axis=1)
        return np.divide(
            (weights * self.labels[nearest]).sum(axis=1),
            total,
            out=default_scores,
            where=total > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    n_dimensions: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Other label values and labels with no matching document are ignored. Duplicate ids are merged into one example,
    using the lexicographically greatest text and the mean label.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled = bounded_sample(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_examples,
        seed,
    )
    labelled = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    examples = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            term_weights = _term_weights(chunk["text"])
            serialized = to_binary(
                term_weights.ravel(),
                np.arange(len(term_weights) + 1) * term_weights.shape[1],
            )
            yield chunk.drop_columns("text").append_column("terms", serialized)

    sample = examples.mapInArrow(
        vectorize_batches, "doc_id long, label double, terms binary"
    ).toArrow()
    order = np.argsort(sample["doc_id"].to_numpy())
    term_weights = from_binary(sample["terms"], "f4")[0].reshape(-1, 2 * BUCKETS)[order]
    idf = (
        1
        + np.log((1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0)))
    ).astype(np.float32)
    projection = idf[:, None] * _top_singular_subspace(
        _normalize_rows(term_weights * idf), n_dimensions, seed
    )
    return QualityModel(
        projection,
        _normalize_rows(term_weights @ projection),
        sample["label"].to_numpy()[order],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 5
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for the full text of each input row, without a shuffle.

    Null texts and texts with no words score 0. A text with no similar training example scores 0.5, including when the
    model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.examples, model.labels)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = QualityModel(*broadcast_model.value)
        for chunk in iter_chunks(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": local_model.score(chunk["text"], n_neighbours),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _term_weights(texts: pa.StringArray) -> np.ndarray:
    """Return the square roots of the hashed term counts, with one row per text."""
    words = Words.of(texts)
    shapes = words.distinct
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(words.distinct)[words.codes]
    shape_hashes = hash_strings(shapes)[words.codes]

    rows = words.owners()
    prev_shape_hashes = np.zeros_like(shape_hashes)
    prev_shape_hashes[1:] = (
        shape_hashes[:-1] + (words.codes[1:] == words.codes[:-1])
    ) * (rows[1:] == rows[:-1])

    def count_terms(hashes: np.ndarray) -> np.ndarray:
        flat_indices = rows * BUCKETS + (hashes % BUCKETS).astype(np.int64)
        return (
            np.bincount(flat_indices, minlength=len(texts) * BUCKETS)
            .astype(np.float32)
            .reshape(-1, BUCKETS)
        )

    return np.sqrt(
        np.hstack(
            [
                count_terms(word_hashes),
                count_terms(mix64(prev_shape_hashes) + shape_hashes),
            ]
        )
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _top_singular_subspace(
    matrix: np.ndarray, n_dimensions: int, seed: int
) -> np.ndarray:
    """Approximate an orthonormal basis for the span of the top right singular vectors using subspace iteration."""
    basis = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], min(n_dimensions, len(matrix))), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis
