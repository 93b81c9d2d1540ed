"""Word-based language identification with character n-gram backoff (HeLI, Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known 4-grams, backing off to 3-grams and so on down to unigrams. A feature missing from a language
gets a penalty score for that language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arrays import collection_literal
from shoptrail.functions.numbers import random_fraction
from shoptrail.llm.batches import (
    CHUNK_BYTES,
    Words,
    bounded_slices,
    iter_chunks,
    hash_strings,
    sizes_to_offsets,
    mix64,
    span_indices,
)
from shoptrail.llm.columns import prepare_udf_text, row_struct
from shoptrail.sources.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 1000

# A feature's level is its n-gram length, or 0 for a whole word.
_WORD_LEVEL = 0
# Scoring allocates a (distinct words x languages) matrix, so use smaller chunks beyond this many languages.
_LANGUAGES_PER_FULL_CHUNK = 16


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of hashed features in CSR layout. ``languages`` is sorted by descending document count.

    The entries of feature ``i`` span ``offsets[i]`` to ``offsets[i + 1]``. Each holds a language index and a gain: the
    feature's log frequency in that language minus the missing-feature penalty score.
    """

    languages: tuple[str, ...]
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self.languages:
            words = _extract_words(texts)
            gains, recognised = self._score_words(words.distinct)
            text_idx = words.owners()
            totals = np.stack(
                [
                    np.bincount(text_idx, column[words.codes], len(texts))
                    for column in gains.T
                ],
                axis=1,
            )
            posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            coverage = np.bincount(
                text_idx, recognised[words.codes], len(texts)
            ) / np.maximum(words.counts, 1)
            best_idx = np.where(words.counts > 0, totals.argmax(axis=1), -1)
            score = posterior * coverage
        return pa.StructArray.from_arrays(
            [pa.array(labels[best_idx], pa.string()), score], ["lang_pred", "score"]
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _score_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language gains at its first matching backoff level, and a mask of matched words."""
        n_languages = len(self.languages)
        gains = np.zeros((len(words), n_languages))
        recognised = np.zeros(len(words), bool)
        for level in (_WORD_LEVEL, *range(MAX_NGRAM_LENGTH, 0, -1)):
            unscored = np.flatnonzero(~recognised)
            features, word_idx = _extract_features(words.take(unscored), level)
            feature_idx = self._index.get_indexer(features)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            n_entries = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
            entries = span_indices(self.offsets[feature_idx], n_entries)
            flat_idx = (
                np.repeat(word_idx * n_languages, n_entries)
                + self.entry_languages[entries]
            )
            sums = np.bincount(
                flat_idx, self.entry_gains[entries], len(unscored) * n_languages
            ).reshape(-1, n_languages)
            n_found = np.bincount(word_idx, minlength=len(unscored))
            gains[unscored], recognised[unscored] = (
                sums / np.maximum(n_found, 1)[:, None],
                n_found > 0,
            )
        return gains, recognised


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    max_entries: int = 4_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``text``, sampling up to about ``documents_per_language`` documents per non-null ``lang``.

    Features below a minimum frequency are pruned from each language. The model is broadcast, so the minimum is chosen
    to cap it at ``max_entries`` entries of at most 24 bytes each.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(lang for lang, _ in doc_counts)
    fractions = collection_literal(
        {lang: documents_per_language / n for lang, n in doc_counts},
        "map<string,double>",
    )
    language_ids = collection_literal(
        {lang: i for i, lang in enumerate(languages)}, "map<string,int>"
    )
    sample = labelled.where(
        random_fraction(F.xxhash64("doc_id", "text"), seed, "languages")
        < fractions[F.col("lang")]
    )
    texts = sample.select(
        language_ids[F.col("lang")].alias("language"), prepare_udf_text(docs)
    )

    partial_counts = texts.mapInArrow(
        _count_features, "language int, level int, feature long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "level", "feature").agg(
            F.sum("n").alias("n")
        ),
        "word-counts",
    )
    totals = F.broadcast(
        counts.groupBy("language", "level").agg(F.sum("n").alias("total"))
    )
    min_frequency = max(len(languages), 1) * (MAX_NGRAM_LENGTH + 1) / max_entries
    frequency = F.col("n") / F.col("total")
    frequent_features = counts.join(totals, ["language", "level"]).where(
        frequency >= min_frequency
    )
    gain = F.log(frequency / (min_frequency / 2)).cast("float")
    entries = (
        frequent_features.select("feature", "language", gain.alias("gain"))
        .toArrow()
        .sort_by("feature")
    )

    features, n_entries = np.unique(entries["feature"].to_numpy(), return_counts=True)
    return LanguageModel(
        languages,
        features,
        sizes_to_offsets(n_entries),
        entries["language"].to_numpy(),
        entries["gain"].to_numpy(),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using only the full ``text``. Requires no shuffle.

    The score is the language's posterior probability times the fraction of words the model could score. Ties resolve
    to the more common language, so a text in an unknown script gets the most common one with score 0. The result is
    ``und`` with score 0 if the text is null, the text has no letters, or the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (
            model.languages,
            model.features,
            model.offsets,
            model.entry_languages,
            model.entry_gains,
        )
    )
    chunk_bytes = CHUNK_BYTES // max(
        len(model.languages) // _LANGUAGES_PER_FULL_CHUNK, 1
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        for texts in batches:
            slices = bounded_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)
            yield pa.concat_arrays(
                [local_model.predict(texts[row_slice]) for row_slice in slices]
            )

    # Mark the UDF non-deterministic so a downstream filter on its result does not make Spark evaluate it twice.
    prediction = predict.asNondeterministic()(prepare_udf_text(docs))
    return docs.withColumn("score", prediction).withColumns(
        {"lang_pred": F.col("score")["lang_pred"], "score": F.col("score")["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving the input columns.

    A model with no features cannot score anything, so in that case every text containing a letter is kept.
    """
    if not len(model.features):
        return docs.where(F.col("text").rlike(r"\pL"))
    scored = identify_language(
        docs.select(row_struct(docs).alias("row"), "text"), model
    )
    return scored.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _extract_words(texts: pa.StringArray) -> Words:
    """Tokenise texts into lower-cased runs of letters, including any combining marks that follow them."""
    tokens = Words.of(texts)
    words = Words.from_lists(
        pc.split_pattern_regex(
            pc.utf8_lower(_pad_words(tokens.distinct)), r"[^\pL\pM]\PL*"
        )
    )
    words_per_token = words.counts[tokens.codes]
    codes = words.codes[
        span_indices(sizes_to_offsets(words.counts)[tokens.codes], words_per_token)
    ]
    return Words(
        words.distinct,
        codes,
        np.diff(sizes_to_offsets(words_per_token)[sizes_to_offsets(tokens.counts)]),
    )


def _pad_words(words: pa.StringArray) -> pa.StringArray:
    return pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")


def _extract_features(
    words: pa.StringArray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features at ``level`` and the index of each feature's source word."""
    if level == _WORD_LEVEL:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    padded = _pad_words(words) if level > 1 else words
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    ngram_counts = np.maximum(lengths - level + 1, 0)
    ngram_starts = span_indices(sizes_to_offsets(lengths)[:-1], ngram_counts)
    hashes = np.full(len(ngram_starts), level, np.uint64)
    for offset in range(level):
        hashes = mix64(hashes) + code_points[offset:][ngram_starts]
    return hashes.view(np.int64), np.repeat(np.arange(len(words)), ngram_counts)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for chunk in iter_chunks(
                [batch.filter(pc.equal(batch["language"], language))], "text"
            ):
                words = _extract_words(chunk["text"])
                word_counts = np.bincount(words.codes, minlength=len(words.distinct))
                for level in range(MAX_NGRAM_LENGTH + 1):
                    features, word_idx = _extract_features(words.distinct, level)
                    codes, unique_features = pd.factorize(features)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(unique_features)),
                            "level": np.full(len(unique_features), level, np.int32),
                            "feature": unique_features,
                            "n": np.bincount(codes, word_counts[word_idx]).astype(
                                np.int64
                            ),
                        }
                    )
