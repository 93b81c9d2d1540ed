"""Test language identification on held-out data and against a per-word reference implementation of n-gram backoff."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from shoptrail.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_corpus_df,
    generate_documents,
    generate_text,
)


def predict_rows(model, *texts):
    return [tuple(row.values()) for row in model.predict(pa.array(texts)).to_pylist()]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_corpus_df(spark, [*generate_documents(200), *EDGE_CASE_ROWS])
    )


def test_identifies_held_out_documents_regardless_of_existing_label(spark, model):
    held_out_rows = generate_documents(200, seed=1)
    mislabelled_df = create_corpus_df(
        spark,
        [(doc_id, text, "north", source) for doc_id, text, _, source in held_out_rows],
    )
    predictions = collect_sorted_rows(
        identify_language(mislabelled_df, model).select("doc_id", "lang_pred", "score")
    )
    assert [lang for _, lang, _ in predictions] == [
        lang for _, _, lang, _ in held_out_rows
    ]
    assert all(0.99 < score <= 1 for *_, score in predictions)


def test_identifies_out_of_vocabulary_words_by_character_ngrams(model):
    for lang in SYLLABLES:
        assert (
            predict_rows(
                model, generate_text(random.Random(2), 9, lang).replace(" ", "").upper()
            )[0][0]
            == lang
        )


def test_scores_match_backoff_reference(spark):
    training_texts = {"x": "abcd abcd abe ba dd", "y": "abcd bcde cde ee fa"}

    def extract_features(word, level):
        padded = f" {word} " if level > 1 else word
        return (
            [padded[i : i + level] for i in range(len(padded) - level + 1)]
            if level
            else [word]
        )

    counts = {
        (lang, level): Counter(
            feature
            for word in text.split()
            for feature in extract_features(word, level)
        )
        for lang, text in training_texts.items()
        for level in range(5)
    }

    def score_word(word, lang):
        for level in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_features(word, level)
                if any(counts[candidate, level][f] for candidate in training_texts)
            ]
            lang_counts = counts[lang, level]
            if known_features:
                return sum(
                    math.log(lang_counts[f] / lang_counts.total() / 0.025)
                    for f in known_features
                    if lang_counts[f]
                ) / len(known_features)

    model = fit_language_model(
        create_corpus_df(
            spark, [(1, t, lang, None) for lang, t in training_texts.items()]
        ),
        max_entries=200,
    )
    for text in ["abcd", "abcde", "abz", "zbaz", "zez", "abcd zez cde"]:
        odds = {
            lang: math.exp(sum(score_word(word, lang) for word in text.split()))
            for lang in training_texts
        }
        best_lang = max(odds, key=odds.get)
        assert predict_rows(model, text) == [
            (best_lang, pytest.approx(odds[best_lang] / sum(odds.values()), rel=1e-5))
        ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(model):
    assert predict_rows(model, "", " \n", "1 + 2", "\u0301", "漢字") == [
        ("und", 0.0)
    ] * 4 + [("north", 0.0)]


def test_filter_preserves_identified_rows_and_evaluates_udf_once(spark, model):
    docs = create_corpus_df(
        spark,
        [
            *EDGE_CASE_ROWS[:9],
            EDGE_CASE_ROWS[-1],
            (None, "kari tumo", None, None),
            (1, "漢字 漢", None, None),
        ],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert (
        filtered_df.dtypes == docs.dtypes
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        None,
        9_005,
        9_005,
        9_005,
        9_006,
        9_006,
        2**63 - 1,
    ]
    assert filter_by_language_score(create_corpus_df(spark, []), model).count() == 0


def test_respects_sample_and_model_size_limits(spark):
    small_model = fit_language_model(
        create_corpus_df(spark, generate_documents(200)),
        documents_per_language=10,
        max_entries=3_000,
    )
    assert 0 < len(small_model.entry_gains) <= 3_000
    held_out_rows = generate_documents(50, seed=1)
    assert [
        lang
        for lang, _ in predict_rows(small_model, *(row[1] for row in held_out_rows))
    ] == [row[2] for row in held_out_rows]


def test_predicts_undetermined_without_labelled_rows(spark):
    assert predict_rows(fit_language_model(create_corpus_df(spark, [])), "kari") == [
        ("und", 0.0)
    ]
    assert predict_rows(
        fit_language_model(create_corpus_df(spark, EDGE_CASE_ROWS[:1])), "kari"
    ) == [("north", 0.0)]


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    texts = ["kari tumo", "漢字", None, "", "1 + 2"]
    docs = create_corpus_df(
        spark, [(doc_id, text, None, "a") for doc_id, text in enumerate(texts)]
    )
    filtered_df = filter_by_language_score(docs, fit_language_model(docs))
    assert (
        filtered_df.dtypes == docs.dtypes
        and collect_sorted_rows(filtered_df) == collect_sorted_rows(docs)[:2]
    )
