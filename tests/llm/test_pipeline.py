"""Test the corpus pipeline per stage and end to end."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shoptrail.concurrency import run_concurrently
from shoptrail.sources.workspace import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_documents,
    apply_random_edits,
    generate_text,
    write_table,
)

ORIGINAL_TEXT = generate_text(random.Random(9), 300)
CLEAN_ROWS = [*generate_documents(150), (200, ORIGINAL_TEXT, "north", "a")]
INJECTED_BAD_ROWS = [
    (201, ORIGINAL_TEXT, "north", "b"),
    (202, apply_random_edits(random.Random(9), ORIGINAL_TEXT, 2), "north", "c"),
    (203, "漢字 漢字 漢字", None, "a"),
]
ROWS = [*CLEAN_ROWS, *INJECTED_BAD_ROWS, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output, plus end-to-end results for the same rows and for an empty corpus."""

    def run_stages():
        docs = create_corpus_df(spark, ROWS)
        return {
            name: (docs := materialize(stage(spark, docs, ""), name))
            for name, stage in corpus_pipeline.STAGES
        }

    def create_pipeline_task(name, rows):
        data_dir = write_table(
            tmp_path_factory.mktemp(name), "documents", rows, DOCUMENTS_SCHEMA
        )
        return lambda: {name: corpus_pipeline.run(spark, data_dir)}

    stage_outputs, full_output, empty_output = run_concurrently(
        spark,
        [
            run_stages,
            create_pipeline_task("whole", ROWS),
            create_pipeline_task("empty", []),
        ],
    )
    return stage_outputs | full_output | empty_output


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id")))


def test_each_filter_drops_expected_rows_and_keeps_clean_documents(outputs):
    after_language_id, after_exact_dedup, after_near_dedup = (
        count_doc_ids(outputs[name])
        for name in ("language_id", "exact_dedup", "near_dedup")
    )
    assert {203, 9_001, 9_002, 9_003, 9_004}.isdisjoint(after_language_id)
    assert after_language_id - after_exact_dedup == {201: 1, 9_005: 2}
    assert after_exact_dedup - after_near_dedup == {202: 1, 9_006: 1}
    assert {doc_id for doc_id, *_ in CLEAN_ROWS} <= set(after_near_dedup)


def test_stages_before_packing_preserve_schema_and_row_values(spark, outputs):
    input_df = create_corpus_df(spark, ROWS)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == input_df.dtypes and set(
            collect_sorted_rows(outputs[name])
        ) <= set(collect_sorted_rows(input_df))
        input_df = outputs[name]


def test_mix_resamples_documents_and_every_copy_is_packed(outputs, encode):
    copy_counts = count_doc_ids(outputs["source_mix"])
    assert 1 < max(copy_counts.values()) <= 3 and set(copy_counts) < set(
        count_doc_ids(outputs["near_dedup"])
    )
    mixed_rows = outputs["source_mix"].collect()
    chunks = outputs["packing"].collect()
    packed_token_counts = Counter(
        (row.doc_id, token)
        for row in chunks
        for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert packed_token_counts == Counter(
        (row.doc_id, token) for row in mixed_rows for token in [*encode(row.text), 0]
    )
    assert max(row.offset + row.length for row in chunks) <= 2048


def test_end_to_end_run_matches_staged_run_and_handles_empty_corpus(outputs):
    assert collect_sorted_rows(outputs["whole"]) == collect_sorted_rows(
        outputs["packing"]
    )
    assert (
        outputs["empty"].dtypes == outputs["whole"].dtypes
        and outputs["empty"].isEmpty()
    )
