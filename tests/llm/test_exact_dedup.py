"""Test exact deduplication against an in-memory reference that groups rows by text."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.helpers import NO_BROADCAST, collect_sorted_rows, settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_documents

ROWS = [
    *generate_documents(500),
    *((1_000 + doc_id, *rest) for doc_id, *rest in generate_documents(500)[::3]),
    *(
        (doc_id, "one text that makes up a third of the rows", None, None)
        for doc_id in range(2_000, 2_400)
    ),
    (None, "one text that makes up a third of the rows", None, None),
    *EDGE_CASE_ROWS,
]


def compute_expected_rows(choose):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(
                keep_id
            ), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("keep", "choose", "joins"), [("smallest", min, {}), ("largest", max, NO_BROADCAST)]
)
def test_assigns_duplicate_groups_and_keeps_one_row_per_group(
    spark, keep, choose, joins
):
    docs = create_corpus_df(spark, ROWS)
    with settings(spark, joins):
        assert Counter(
            collect_sorted_rows(find_exact_duplicates(docs, keep=keep))
        ) == Counter(compute_expected_rows(choose))
    deduped_df = drop_exact_duplicates(docs, keep=keep)
    assert deduped_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(docs))
    assert Counter(row[0] for row in collect_sorted_rows(deduped_df)) == Counter(
        row[0] for row in compute_expected_rows(choose) if row[3]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.length(columns[0]).cast("long") % 2
    )
    assert Counter(
        collect_sorted_rows(find_exact_duplicates(create_corpus_df(spark, ROWS)))
    ) == Counter(compute_expected_rows(min))


def test_sort_distributes_hot_key_across_tasks(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', string(id)) AS text"
    )
    # Each sort task writes one file, so rows per file equals rows per task.
    files = [
        name
        for name in find_exact_duplicates(docs).inputFiles()
        if "sorted-texts" in name
    ]
    duplicates_df = spark.read.parquet(*files).filter("doc_id % 3 = 0")
    rows_per_file = [
        count
        for _, count in duplicates_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 3_000 and max(rows_per_file) < 1_500


def test_case_and_whitespace_normalization_is_opt_in(spark):
    docs = create_corpus_df(
        spark, [(1, "Kari  tumo\n", None, None), (2, "kari TUMO", None, None)]
    )
    assert drop_exact_duplicates(docs).count() == 2
    assert collect_sorted_rows(
        drop_exact_duplicates(docs, fold_case_and_space).select("text")
    ) == [("Kari  tumo\n",)]


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    docs = create_corpus_df(spark, [])
    assert (
        find_exact_duplicates(docs).isEmpty() and drop_exact_duplicates(docs).isEmpty()
    )
    with pytest.raises(ValueError, match="keep must be"):
        find_exact_duplicates(docs, keep="first")
