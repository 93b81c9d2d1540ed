"""Tests for the built-in corpus queries, run against the sample tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pytest

from shoptrail.llm import queries
from shoptrail.llm.__main__ import main
from shoptrail.llm.token_files import read_token_files
from shoptrail.sources.readers import get_table_path
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.test_near_dedup import STRICT_MINHASH, deduplicate_brute_force


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            n: pool.submit(lambda q=q: q(spark, sample_dir).toArrow())
            for n, q in queries.QUERIES.items()
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pd.read_parquet(get_table_path(sample_dir, "documents")).sort_values(
        "doc_id"
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def compute_hash_buckets(doc_ids, n_buckets):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % n_buckets for doc_id in doc_ids]
    )


def test_exact_duplicates_match_reference_sql(results, sample_dir):
    assert_same_rows(
        results("exact_duplicates"), run_sql(sample_dir, queries.EXACT_DUPLICATES_SQL)
    )


def test_url_rules_match_reference_sql_and_model_classifies_unmatched_urls(
    results, sample_dir
):
    verdicts = results("url_verdicts")
    assert_same_rows(
        verdicts.select(["page_id", "host", "path", "rule"]),
        run_sql(sample_dir, queries.URL_RULES_SQL),
    )
    assert set(verdicts.to_pandas().query("rule.isna()").verdict) == {"allow", "block"}


def test_source_mix_meets_targets_within_max_document_size(results, docs):
    mix = results("source_mix").to_pandas()
    sources = mix.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    weights = np.arange(len(sources)) % 3 + 1
    assert sorted(mix.doc_id) == list(docs.doc_id)
    assert list(sources.target) == pytest.approx(
        weights / weights.sum() * mix["size"].sum()
    )
    assert (sources.taken - sources.target).abs().max() <= mix["size"].max()


def test_token_files_contain_all_documents_in_order(results, docs, encode):
    ids = [[*encode(text), 1] for text in docs.text]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert collect_sorted_rows(results("stored_token_ids")) == list(expected)


def test_packing_preserves_tokens_and_nearly_fills_sequences(results, docs, encode):
    expected = [
        (doc_id, start, checksum(ids[start : start + 2048]))
        for doc_id, ids in zip(docs.doc_id, ([*encode(text), 0] for text in docs.text))
        for start in range(0, len(ids), 2048)
    ]
    assert (
        collect_sorted_rows(
            results("packed_pieces").select(["doc_id", "start", "ids_crc32"])
        )
        == expected
    )
    sequence_lengths = (
        results("packed_pieces").to_pandas().groupby("sequence_id").length.sum()
    )
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048


def test_shards_contain_all_documents(results, docs):
    expected = [
        (doc_id, zlib.crc32(text.encode()))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    assert (
        collect_sorted_rows(results("document_shards").select(["doc_id", "text_crc32"]))
        == expected
    )
    assert set(results("document_shards")["shard"].to_pylist()) == set(
        range(queries.N_SHARDS)
    )


def test_cli_writes_same_fingerprint_for_identical_texts(
    spark, docs, sample_dir, tmp_path
):
    main(["document_fingerprints", sample_dir, str(tmp_path / "out")])
    rows = pd.read_parquet(tmp_path / "out").merge(docs, on="doc_id")
    assert (
        len(rows) == len(docs)
        and rows.fingerprint.map(tuple).groupby(rows.text).nunique().max() == 1
    )


def test_cli_writes_token_files_to_files_dir(spark, docs, encode, sample_dir, tmp_path):
    main(
        [
            "stored_token_ids",
            sample_dir,
            str(tmp_path / "out"),
            "--files-dir",
            str(tmp_path / "files"),
        ]
    )
    stored_df = read_token_files(spark, str(tmp_path / "files")).select("doc_id", "ids")
    expected = [np.array([*encode(text), 1], "<u4").tobytes() for text in docs.text]
    assert collect_sorted_rows(stored_df) == list(zip(docs.doc_id, expected))


def test_cli_writes_shards_to_files_dir(spark, docs, sample_dir, tmp_path):
    main(
        [
            "document_shards",
            sample_dir,
            str(tmp_path / "out"),
            "--files-dir",
            str(tmp_path / "files"),
        ]
    )
    assert list(pd.read_parquet(tmp_path / "files").sort_values("doc_id").text) == list(
        docs.text
    )


def test_cli_rejects_files_dir_for_query_without_file_output(capsys):
    with pytest.raises(SystemExit):
        main(["source_mix", "tables", "out", "--files-dir", "files"])
    assert "--files-dir is only for" in capsys.readouterr().err


def test_near_duplicates_match_brute_force(results, docs):
    assert Counter(
        collect_sorted_rows(results("near_duplicates"))
    ) == deduplicate_brute_force(zip(docs.doc_id, docs.text), STRICT_MINHASH)


def test_language_identification_is_accurate_on_holdout_set(results, docs):
    rows = results("document_languages").to_pandas().merge(docs, on="doc_id")
    assert (
        len(rows) == len(docs)
        and (rows.held_out == (compute_hash_buckets(rows.doc_id, 4) == 2)).all()
    )
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.99


def test_quality_classifier_has_high_holdout_recall_for_both_classes(
    results, docs, sample_dir
):
    scores = results("quality_scores").to_pandas()
    assert (
        len(scores) == len(docs)
        and (scores.held_out == (compute_hash_buckets(scores.doc_id, 5) == 0)).all()
    )
    assert (scores.predicted == (scores.score >= 0.3)).all()
    rows = scores[scores.held_out].merge(
        pd.read_parquet(get_table_path(sample_dir, "labels")), on="doc_id"
    )
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.9
