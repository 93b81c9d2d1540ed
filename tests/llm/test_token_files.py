"""Round-trip tests for tokenization, Stream VByte encoding and token file storage."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import stream_vbyte, tokenizing
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.tokenizing import tokenize, tokenizer_file
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_documents

ROWS = [*generate_documents(400), *EDGE_CASE_ROWS]
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 23}


def as_ids(binary):
    return tuple(np.frombuffer(binary, "<u4").tolist())


def test_stream_vbyte_group_encoding_matches_spec():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert control.tolist() == [0b11_10_01_00] and data.tolist() == list(range(1, 11))


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values * 4, np.uint32))
        ).tolist()
        == values * 4
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_when_word_cache_overflows(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 40_000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    with settings(spark, SMALL_BATCHES):
        token_rows = collect_sorted_rows(
            tokenize(create_corpus_df(spark, ROWS), tokenizer_file(name), end_id=7)
        )
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 7))
        for doc_id, text, *_ in ROWS
    ]
    assert Counter((doc_id, as_ids(ids)) for doc_id, ids in token_rows) == Counter(
        expected
    )


def test_per_word_encoding_matches_reference_on_mixed_punctuation(
    spark, vocabulary, encode
):
    rng = random.Random(3)
    fragments = [
        *"abZéßİΣ漢1 \n\t.,;:!?'-<|",
        "\u00a0",
        "\u0301",
        "\x1c",
        "'s",
        "'LL",
        "<|endoftext|>",
        "\u0958",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]
    tokens_df = tokenize(
        create_corpus_df(spark, enumerate(texts), "doc_id long, text string"),
        vocabulary,
        end_id=7,
    )
    assert [as_ids(ids) for _, ids in collect_sorted_rows(tokens_df)] == [
        (*encode(text), 7) for text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with a space"
    with settings(spark, SMALL_BATCHES):
        write_token_files(
            tokenize(create_corpus_df(spark, ROWS), vocabulary, end_id=1), str(path)
        )
    return path


def test_documents_round_trip_in_doc_id_order(spark, folder, encode):
    with settings(spark, SMALL_BATCHES):
        stored_df = read_token_files(spark, str(folder)).select(
            "start", "doc_id", "n_tokens", "ids"
        )
        offsets, doc_ids, token_counts, ids = zip(*collect_sorted_rows(stored_df))
    assert list(doc_ids) == [
        None,
        *sorted(doc_id for doc_id, *_ in ROWS if doc_id is not None),
    ]
    assert list(offsets) == list(accumulate(token_counts[:-1], initial=0))
    assert Counter(zip(doc_ids, map(as_ids, ids))) == Counter(
        (row[0], (*encode(row[1]), 1)) for row in ROWS
    )


def test_token_files_decode_without_spark_and_rank_ids_by_frequency(folder, encode):
    counts = Counter(token for _, text, *_ in ROWS for token in (*encode(text), 1))
    vocabulary = np.fromfile(folder / "vocabulary.bin", "<u4")
    assert vocabulary.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    shards = list(folder.glob("shard-*"))
    assert (
        len(shards) > 4
        and sum(shard.stat().st_size for shard in shards) < 1.5 * counts.total()
    )

    (entry,) = pq.read_table(
        folder / "index", filters=[("doc_id", "=", 200)]
    ).to_pylist()
    shard = folder / f"shard-{entry['shard']:06d}"
    n_tokens = entry["n_tokens"]
    control = np.fromfile(
        f"{shard}.control", np.uint8, -(-n_tokens // 4), offset=entry["control_offset"]
    )
    data = np.fromfile(
        f"{shard}.data", np.uint8, entry["data_bytes"], offset=entry["data_offset"]
    )
    assert vocabulary[stream_vbyte.decode(control, data)[:n_tokens]].tolist() == [
        *encode(ROWS[200][1]),
        1,
    ]


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, vocabulary, tmp_path):
    tokens_df = tokenize(create_corpus_df(spark, []), vocabulary, end_id=1)
    path = str(tmp_path / "empty")
    write_token_files(tokens_df, path)
    assert read_token_files(spark, path).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, path)
