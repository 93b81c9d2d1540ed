"""Tests that shards are balanced, stay stable when the shard count changes, and contain each row exactly once."""

from collections import Counter

import pytest

from shoptrail.llm.sharding import ShardTable, assign_shards, write_shards
from tests.helpers import NO_BROADCAST, get_physical_plan, collect_sorted_rows, settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_documents


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(ShardTable.build(range(64)).owners).values()) == {1_024, 1_025}
    assert Counter(ShardTable.build({7: 1, 8: 1, 9: 2}, n_slots=401).owners) == {
        7: 100,
        8: 100,
        9: 201,
    }


def test_removing_shard_reassigns_few_unrelated_slots():
    before = ShardTable.build(range(50))
    after = ShardTable.build(set(range(50)) - {17})
    extra_reassignments = sum(
        old not in (new, 17) for old, new in zip(before.owners, after.owners)
    )
    assert extra_reassignments < 0.01 * len(
        before.owners
    ) and before == ShardTable.build(reversed(range(50)))


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [([], 7), ([0], 9), (range(8), 7), ({0: 0}, 7), ([0], 2**31 - 1)],
)
def test_shard_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable.build(shards, n_slots)


def test_assigns_shards_by_hash_slot_without_shuffle(spark):
    table = ShardTable.build(range(5), n_slots=101)
    with settings(spark, NO_BROADCAST):
        sharded_df = assign_shards(spark.range(2_000).toDF("doc_id"), table)
        assert "hashpartitioning" not in get_physical_plan(sharded_df)
        slots = collect_sorted_rows(
            sharded_df.selectExpr("pmod(xxhash64(doc_id), 101)", "shard").distinct()
        )
    assert slots == list(enumerate(table.owners))


@pytest.mark.parametrize(
    "rows", [[*generate_documents(100), *EDGE_CASE_ROWS], []], ids=["odd", "empty"]
)
def test_shard_partitions_contain_each_row_exactly_once(spark, tmp_path, rows):
    docs_df = create_corpus_df(spark, rows)
    table = ShardTable.build(range(4), n_slots=101)
    stored_df = write_shards(
        docs_df.selectExpr("*", "'stale' AS shard"), table, str(tmp_path / "shards")
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        assign_shards(docs_df, table)
    ) and collect_sorted_rows(stored_df.drop("shard")) == collect_sorted_rows(docs_df)
    assert len(list(tmp_path.glob("shards/shard=*"))) == (4 if rows else 0)


def test_skewed_shard_is_written_by_multiple_tasks(spark, tmp_path):
    docs_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "md5(string(id)) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        stored_df = write_shards(
            docs_df, ShardTable.build(range(8), n_slots=101), str(tmp_path / "shards")
        )
    assert (
        stored_df.filter("doc_id = 0").select("_metadata.file_path").distinct().count()
        >= 4
    )
