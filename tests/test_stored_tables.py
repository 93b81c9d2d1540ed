"""Test that stored tables apply every batch exactly once, in any order."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.jobs import upserts
from shoptrail.queries.preparation import ITEM_SCORES_UPSERT_SQL, UPSERT_PROFILES_SQL
from shoptrail.schemas import LONG, build_schema
from shoptrail.sources import stored_table
from shoptrail.sources.readers import read_table
from shoptrail.sources.stored_table import StoredTable
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows, run_sql

COUNTS_SCHEMA = build_schema(key=LONG, n=LONG)


def create_counts_table(spark, path):
    return StoredTable(
        spark,
        str(path),
        COUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )


@pytest.mark.parametrize(
    ("source", "open_table", "upsert", "expected"),
    [
        (
            "user_log",
            upserts.item_scores_table,
            upserts.upsert_item_scores,
            ITEM_SCORES_UPSERT_SQL,
        ),
        (
            "user_info_lines",
            upserts.profiles_table,
            upserts.upsert_profiles,
            UPSERT_PROFILES_SQL,
        ),
    ],
    ids=["item_scores", "profiles"],
)
def test_upserts_are_idempotent_and_order_independent_across_restarts(
    spark, awkward_dir, tmp_path, source, open_table, upsert, expected
):
    source_df = read_table(spark, awkward_dir, source)
    batch_id_col = F.pmod(F.hash(source_df.columns[0]), F.lit(3))
    applied = [
        upsert(open_table(spark, str(tmp_path)), b, source_df.filter(batch_id_col == b))
        for b in (2, 0, 2, 1, 0)
    ]
    assert applied == [True, True, False, True, False]
    assert_same_rows(
        open_table(spark, str(tmp_path)).read().toArrow(),
        run_sql(awkward_dir, expected),
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    batch_df = create_df(spark, [(1, 1)], COUNTS_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.merge("monday", batch_df)
    failing_df = spark.range(1).select(
        F.col("id").alias("key"), F.raise_error("executor lost").alias("n")
    )
    with pytest.raises(Exception, match="executor lost"):
        table.merge("tuesday", failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1)] and table.batches() == [
        "monday"
    ]
    table.merge("tuesday", batch_df)
    assert collect_sorted_rows(table.read()) == [(1, 2)]


def test_compaction_skips_large_segment_and_deletes_only_current_process_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "RETAINED_COMMITS", 1)
    create_counts_table(spark, tmp_path).merge(
        0, create_df(spark, [(0, 1)], COUNTS_SCHEMA)
    )
    (previous_run_segment,) = (tmp_path / "segments").iterdir()
    # Simulate a restart: a new process has no record of the files the previous one wrote.
    monkeypatch.setattr(stored_table, "_own_entries", defaultdict(set))

    table = create_counts_table(spark, tmp_path)
    files_by_batch = {}
    for batch_id in range(1, 8):
        table.merge(batch_id, create_df(spark, [(0, 1), (batch_id, 1)], COUNTS_SCHEMA))
        files_by_batch[batch_id] = set(table.read().inputFiles())
        assert collect_sorted_rows(table.read()) == [
            (0, batch_id + 1),
            *((key, 1) for key in range(1, batch_id + 1)),
        ]
    # The old segment is not compacted while its batches outnumber the newer ones by more than 4:1 (here 5:1 and 7:1).
    assert [
        batch_id
        for batch_id in range(2, 8)
        if files_by_batch[batch_id - 1] < files_by_batch[batch_id]
    ] == [5, 7]
    assert (
        previous_run_segment.exists()
        and len(list((tmp_path / "segments").iterdir())) == 3
    )
    assert table.superseded() == [
        str(previous_run_segment),
        str(min((tmp_path / "commits").glob("*.json"))),
    ]


def test_upserts_via_new_instances_keep_segment_count_and_commit_size_bounded(
    spark, tmp_path
):
    for batch_id in range(30):
        create_counts_table(spark, tmp_path).merge(
            batch_id, create_df(spark, [(0, 1)], COUNTS_SCHEMA)
        )
    table = create_counts_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [(0, 30)] and not table.merge(
        "3", create_df(spark, [(0, 1)], COUNTS_SCHEMA)
    )
    assert (
        len(list((tmp_path / "segments").iterdir()))
        <= stored_table.RETAINED_COMMITS + 2
    )
    commits = list((tmp_path / "commits").glob("*.json"))
    assert (
        len(commits) == stored_table.RETAINED_COMMITS
        and max(commit.stat().st_size for commit in commits) < 200
    )


def test_profile_export_with_higher_offset_overwrites_existing_records(spark, tmp_path):
    (tmp_path / "may.csv").write_text("user_id,age_range,gender\n2,3,1\n1,2,0\n")
    (tmp_path / "june.csv").write_text("user_id,age_range,gender\n1,7\n")
    main(["upsert-profiles", str(tmp_path / "may.csv"), str(tmp_path / "table"), "may"])
    main(
        [
            "upsert-profiles",
            str(tmp_path / "june.csv"),
            str(tmp_path / "table"),
            "june",
            "--offset",
            "100",
        ]
    )
    profiles_df = upserts.profiles_table(spark, str(tmp_path / "table")).read()
    assert collect_sorted_rows(profiles_df) == [
        (1, 102, 7, -1, ">=50"),
        (2, 2, 3, 1, "25-29"),
    ]
