"""Tests for file readers, writers and the shared workspace directory."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shoptrail.jobs.leaderboards import export_item_ranking
from shoptrail.schemas import TEST_PAIRS_SCHEMA, USER_INFO_SCHEMA, USER_LOG_SCHEMA
from shoptrail.sources.readers import (
    read_input,
    scan_csv,
    scan_csv_inferred,
    scan_numbered_lines,
)
from shoptrail.sources.workspace import materialize, get_workspace_dir
from shoptrail.sources.writers import write_predictions
from tests.helpers import (
    NO_BROADCAST,
    NO_COALESCING,
    create_df,
    read_output_lines,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def test_lines_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {index}" if index % 9 else "" for index in range(900)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:20]) + "\n")
    (tmp_path / "b.csv").write_text("\r\n".join(lines[20:800]))
    (tmp_path / "c.csv").write_text("")
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert collect_sorted_rows(scan_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines, start=1)
        )


def test_line_numbering_is_stable_across_split_sizes_without_shuffle(spark, tmp_path):
    lines = [f"line {index}" for index in range(500)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with settings(spark, NO_BROADCAST | {"spark.sql.files.maxPartitionBytes": 1_100}):
        numbered_df = scan_numbered_lines(spark, str(tmp_path))
    with settings(spark, NO_BROADCAST | {"spark.sql.files.maxPartitionBytes": 700}):
        assert collect_sorted_rows(numbered_df) == list(enumerate(lines, start=1))
        assert (
            "Exchange" not in get_physical_plan(numbered_df)
            and get_physical_plan(numbered_df).count("FileScan") == 1
        )


def test_reads_csv_with_explicit_and_inferred_schema(spark, tmp_path):
    (tmp_path / "profiles.csv").write_text(
        "user_id,age_range,gender\n1,3.0,1\n9000000000,,F\n"
    )
    assert collect_sorted_rows(scan_csv(spark, str(tmp_path), USER_INFO_SCHEMA)) == [
        (1, None, 1),
        (9_000_000_000, None, None),
    ]
    inferred_df = scan_csv_inferred(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("user_id", "bigint"),
        ("age_range", "double"),
        ("gender", "string"),
    ]


def test_read_input_returns_same_rows_for_csv_and_parquet(spark, tmp_path):
    (tmp_path / "test.csv").write_text(
        "user_id,merchant_id,prob\n1,2,\n\nuser_id,merchant_id,prob\n,4,0.5\n"
    )
    pairs_df = read_input(spark, str(tmp_path / "test.csv"), TEST_PAIRS_SCHEMA)
    assert collect_sorted_rows(pairs_df) == [(2, 1, 2, None), (5, None, 4, 0.5)]
    pairs_df.write.parquet(str(tmp_path / "stored"))
    assert collect_sorted_rows(
        read_input(spark, str(tmp_path / "stored"), TEST_PAIRS_SCHEMA)
    ) == collect_sorted_rows(pairs_df)


def test_writer_replaces_output_only_when_overwrite_is_set(spark, tmp_path):
    predictions_df = create_df(spark, [(7, 1, None, 1.0)], TEST_PAIRS_SCHEMA)
    path = tmp_path / "out"
    write_predictions(predictions_df, str(path))
    with pytest.raises(AnalysisException):
        write_predictions(predictions_df, str(path))
    write_predictions(predictions_df, str(path), overwrite=True)
    assert read_output_lines(path) == ["user_id,merchant_id,prob", "1,,1.0"]


def test_item_ranking_is_globally_sorted_across_part_files(spark, tmp_path):
    log_df = create_df(
        spark,
        [(item, 1, item, 1, 1, 1, "1111", item % 3) for item in range(500)],
        USER_LOG_SCHEMA,
    )
    with settings(spark, NO_COALESCING):
        ranking_df = export_item_ranking(log_df, str(tmp_path))
    expected_order = sorted(range(500), key=lambda item: (-(item % 3), item))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_output_lines(tmp_path) == [
        f"{item}\t{item % 3}" for item in expected_order
    ]
    assert collect_sorted_rows(ranking_df) == [
        (rank, item, item % 3) for rank, item in enumerate(expected_order, start=1)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_dir(SimpleNamespace(sparkContext=context, conf={}))
