"""End-to-end tests for CLI commands that share saved models and stored tables."""

import shutil

import pyarrow.parquet as pq
import pytest

from shoptrail.cli import main
from shoptrail.concurrency import run_concurrently
from shoptrail.queries import live
from shoptrail.queries.leaderboards import ITEM_RANKING_SQL
from shoptrail.queries.preparation import ITEM_SCORES_UPSERT_SQL
from shoptrail.sources.readers import get_table_path
from tests.helpers import (
    assert_same_rows,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
)


def run_cli(*args):
    main([str(arg) for arg in args])


def prepare_stream_input(data_dir, table, base_dir):
    (base_dir / table).mkdir()
    shutil.copy(get_table_path(data_dir, table), base_dir / table)
    return base_dir / table


def read_stored_table(kind, table_dir):
    run_cli("read-stored", kind, table_dir, "--output", f"{table_dir}-rows")
    return pq.read_table(f"{table_dir}-rows")


def test_live_command_output_tables_match_reference_sql(spark, learnable_dir, tmp_path):
    log_dir = prepare_stream_input(learnable_dir, "user_log", tmp_path)
    profiles_path = get_table_path(learnable_dir, "user_info")

    def check_command(command, inputs, kind, reference_sql):
        run_cli(command, *inputs, tmp_path / command)
        assert_same_rows(
            read_stored_table(kind, tmp_path / command / "table"),
            run_sql(learnable_dir, reference_sql),
        )

    cases = [
        ("live-items", [log_dir], "items", live.STREAM_HOT_ITEMS_SQL),
        (
            "live-first-action-items",
            [log_dir],
            "items",
            live.STREAM_HOT_ITEMS_FIRST_ACTION_SQL,
        ),
        (
            "live-merchants",
            [log_dir, profiles_path],
            "merchants",
            live.STREAM_YOUNG_MERCHANTS_SQL,
        ),
        (
            "live-buyers",
            [log_dir, profiles_path],
            "buyers",
            live.STREAM_BUYER_COUNTS_SQL,
        ),
        (
            "live-daily-actions",
            [log_dir],
            "daily-actions",
            live.STREAM_DAILY_ACTIONS_SQL,
        ),
        ("live-activity", [log_dir], "activity", live.STREAM_PAIR_ACTIVITY_SQL),
    ]
    run_concurrently(spark, [lambda case=case: check_command(*case) for case in cases])


def test_target_lists_match_live_scores_for_same_saved_model(
    spark, learnable_dir, tmp_path
):
    train_path, test_path, profiles_path, log_path = (
        get_table_path(learnable_dir, table)
        for table in ("train_pairs", "test_pairs", "user_info", "user_log")
    )
    model_dir = tmp_path / "model"
    activity_dir = tmp_path / "activity"
    run_cli("train-scorer", train_path, profiles_path, log_path, model_dir)
    run_cli(
        "target-lists",
        test_path,
        profiles_path,
        log_path,
        model_dir,
        tmp_path / "lists",
    )
    run_cli("query", "pair_activity", learnable_dir, "--output", activity_dir)
    run_cli(
        "live-scores",
        prepare_stream_input(learnable_dir, "test_pairs", tmp_path),
        profiles_path,
        activity_dir,
        model_dir,
        tmp_path / "live",
    )

    columns = ["user_id", "merchant_id", "score"]
    target_rows = collect_sorted_rows(pq.read_table(tmp_path / "lists").select(columns))
    assert len(target_rows) == 70
    assert set(target_rows) <= set(
        collect_sorted_rows(pq.read_table(tmp_path / "live" / "table").select(columns))
    )


def test_scoring_raises_when_model_is_missing(spark, learnable_dir, tmp_path):
    inputs = [
        get_table_path(learnable_dir, table)
        for table in ("test_pairs", "user_info", "user_log")
    ]
    with pytest.raises(FileNotFoundError):
        run_cli("target-lists", *inputs, tmp_path / "mistyped", tmp_path / "lists")


def test_item_scores_and_ranking_match_reference_sql(spark, learnable_dir, tmp_path):
    log_path = get_table_path(learnable_dir, "user_log")
    run_cli("upsert-item-scores", log_path, tmp_path / "scores", "november")
    assert_same_rows(
        read_stored_table("item-scores", tmp_path / "scores"),
        run_sql(learnable_dir, ITEM_SCORES_UPSERT_SQL),
    )
    run_cli("item-ranking", log_path, tmp_path / "ranking")
    expected_ranking = collect_sorted_rows(run_sql(learnable_dir, ITEM_RANKING_SQL))
    assert read_output_lines(tmp_path / "ranking") == [
        f"{item}\t{score}" for _, item, score in expected_ranking
    ]
