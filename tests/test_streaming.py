"""Test that streaming jobs match batch results after late-arriving rows, a crash and a restart."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from shoptrail.jobs.targeting import save_model
from shoptrail.ml.linear import LinearModel
from shoptrail.queries import live
from shoptrail.queries.features import PAIR_FEATURES_CONSTANT_FILL_SQL, pair_activity
from shoptrail.schemas import TABLE_SCHEMAS, USER_LOG_SCHEMA
from shoptrail.sources.readers import read_table, get_table_path
from shoptrail.sources.stored_table import StoredTable
from shoptrail.sources.workspace import materialize
from shoptrail.streaming import counts, leaderboards
from shoptrail.streaming.ingest import stream_ingest_log
from shoptrail.streaming.runner import STATE_STORE_CONF, start_foreach_batch
from shoptrail.streaming.scoring import stream_score_pairs
from shoptrail.streaming.sources import replay_table, read_parquet_stream
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

MODEL = LinearModel("logistic", (0.5, 0, 0, 0, 0, 0, 0, 0, -0.25), 0.0, 0.0)

EXPECTED_SQL = {
    "items": live.STREAM_HOT_ITEMS_SQL,
    "first_action_items": live.STREAM_HOT_ITEMS_FIRST_ACTION_SQL,
    "merchants": live.STREAM_YOUNG_MERCHANTS_SQL,
    "buyers": live.STREAM_BUYER_COUNTS_SQL,
    "daily_actions": live.STREAM_DAILY_ACTIONS_SQL,
    "activity": live.STREAM_PAIR_ACTIVITY_SQL,
    "ingest": live.STREAM_INGEST_LOG_SQL,
    "scores": f"""
        SELECT row_id, user_id, merchant_id, (margin > 0)::DOUBLE AS prob, 1 / (1 + exp(-margin)) AS score
        FROM (SELECT *, 0.5 * age_range - 0.25 * purchase_times AS margin FROM ({PAIR_FEATURES_CONSTANT_FILL_SQL}))
        WHERE source = 'test'
    """,
}


def run_with_crash(spark, data_dir, table, start_job, folder):
    """Stream the second half of a table, simulate a crash between write and commit, then restart with the first half."""
    rows = pq.read_table(get_table_path(data_dir, table)).sort_by(
        TABLE_SCHEMAS[table].names[0]
    )
    (folder / "arrivals").mkdir(parents=True)

    def write_input_and_run(name, batch):
        pq.write_table(batch, folder / "arrivals" / f"{name}.parquet")
        stream_df = read_parquet_stream(
            spark, str(folder / "arrivals"), TABLE_SCHEMAS[table], files_per_batch=1
        )
        return start_job(stream_df, str(folder / "output")).wait()

    write_input_and_run("later", rows[len(rows) // 2 :])
    commit_files = list((folder / "output" / "checkpoint").glob("**/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    return write_input_and_run("earlier", rows[: len(rows) // 2]).toArrow()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def results(spark, awkward_dir, folder):
    profiles = read_table(spark, awkward_dir, "user_info")
    activity = materialize(pair_activity(spark, awkward_dir), "activity")
    model_dir = str(folder / "model")
    save_model(spark, MODEL, model_dir)
    jobs = {
        "items": ("user_log", leaderboards.stream_hot_items),
        "first_action_items": ("user_log", leaderboards.stream_hot_items_first_action),
        "merchants": (
            "user_log",
            lambda log, out: leaderboards.stream_young_merchants(log, profiles, out),
        ),
        "buyers": (
            "user_log",
            lambda log, out: counts.stream_buyer_counts(log, profiles, out),
        ),
        "daily_actions": ("user_log", counts.stream_daily_actions),
        "activity": ("user_log", counts.stream_pair_activity),
        "ingest": ("user_log_lines", stream_ingest_log),
        "scores": (
            "test_pairs",
            lambda pairs, out: stream_score_pairs(
                pairs, profiles, activity, model_dir, out
            ),
        ),
    }
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return {
            name: pool.submit(
                run_with_crash, spark, awkward_dir, *jobs[name], folder / name
            )
            for name in jobs
        }


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_restart_does_not_drop_or_duplicate_rows(results, awkward_dir, job):
    assert_same_rows(results[job].result(), run_sql(awkward_dir, EXPECTED_SQL[job]))


def test_each_line_is_ingested_or_quarantined_exactly_once(
    spark, results, awkward_dir, folder
):
    quarantined = spark.read.parquet(
        str(folder / "ingest" / "output" / "quarantine")
    ).toArrow()
    line_numbers = (
        results["ingest"].result()["log_seq"].to_pylist()
        + quarantined["line_no"].to_pylist()
    )
    assert [(n,) for n in sorted(line_numbers)] == collect_sorted_rows(
        run_sql(awkward_dir, "SELECT line_no FROM user_log_lines")
    )
    assert set(quarantined["reason"].to_pylist()) == {"header", "field_count", "action"}


def test_replay_writes_output_for_each_micro_batch(spark, awkward_dir, tmp_path):
    log = replay_table(
        spark, get_table_path(awkward_dir, "user_log"), USER_LOG_SCHEMA, batches=3
    )
    leaderboards.stream_hot_items(log, str(tmp_path)).wait()
    assert StoredTable(
        spark, str(tmp_path / "table"), leaderboards.ITEM_LEADERBOARD_SCHEMA
    ).batches() == ["0", "1", "2"]


def test_predictions_are_written_once_to_their_batch_directory(results, folder):
    row_counts = [
        len(pq.read_table(batch_dir))
        for batch_dir in sorted((folder / "scores/output/table").iterdir())
    ]
    assert row_counts == [len(results["scores"].result()) // 2] * 2


def test_micro_batch_emits_only_changed_first_actions(spark, tmp_path):
    batches = [
        [(50, 1, 7, 2), (51, 2, 7, 1)],
        [(60, 1, 7, 3)],
        [(40, 1, 7, 3), (61, 3, 8, 1)],
        [(30, 1, 7, 1)],
    ]
    (tmp_path / "arrivals").mkdir()
    for batch_id, actions in enumerate(batches):
        rows = [
            (log_seq, user, item, None, None, None, "1111", code)
            for log_seq, user, item, code in actions
        ]
        pq.write_table(
            create_arrow_table(rows, USER_LOG_SCHEMA),
            tmp_path / f"arrivals/{batch_id}.parquet",
        )
        os.utime(tmp_path / f"arrivals/{batch_id}.parquet", (batch_id, batch_id))

    log = read_parquet_stream(
        spark, str(tmp_path / "arrivals"), USER_LOG_SCHEMA, files_per_batch=1
    )
    emitted = []

    def collect_batch(_batch_id, deltas):
        emitted.append(collect_sorted_rows(deltas.drop("log_seq")))
        return True

    leaderboard_job = leaderboards.stream_hot_items_first_action(
        log, str(tmp_path / "board")
    )
    start_foreach_batch(
        leaderboards.compute_first_action_deltas(log),
        "update",
        collect_batch,
        str(tmp_path),
        None,
    ).awaitTermination()
    assert emitted == [
        [(7, None, 1), (7, None, 2)],
        [],
        [(7, 1, 1), (8, None, 1)],
        [(7, 1, -1)],
    ]
    assert collect_sorted_rows(leaderboard_job.wait()) == [(1, 7, 2), (2, 8, 1)]


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, results, folder):
    assert (
        "RocksDBStateStoreProvider"
        in (folder / "activity/output/checkpoint/offsets/0").read_text()
    )
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONF] == [None] * len(
        STATE_STORE_CONF
    )
