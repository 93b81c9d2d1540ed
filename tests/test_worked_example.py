"""Test the batch jobs end to end on CSV inputs, via the CLI and plans, against manually calculated results."""

import pytest
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.jobs import leaderboards as board_jobs
from shoptrail.jobs.demographics import report_buyer_counts, report_buyer_shares
from shoptrail.jobs.features import load_features
from shoptrail.jobs.ingest import read_ingested_log
from shoptrail.plans import leaderboards
from shoptrail.queries.catalog import QUERIES
from shoptrail.schemas import USER_INFO_SCHEMA, USER_LOG_SCHEMA
from shoptrail.sources.readers import read_input
from tests import marketplaces
from tests.helpers import read_output_lines, collect_sorted_rows


@pytest.fixture
def exports(tmp_path):
    csv_contents = {
        "train": marketplaces.EXAMPLE_TRAIN,
        "test": marketplaces.EXAMPLE_TEST,
        "profiles": marketplaces.EXAMPLE_PROFILES,
        "log": marketplaces.EXAMPLE_LOG,
    }
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return {name: str(tmp_path / f"{name}.csv") for name in csv_contents}


@pytest.fixture
def board_arguments(spark, exports, tmp_path):
    return [
        exports["log"],
        exports["profiles"],
        str(tmp_path / "items"),
        str(tmp_path / "merchants"),
    ]


def test_sale_day_leaderboards_sum_action_codes_and_overwrite_only_with_flag(
    board_arguments, tmp_path
):
    main(["sale-day-boards", *board_arguments])
    assert read_output_lines(tmp_path / "items") == [
        "(3,9)",
        "(23,7)",
        "(24,4)",
        "(25,4)",
        "(26,0)",
    ]
    assert read_output_lines(tmp_path / "merchants") == [
        "(100,5)",
        "(200,4)",
        "(300,0)",
    ]
    assert len(list((tmp_path / "items").glob("part-*"))) == 1

    with pytest.raises(FileExistsError):
        main(["sale-day-boards", *board_arguments])
    main(
        [
            "sale-day-boards",
            *board_arguments,
            "--overwrite",
            "--day",
            "0511",
            "--top",
            "1",
        ]
    )
    assert read_output_lines(tmp_path / "items") == ["(24,1)"]


def test_first_action_leaderboards_use_line_order_and_overwrite_output(
    board_arguments, tmp_path
):
    (tmp_path / "items").mkdir()
    (tmp_path / "items" / "part-stale").write_text("1\t1\n")
    main(["first-action-boards", *board_arguments])
    assert read_output_lines(tmp_path / "items") == ["3\t7", "23\t4", "24\t4", "25\t4"]
    assert read_output_lines(tmp_path / "merchants") == ["200\t5", "100\t3", "300\t0"]


def test_merchant_leaderboard_is_not_written_if_item_write_fails(
    board_arguments, tmp_path, monkeypatch
):
    def raise_disk_full(leaderboard, key, path, overwrite):
        assert key == "item_id"
        raise OSError("no space left")

    monkeypatch.setattr(board_jobs, "write_ranking_tsv", raise_disk_full)
    with pytest.raises(OSError):
        main(["first-action-boards", *board_arguments])
    assert not (tmp_path / "merchants").exists()


def test_legacy_options_reproduce_key_collision_and_item_id_lookup(spark, exports):
    log = read_input(spark, exports["log"], USER_LOG_SCHEMA)
    profiles = read_input(spark, exports["profiles"], USER_INFO_SCHEMA)
    legacy_ranking = leaderboards.rank_hot_items_by_first_action(log, legacy_key=True)
    assert collect_sorted_rows(legacy_ranking) == [
        (1, 3, 5),
        (2, 23, 4),
        (3, 24, 4),
        (4, 25, 4),
    ]
    assert collect_sorted_rows(
        leaderboards.rank_merchants_for_young_shoppers_by_first_action(
            log, profiles, probe="item_id"
        )
    ) == [(1, 200, 7)]


def test_legacy_flag_writes_legacy_leaderboards(board_arguments, tmp_path):
    main(["first-action-boards", *board_arguments, "--legacy"])
    assert read_output_lines(tmp_path / "items") == ["3\t5", "23\t4", "24\t4", "25\t4"]
    assert read_output_lines(tmp_path / "merchants") == ["200\t7"]


def test_catalog_queries_run_on_imported_tables(spark, exports, tmp_path):
    tables_dir = str(tmp_path / "tables")
    main(["import-exports", *exports.values(), tables_dir])
    assert collect_sorted_rows(QUERIES["young_merchants"](spark, tables_dir)) == [
        (1, 100, 5),
        (2, 200, 4),
        (3, 300, 0),
    ]
    assert collect_sorted_rows(QUERIES["class_balance"](spark, tables_dir)) == [
        (0, 4, 5, 0.8),
        (1, 1, 5, 0.2),
    ]
    rejected_df = QUERIES["rejected_lines"](spark, tables_dir).filter(
        "reason <> 'header'"
    )
    assert collect_sorted_rows(rejected_df.select("line_no", "line")) == [
        (6, "5,3,"),
        (17, "2,26,5,300,8,1111,"),
    ]


def test_buyer_shares_include_missing_age_in_total(spark, exports):
    shares = report_buyer_shares(spark, exports["log"], exports["profiles"]).collect()
    expected = {
        "female": 4,
        "male": 3,
        "<18": 0,
        "18-24": 1,
        "25-29": 1,
        "30-34": 1,
        "35-39": 0,
        "40-49": 1,
        ">=50": 2,
    }
    assert {row.bucket: row.n for row in shares} == expected
    assert all(row.total == 7 and row.share == row.n / 7 for row in shares)


def test_buyer_counts_exclude_missing_age_and_do_not_merge_oldest_age_ranges(
    spark, exports
):
    counts = collect_sorted_rows(
        report_buyer_counts(spark, exports["log"], exports["profiles"])
    )
    assert counts == [
        *(("age_range", code, 1) for code in (2, 3, 4, 6, 7, 8)),
        ("gender", 0, 4),
        ("gender", 1, 2),
    ]


@pytest.mark.parametrize(
    ("command", "expected"),
    [("buyer-shares", "|gender|female|4|7|"), ("buyer-counts", "|gender|1|2|")],
)
def test_reports_are_printed(spark, exports, capsys, command, expected):
    main([command, exports["log"], exports["profiles"]])
    assert expected in capsys.readouterr().out.replace(" ", "")


def test_saved_features_are_forward_filled_and_preserve_leading_nulls(
    spark, exports, tmp_path
):
    main(["save-features", *exports.values(), str(tmp_path / "out")])
    train_df, test_df = load_features(spark, str(tmp_path / "out"))
    assert [row[1:] for row in collect_sorted_rows(train_df)] == [
        (3, 999, 0, 4, 0, *[None] * 8),
        (1, 100, 1, 2, 0, 4, 2, 2, 2, 1, 1, 1, 1),
        (4, 999, 0, -1, 1, 4, 2, 2, 2, 1, 1, 1, 1),
        (2, 200, 0, 3, 1, 2, 1, 1, 1, 0, 0, 2, 0),
        (99, 300, 0, 3, 1, 1, 1, 1, 1, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(test_df) == collect_sorted_rows(train_df.drop("label"))
    assert read_output_lines(tmp_path / "out" / "test_features")[0].startswith(
        "row_id,user_id,merchant_id,age_range,"
    )


def test_ingest_routes_every_line_to_table_or_quarantine(spark, exports, tmp_path):
    table_dir = tmp_path / "table"
    quarantine_dir = tmp_path / "quarantine"
    (table_dir / "day=0101").mkdir(parents=True)
    main(["ingest-log", exports["log"], str(table_dir), str(quarantine_dir)])

    assert sorted(partition_dir.name for partition_dir in table_dir.glob("day=*")) == [
        "day=0511",
        "day=1111",
    ]
    assert collect_sorted_rows(
        read_ingested_log(spark, str(table_dir), day="0511")
    ) == [(6, 1, 24, 6, 100, 7, "0511", 1)]
    assert collect_sorted_rows(
        read_ingested_log(spark, str(table_dir)).select("log_seq")
    ) == [(n,) for n in range(2, 17)]
    quarantined_df = spark.read.parquet(str(quarantine_dir)).select(
        "line_no", "reason", F.length("line") > 0
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "header", True),
        (17, "field_count", True),
    ]
