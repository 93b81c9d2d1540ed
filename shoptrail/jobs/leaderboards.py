"""Build leaderboards from raw exports and publish them as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.codes import SALE_DAY
from shoptrail.functions.text import exact_code
from shoptrail.operators.lines import (
    filter_field_count,
    filter_containing,
    parse_log_lines,
    parse_profile_lines,
)
from shoptrail.operators.ranking import LEADERBOARD_SIZE, top_k
from shoptrail.operators.reshape import union_all
from shoptrail.plans import leaderboards
from shoptrail.schemas import USER_INFO_SCHEMA
from shoptrail.sources.files import Folder
from shoptrail.sources.readers import read_lines
from shoptrail.sources.workspace import materialize
from shoptrail.sources.writers import (
    read_ranking,
    write_full_ranking,
    write_ranking_tsv,
    write_ranking_tuples,
)


def _read_leaderboards(
    spark: SparkSession, items_dir: str, merchants_dir: str, k: int
) -> DataFrame:
    leaderboard_paths = {"items": items_dir, "merchants": merchants_dir}
    return union_all(
        *(
            top_k(read_ranking(spark, path), "score", "id", k).select(
                F.lit(name).alias("board"), "*"
            )
            for name, path in leaderboard_paths.items()
        )
    )


def publish_sale_day_leaderboards(
    spark: SparkSession,
    log_path: str,
    profiles_path: str,
    items_dir: str,
    merchants_dir: str,
    day: str = SALE_DAY,
    k: int = LEADERBOARD_SIZE,
    overwrite: bool = False,
) -> DataFrame:
    """Write the day's top items, and its top merchants among shoppers under 30, as ``(id,score)`` lines.

    Headers and malformed lines are skipped. Fails fast with ``FileExistsError`` if either output exists, unless
    ``overwrite`` is set. Returns both leaderboards as read back from the files.
    """
    for path in (items_dir, merchants_dir):
        if not overwrite and Folder(spark, path).exists():
            raise FileExistsError(
                f"{path} exists; ask to overwrite it or choose another folder"
            )

    actions = parse_log_lines(
        filter_containing(read_lines(spark, log_path), f",{day},")
    )
    log = materialize(actions.drop("cat_id", "brand_id"), "day-log")
    profiles = parse_profile_lines(
        filter_field_count(read_lines(spark, profiles_path), len(USER_INFO_SCHEMA)),
        exact_code,
    )

    write_ranking_tuples(
        leaderboards.hot_items(log, day, k), "item_id", items_dir, overwrite
    )
    merchants = leaderboards.young_merchants(log, profiles, day=day, k=k)
    write_ranking_tuples(merchants, "seller_id", merchants_dir, overwrite)
    return _read_leaderboards(spark, items_dir, merchants_dir, k)


def publish_first_action_leaderboards(
    spark: SparkSession,
    log_path: str,
    profiles_path: str,
    items_dir: str,
    merchants_dir: str,
    day: str = SALE_DAY,
    k: int = LEADERBOARD_SIZE,
    legacy: bool = False,
) -> DataFrame:
    """Write first-action leaderboards for items, and for merchants among young shoppers, as ``id<TAB>score`` lines.

    The export's line order determines the first action; headers and malformed lines are skipped. Existing output
    is overwritten, so an interrupted run is safe to retry. The merchant leaderboard is written only after the item
    leaderboard succeeds. ``legacy`` reproduces previously published leaderboards, including their key collisions
    and use of ``item_id`` as the profile join key. Returns both leaderboards as read back from the files.
    """
    lines = read_lines(spark, log_path, numbered=True)
    items = leaderboards.rank_hot_items_by_first_action(
        parse_log_lines(filter_containing(lines, f",{day},")), day, k, legacy
    )
    write_ranking_tsv(items, "item_id", items_dir, overwrite=True)

    profiles = parse_profile_lines(read_lines(spark, profiles_path), exact_code)
    merchants = leaderboards.rank_merchants_for_young_shoppers_by_first_action(
        parse_log_lines(lines),
        profiles,
        probe="item_id" if legacy else "user_id",
        k=k,
        legacy_key=legacy,
    )
    write_ranking_tsv(merchants, "seller_id", merchants_dir, overwrite=True)
    return _read_leaderboards(spark, items_dir, merchants_dir, k)


def export_item_ranking(
    log: DataFrame, output_dir: str, day: str = SALE_DAY
) -> DataFrame:
    """Write all of the day's items as ``id<TAB>score`` lines in rank order, overwriting existing output."""
    ranking = leaderboards.item_ranking(log, day)
    write_full_ranking(ranking, "item_id", output_dir, overwrite=True)
    return ranking
