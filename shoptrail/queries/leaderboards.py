"""Item and merchant leaderboard queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.leaderboards import (
    export_item_ranking,
    publish_first_action_leaderboards,
    publish_sale_day_leaderboards,
)
from shoptrail.plans import leaderboards
from shoptrail.queries.sql_fragments import (
    AGE_BANDS_SQL,
    PARSED_LOG_SQL,
    leaderboard_sql,
    split_fields_sql,
    parse_integer_sql,
)
from shoptrail.sources.readers import read_table, read_tables, get_table_path
from shoptrail.sources.workspace import new_workspace_path

_SALE_DAY_SQL = "SELECT * FROM user_log WHERE time_stamp = '1111'"


def _first_actions_sql(actions_sql: str, key: str = "user_id, item_id") -> str:
    return f"""
        SELECT * FROM ({actions_sql}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND action_type IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY log_seq) = 1
    """


def _young_shopper_actions_sql(probe: str) -> str:
    return f"SELECT * FROM user_log WHERE {probe} IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3, 4))"


HOT_ITEMS_SQL = leaderboard_sql(_SALE_DAY_SQL, "item_id")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most popular items on the sale day."""
    return leaderboards.hot_items(read_table(spark, data_dir, "user_log"))


_FIRST_NON_CLICKS_SQL = _first_actions_sql(f"{_SALE_DAY_SQL} AND action_type <> 0")
HOT_ITEMS_FIRST_ACTION_SQL = leaderboard_sql(_FIRST_NON_CLICKS_SQL, "item_id")


def hot_items_first_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day items, scoring only each shopper's first non-click action per item."""
    return leaderboards.rank_hot_items_by_first_action(
        read_table(spark, data_dir, "user_log")
    )


YOUNG_MERCHANTS_SQL = leaderboard_sql(
    f"""SELECT * FROM ({_SALE_DAY_SQL}) JOIN user_info USING (user_id)
        WHERE age_range IN (1, 2, 3) AND gender IS NOT NULL""",
    "seller_id",
)


def young_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants among shoppers under 30."""
    return leaderboards.young_merchants(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


YOUNG_MERCHANTS_FIRST_ACTION_SQL = leaderboard_sql(
    _first_actions_sql(_young_shopper_actions_sql("user_id")), "seller_id"
)


def young_merchants_first_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants across all days, scored by the first actions of shoppers under 35."""
    return leaderboards.rank_merchants_for_young_shoppers_by_first_action(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


YOUNG_MERCHANTS_ITEM_PROBE_SQL = leaderboard_sql(
    _first_actions_sql(_young_shopper_actions_sql("item_id")), "seller_id"
)


def young_merchants_item_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants using the legacy join of ``item_id`` to young shoppers' ``user_id``, for reconciliation."""
    log_df, profiles_df = read_tables(spark, data_dir, "user_log", "user_info")
    return leaderboards.rank_merchants_for_young_shoppers_by_first_action(
        log_df, profiles_df, probe="item_id"
    )


_LEGACY_KEY_SQL = "concat(user_id, item_id)"
HOT_ITEMS_LEGACY_SQL = leaderboard_sql(
    _first_actions_sql(f"{_SALE_DAY_SQL} AND action_type <> 0", _LEGACY_KEY_SQL),
    "item_id",
)


def hot_items_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy first-action item leaderboard, including its deduplication key collisions."""
    return leaderboards.rank_hot_items_by_first_action(
        read_table(spark, data_dir, "user_log"), legacy_key=True
    )


YOUNG_MERCHANTS_LEGACY_SQL = leaderboard_sql(
    _first_actions_sql(_young_shopper_actions_sql("item_id"), _LEGACY_KEY_SQL),
    "seller_id",
)


def young_merchants_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy merchant leaderboard, including its ``item_id`` join and deduplication key collisions."""
    log_df, profiles_df = read_tables(spark, data_dir, "user_log", "user_info")
    return leaderboards.rank_merchants_for_young_shoppers_by_first_action(
        log_df, profiles_df, probe="item_id", legacy_key=True
    )


AGE_BAND_MERCHANTS_SQL = leaderboard_sql(
    f"""SELECT * FROM ({_SALE_DAY_SQL}) JOIN user_info USING (user_id)
        JOIN ({AGE_BANDS_SQL}) ON list_contains(codes, age_range) WHERE gender IS NOT NULL""",
    "seller_id",
    group="age_band",
)


def age_band_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants per age band."""
    return leaderboards.age_band_merchants(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


ITEM_RANKING_SQL = f"""
    SELECT row_number() OVER (ORDER BY sum(action_type) DESC, item_id) AS place,
           item_id, sum(action_type)::BIGINT AS score
    FROM ({_SALE_DAY_SQL}) WHERE item_id IS NOT NULL AND action_type IS NOT NULL GROUP BY item_id
"""


def item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sale-day items and export the sorted list."""
    return export_item_ranking(
        read_table(spark, data_dir, "user_log"),
        new_workspace_path(spark, "item-ranking"),
    )


DAILY_HOT_ITEMS_SQL = leaderboard_sql(
    "SELECT * FROM user_log WHERE time_stamp IS NOT NULL", "item_id", "time_stamp"
)


def daily_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items per day."""
    return leaderboards.daily_hot_items(read_table(spark, data_dir, "user_log"))


CATEGORY_HOT_ITEMS_SQL = f"""
    SELECT *, score / nullif(category_score, 0) AS share
    FROM ({leaderboard_sql(_SALE_DAY_SQL, "item_id", "cat_id", k=10)})
    JOIN (SELECT cat_id, sum(action_type)::BIGINT AS category_score FROM ({_SALE_DAY_SQL})
          WHERE item_id IS NOT NULL GROUP BY cat_id) USING (cat_id)
"""


def category_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sale-day items per category, with each item's share of the category score."""
    return leaderboards.category_hot_items(read_table(spark, data_dir, "user_log"))


LEADERBOARD_COMPARISON_SQL = f"""
    SELECT item_id, score_all, score_first, CASE WHEN by_all <= 100 THEN by_all::INT END AS place_all,
           CASE WHEN by_first <= 100 AND score_first IS NOT NULL THEN by_first::INT END AS place_first
    FROM (SELECT item_id, score AS score_all, score_first, place AS by_all,
                 row_number() OVER (ORDER BY score_first DESC NULLS LAST, item_id) AS by_first
          FROM ({ITEM_RANKING_SQL})
          LEFT JOIN (SELECT item_id, sum(action_type)::BIGINT AS score_first FROM ({_FIRST_NON_CLICKS_SQL})
                     GROUP BY item_id) USING (item_id))
    WHERE place_all IS NOT NULL OR place_first IS NOT NULL
"""


def leaderboard_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the all-action and first-action item leaderboards for the sale day."""
    return leaderboards.compare_leaderboards(read_table(spark, data_dir, "user_log"))


def _build_leaderboard_paths(spark: SparkSession, data_dir: str) -> list[str]:
    input_paths = [
        get_table_path(data_dir, table)
        for table in ("user_log_lines", "user_info_lines")
    ]
    return [
        *input_paths,
        new_workspace_path(spark, "item-board"),
        new_workspace_path(spark, "merchant-board"),
    ]


def _union_leaderboards_sql(items: str, merchants: str) -> str:
    return f"""
        SELECT 'items' AS board, place, item_id AS id, score FROM ({leaderboard_sql(items, "item_id")})
        UNION ALL SELECT 'merchants', * FROM ({leaderboard_sql(merchants, "seller_id")})
    """


_PROFILE_FIELDS_SQL = f"SELECT {parse_integer_sql('f[1]')} AS user_id, f FROM ({split_fields_sql('user_info_lines')})"

SALE_DAY_LEADERBOARDS_JOB_SQL = _union_leaderboards_sql(
    f"{PARSED_LOG_SQL} AND time_stamp = '1111'",
    f"""SELECT * FROM ({PARSED_LOG_SQL}) JOIN ({_PROFILE_FIELDS_SQL}) USING (user_id)
        WHERE time_stamp = '1111' AND len(f) = 3 AND f[2] IN ('1', '2', '3')""",
)


def sale_day_leaderboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sale-day item and merchant leaderboards from the raw exports."""
    return publish_sale_day_leaderboards(
        spark, *_build_leaderboard_paths(spark, data_dir)
    )


FIRST_ACTION_LEADERBOARDS_JOB_SQL = _union_leaderboards_sql(
    _first_actions_sql(
        f"{PARSED_LOG_SQL} AND time_stamp = '1111' AND action_type <> 0"
    ),
    _first_actions_sql(
        f"""SELECT * FROM ({PARSED_LOG_SQL})
            WHERE user_id IN (SELECT user_id FROM ({_PROFILE_FIELDS_SQL}) WHERE f[2] IN ('1', '2', '3', '4'))"""
    ),
)


def first_action_leaderboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first-action item and merchant leaderboards from the raw exports."""
    return publish_first_action_leaderboards(
        spark, *_build_leaderboard_paths(spark, data_dir)
    )
