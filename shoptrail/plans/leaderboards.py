"""Item and merchant popularity leaderboards.

The popularity score is the sum of action codes: 1 for an add-to-cart, 2 for a purchase and 3 for a favourite.
All-action leaderboards count every action. First-action leaderboards deduplicate by user and item, so repeated
actions by one user cannot inflate an item's score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import AGES, CLICK, SALE_DAY, UNDER_30, UNDER_35
from shoptrail.functions.numbers import ratio
from shoptrail.functions.shoppers import age_band
from shoptrail.functions.text import pair_key
from shoptrail.operators.aggregates import action_score
from shoptrail.operators.filters import drop_null_rows, filter_day, filter_non_clicks
from shoptrail.operators.joins import join_profiles, semi_join_cohort
from shoptrail.operators.ordering import keep_first
from shoptrail.operators.profiles import filter_age_cohort
from shoptrail.operators.ranking import (
    LEADERBOARD_SIZE,
    rank_all,
    top_k,
    top_k_per_group,
)
from shoptrail.operators.reshape import union_all
from shoptrail.operators.skew import fits_broadcast


def hot_items(
    log: DataFrame, day: str = SALE_DAY, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` items by popularity score on ``day``."""
    return top_k(action_score(filter_day(log, day), "item_id"), "score", "item_id", k)


def first_actions(log: DataFrame, legacy_key: bool = False) -> DataFrame:
    """Deduplicate the log to the earliest row per user and item, adding each pair's original row count.

    With ``legacy_key``, deduplicate on the two ids concatenated without a separator, as legacy leaderboards do.
    Pairs such as (1, 23) and (12, 3) then collide, and the later one is dropped.
    """
    actions = drop_null_rows(log, ["user_id", "item_id"])
    if not legacy_key:
        return keep_first(actions, ["user_id", "item_id"])
    keyed_actions = actions.withColumn(
        "legacy_key", pair_key(F.col("user_id"), F.col("item_id"), sep="")
    )
    return keep_first(keyed_actions, ["legacy_key"]).drop("legacy_key")


def get_first_non_click_actions(
    log: DataFrame, day: str = SALE_DAY, legacy_key: bool = False
) -> DataFrame:
    """Return the first non-click action per user and item on ``day``."""
    actions = filter_non_clicks(filter_day(log, day))
    return first_actions(
        actions.select("log_seq", "user_id", "item_id", "action_type"), legacy_key
    )


def rank_hot_items_by_first_action(
    log: DataFrame,
    day: str = SALE_DAY,
    k: int = LEADERBOARD_SIZE,
    legacy_key: bool = False,
) -> DataFrame:
    """Return the top ``k`` items on ``day``, scoring only the first non-click action per user and item."""
    return top_k(
        action_score(get_first_non_click_actions(log, day, legacy_key), "item_id"),
        "score",
        "item_id",
        k,
    )


def compute_merchant_scores(log: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Compute popularity scores per merchant, segmented by the ``shoppers`` columns other than ``user_id``."""
    segment_columns = [
        name for name in shoppers.columns if name not in ("user_id", "n_profiles")
    ]
    user_scores = join_profiles(action_score(log, "user_id", "seller_id"), shoppers)
    return user_scores.groupBy(*segment_columns, "seller_id").agg(
        F.sum(F.col("score") * F.col("n_profiles")).alias("score")
    )


def select_young_shoppers(
    profiles: DataFrame, ages: Sequence[int] = UNDER_30
) -> DataFrame:
    """Select ``user_id`` from profiles with an age code in ``ages`` and a non-null gender.

    Duplicates are kept, so an action is scored once per matching profile.
    """
    return filter_age_cohort(drop_null_rows(profiles, ["gender"]), ages).select(
        "user_id"
    )


def young_merchants(
    log: DataFrame,
    profiles: DataFrame,
    ages: Sequence[int] = UNDER_30,
    day: str = SALE_DAY,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``k`` merchants by popularity among young shoppers on ``day``."""
    return top_k(
        compute_merchant_scores(
            filter_day(log, day), select_young_shoppers(profiles, ages)
        ),
        "score",
        "seller_id",
        k,
    )


def rank_merchants_for_young_shoppers_by_first_action(
    log: DataFrame,
    profiles: DataFrame,
    ages: Sequence[int] = UNDER_35,
    probe: str = "user_id",
    k: int = LEADERBOARD_SIZE,
    legacy_key: bool = False,
) -> DataFrame:
    """Return the top ``k`` merchants among young shoppers across all days, scoring only first actions.

    Clicks count as first actions here, so a purchase that follows a click on the same item is not scored.
    ``probe`` is the log-side join key: ``probe='item_id'`` matches item ids against the cohort's user ids. That
    has no business meaning, but it reproduces legacy leaderboards that were published that way.
    """
    actions = drop_null_rows(log, ["action_type"]).select(
        "log_seq", "user_id", "item_id", "seller_id", "action_type"
    )
    cohort = filter_age_cohort(profiles, ages)
    if legacy_key or fits_broadcast(cohort):
        cohort_actions = first_actions(
            semi_join_cohort(actions, cohort, probe), legacy_key
        )
    else:
        # The semi join keeps all or none of a user-item pair's rows, so deduplicate first to reduce the shuffle.
        cohort_actions = semi_join_cohort(
            first_actions(actions).drop("log_seq", "n_rows"), cohort, probe
        )
    return top_k(action_score(cohort_actions, "seller_id"), "score", "seller_id", k)


def age_band_merchants(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` merchants per age band on ``day``, scored as in ``young_merchants``."""
    valid_profiles = filter_age_cohort(drop_null_rows(profiles, ["gender"]), AGES)
    shoppers = valid_profiles.select(
        "user_id", age_band(F.col("age_range")).alias("age_band")
    )
    return top_k_per_group(
        compute_merchant_scores(filter_day(log, day), shoppers),
        "age_band",
        "score",
        "seller_id",
        k,
    )


def item_ranking(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Rank all items by popularity score on ``day`` and return them in rank order."""
    return rank_all(action_score(filter_day(log, day), "item_id"), "score", "item_id")


def daily_hot_items(log: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` items by popularity score for each day."""
    return top_k_per_group(
        action_score(log, "time_stamp", "item_id"), "time_stamp", "score", "item_id", k
    )


def category_hot_items(log: DataFrame, day: str = SALE_DAY, k: int = 10) -> DataFrame:
    """Return the top ``k`` items per category on ``day``, with each item's share of the category's total score."""
    scores = action_score(filter_day(log, day), "cat_id", "item_id")
    category_totals = scores.groupBy("cat_id").agg(
        F.sum("score").alias("category_score")
    )
    top_items = top_k_per_group(scores, "cat_id", "score", "item_id", k)
    return top_items.join(category_totals, "cat_id").withColumn(
        "share", ratio("score", "category_score")
    )


def compare_leaderboards(
    log: DataFrame, day: str = SALE_DAY, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the all-action and first-action scores and ranks for items on either leaderboard.

    A much higher rank on the all-action leaderboard means the item's score is inflated by repeated actions.
    """
    # Null the user id on rows that cannot be a first action, so they aggregate per item before the shuffle.
    shopper = F.when(F.col("action_type") != CLICK, F.col("user_id")).alias("shopper")
    scores = (
        drop_null_rows(filter_day(log, day), ["item_id", "action_type"])
        .groupBy("item_id", shopper)
        .agg(
            F.sum("action_type").alias("all"),
            F.min_by("action_type", "log_seq").alias("first"),
        )
        .groupBy("item_id")
        .agg(
            F.sum("all").alias("score_all"),
            F.sum(F.when(F.col("shopper").isNotNull(), F.col("first"))).alias(
                "score_first"
            ),
        )
    )
    all_action_ranks = top_k(scores, "score_all", "item_id", k).withColumnRenamed(
        "place", "place_all"
    )
    # Nulls sort last. Dropping them after the top-k limit lets both leaderboards share one aggregation.
    first_action_ranks = drop_null_rows(
        top_k(scores, "score_first", "item_id", k), ["score_first"]
    )
    combined_ranks = union_all(
        all_action_ranks, first_action_ranks.withColumnRenamed("place", "place_first")
    )
    columns = ("score_all", "score_first", "place_all", "place_first")
    return combined_ranks.groupBy("item_id").agg(
        *(F.max(name).alias(name) for name in columns)
    )
