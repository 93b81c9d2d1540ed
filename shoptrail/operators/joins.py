"""Joins between actions, profiles, pairs and features. Null join keys never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.profiles import deduplicate_profiles
from shoptrail.operators.skew import lookup_join
from shoptrail.schemas import PAIR_KEY_COLUMNS


def weighted_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profile rows, recording their count as the weight ``n_profiles``, unless that column exists."""
    if "n_profiles" in profiles.columns:
        return profiles
    return profiles.groupBy(*profiles.columns).agg(F.count("*").alias("n_profiles"))


def join_profiles(
    df: DataFrame, profiles: DataFrame, distinct_users: bool = False
) -> DataFrame:
    """Inner join on ``user_id``, adding the profile's other columns and ``n_profiles``.

    A row counts once for each profile row of its user. Duplicate profile rows are first aggregated into the weight
    ``n_profiles``, which avoids join fan-out for users who are frequent on both sides. Set ``distinct_users`` to
    skip hot key detection when ``df`` has one row per user.
    """
    weighted = weighted_profiles(profiles)
    return (
        df.join(weighted, "user_id")
        if distinct_users
        else lookup_join(df, weighted, ["user_id"])
    )


def semi_join_cohort(
    log: DataFrame, cohort: DataFrame, join_key: str = "user_id"
) -> DataFrame:
    """Keep the rows whose ``join_key`` column matches a ``user_id`` in the cohort."""
    members = cohort.select(F.col("user_id").alias(join_key)).distinct()
    return lookup_join(log, members, [join_key], "left_semi")


def attach_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each pair's cleaned ``age_range`` and ``gender``, which are null for users without a profile."""
    return lookup_join(pairs, deduplicate_profiles(profiles), ["user_id"], "left")


def attach_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Left join a feature table with one row per user and merchant. Unmatched pairs get null features."""
    return lookup_join(pairs, features, PAIR_KEY_COLUMNS, "left")


def attach_columns(left: DataFrame, right: DataFrame, on: str = "row_id") -> DataFrame:
    """Combine the columns of two tables with an inner join on a unique row id."""
    return left.join(right, on)
