"""Buyer demographics by gender and age.

Shares and counts intentionally handle null ages differently. Shares include these buyers in the denominator, so the
age bands may sum to less than 1. Counts include only buyers whose age and gender are both known, and keep raw age
codes. In both, a buyer is counted once per profile row, regardless of the number of purchases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import (
    AGE_BANDS,
    FEMALE,
    GENDER_NAMES,
    MALE,
    REPEAT_BUYER,
    SALE_DAY,
)
from shoptrail.functions.numbers import ratio, sum_or_zero
from shoptrail.operators.aggregates import (
    bucket_shares,
    count_by,
    distinct_buyers,
    share_by,
)
from shoptrail.operators.filters import filter_labelled
from shoptrail.operators.joins import join_profiles
from shoptrail.operators.profiles import (
    filter_known_users_lenient,
    filter_known_users_strict,
    deduplicate_profiles,
)
from shoptrail.operators.reshape import expand_rows
from shoptrail.schemas import DEMOGRAPHIC_COLUMNS


def _get_buyer_profiles(
    log: DataFrame, profiles: DataFrame, day: str | None, by: Sequence[str] = ()
) -> DataFrame:
    return join_profiles(
        distinct_buyers(log, day, by),
        filter_known_users_lenient(profiles),
        distinct_users=not by,
    )


def compute_buyer_gender_share(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Compute the female and male shares of buyers on ``day``."""
    buyers = _get_buyer_profiles(log, profiles, day)
    return share_by(buyers, "gender", (FEMALE, MALE), weight="n_profiles")


def compute_buyer_age_share(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Compute the share of buyers on ``day`` in each of the seven age bands."""
    buyers = _get_buyer_profiles(log, profiles, day)
    return share_by(
        buyers, "age_range", AGE_BANDS, weight="n_profiles"
    ).withColumnRenamed("age_range", "age_band")


def compute_buyer_shares(
    log: DataFrame,
    profiles: DataFrame,
    day: str | None = SALE_DAY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute both gender and age shares, returning nine rows per group of the log columns ``by``."""
    buyers = _get_buyer_profiles(log, profiles, day, by)
    domains = {"gender": GENDER_NAMES, "age": AGE_BANDS}
    return bucket_shares(
        buyers.withColumnRenamed("age_range", "age"), domains, by, weight="n_profiles"
    )


def merchant_buyer_shares(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Compute the gender and age shares of each merchant's buyers on ``day``."""
    return compute_buyer_shares(log, profiles, day, by=["seller_id"])


def compute_daily_buyer_shares(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute buyer gender and age shares per day, for comparing the sale day with regular days."""
    return compute_buyer_shares(log, profiles, day=None, by=["time_stamp"])


def count_known_users(
    users: DataFrame, profiles: DataFrame, *columns: str, name: str = "count"
) -> DataFrame:
    """Count distinct users of known age and gender by the given profile columns."""
    known_users = join_profiles(
        users, filter_known_users_strict(profiles), distinct_users=True
    )
    return count_by(known_users, *columns, weight="n_profiles", name=name)


def count_buyers_by_gender(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Count buyers on ``day`` with known age and gender, grouped by gender."""
    return count_known_users(distinct_buyers(log, day), profiles, "gender")


def count_buyers_by_age(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Count buyers on ``day`` with known age and gender, grouped by age code."""
    return count_known_users(distinct_buyers(log, day), profiles, "age_range")


def count_buyers_by_demographics(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Count buyers by age and by gender in a single pass, as ``dimension``, ``code`` and ``count``."""
    crosstab = count_known_users(
        distinct_buyers(log, day), profiles, *DEMOGRAPHIC_COLUMNS, name="n"
    )
    unpivoted = expand_rows(
        crosstab,
        ({"dimension": name, "code": F.col(name)} for name in DEMOGRAPHIC_COLUMNS),
        keep=["n"],
    )
    return count_by(unpivoted, "dimension", "code", weight="n")


def compute_segment_repeat_rates(
    log: DataFrame, profiles: DataFrame, train_pairs: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Compute the share of users who bought on ``day`` and the repeat rate of labelled pairs, by age and gender."""
    buyers = distinct_buyers(log, day).withColumn("bought", F.lit(True))
    label_counts = (
        filter_labelled(train_pairs)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("label") == REPEAT_BUYER).alias("repeats"),
        )
    )
    n_users = F.count("*")
    n_buyers = F.count("bought")
    n_labelled = sum_or_zero("pairs")
    n_repeats = sum_or_zero("repeats")
    return (
        deduplicate_profiles(profiles)
        .join(buyers, "user_id", "left")
        .join(label_counts, "user_id", "left")
        .groupBy(*DEMOGRAPHIC_COLUMNS)
        .agg(
            n_users.alias("users"),
            n_buyers.alias("buyers"),
            ratio(n_buyers, n_users).alias("buyer_rate"),
            n_labelled.alias("labelled"),
            n_repeats.alias("repeaters"),
            ratio(n_repeats, n_labelled).alias("repeat_rate"),
        )
    )
