"""Filtering and cleaning of user profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import UNDER_30, UNKNOWN, UNKNOWN_AGE, UNKNOWN_GENDER
from shoptrail.functions.shoppers import recode_unknown


def filter_age_cohort(
    profiles: DataFrame, age_codes: Sequence[int] = UNDER_30
) -> DataFrame:
    """Keep the profiles with one of the given age codes."""
    return profiles.filter(F.col("age_range").isin(*age_codes))


def filter_known_users_lenient(profiles: DataFrame) -> DataFrame:
    """Drop profiles with a null gender, or with age or gender coded as unknown. Null ages are kept."""
    return profiles.filter(
        ~F.col("age_range").eqNullSafe(UNKNOWN_AGE)
        & (F.col("gender") != UNKNOWN_GENDER)
    )


def filter_known_users_strict(profiles: DataFrame) -> DataFrame:
    """Keep profiles whose age and gender are both known and non-null."""
    return profiles.filter(
        (F.col("age_range") > UNKNOWN_AGE) & (F.col("gender") < UNKNOWN_GENDER)
    )


def normalize_unknowns(profiles: DataFrame, fill_value: int = UNKNOWN) -> DataFrame:
    """Replace null and unknown ages and genders with ``fill_value``."""
    return profiles.withColumns(
        {
            "age_range": recode_unknown(F.col("age_range"), UNKNOWN_AGE, fill_value),
            "gender": recode_unknown(F.col("gender"), UNKNOWN_GENDER, fill_value),
        }
    )


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return one normalized profile per user, taking the maximum (age, gender) to prefer known values."""
    # Packing the sort key into a long instead of a struct allows hash aggregation rather than sort aggregation.
    sort_key = F.col("age_range").cast("long") * 2**32 + (
        F.col("gender").cast("long") + 2**31
    )
    return (
        normalize_unknowns(profiles.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(
            F.max("age_range").alias("age_range"),
            F.max_by("gender", sort_key).alias("gender"),
        )
    )
