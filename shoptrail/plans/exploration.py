"""Exploratory data analysis: distributions of ages, genders, actions and days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import (
    ACTIONS,
    AGE_BANDS,
    AGES,
    FEMALE,
    MALE,
    UNKNOWN,
    UNKNOWN_BAND,
)
from shoptrail.functions.days import day_number
from shoptrail.operators.aggregates import count_by, value_frequencies
from shoptrail.operators.profiles import normalize_unknowns
from shoptrail.operators.reshape import project_columns, union_all
from shoptrail.operators.statistics import compute_histogram, profile_columns
from shoptrail.schemas import DEMOGRAPHIC_COLUMNS
from shoptrail.sources.workspace import checkpoint


def compute_code_frequencies(profiles: DataFrame, log: DataFrame) -> DataFrame:
    """Count profiles per defined age and gender code, including unknown, and log rows per defined action."""
    profile_codes = {"age_range": (UNKNOWN, *AGES), "gender": (UNKNOWN, FEMALE, MALE)}
    return union_all(
        value_frequencies(normalize_unknowns(profiles), profile_codes),
        value_frequencies(log, {"action_type": ACTIONS}),
    )


def compute_age_band_distribution(profiles: DataFrame) -> DataFrame:
    """Count profiles in each of the seven age bands, plus a band for unknown ages."""
    bands = {UNKNOWN_BAND: (UNKNOWN,), **AGE_BANDS}
    counts = value_frequencies(normalize_unknowns(profiles), {"age_range": bands})
    return project_columns(counts, ["code", "n"], rename={"code": "age_band"})


def compute_age_gender_crosstab(profiles: DataFrame) -> DataFrame:
    """Count profiles per observed combination of age code and gender."""
    return count_by(normalize_unknowns(profiles), *DEMOGRAPHIC_COLUMNS, name="n")


def compute_day_histogram(log: DataFrame, bins: int = 9) -> DataFrame:
    """Count log rows per equal-width bin of the day number. Each distinct day is parsed once, after aggregation."""
    daily_counts = checkpoint(count_by(log, "time_stamp", name="rows"))
    return compute_histogram(
        daily_counts.withColumn("day", day_number(F.col("time_stamp"))),
        "day",
        bins,
        weight="rows",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the data type and completeness of every column in the given tables."""
    return union_all(
        *(
            profile_columns(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        )
    )
