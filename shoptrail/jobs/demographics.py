"""Buyer demographics reports for a given day, built from raw exports."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.codes import SALE_DAY
from shoptrail.functions.text import exact_code
from shoptrail.operators.lines import (
    filter_field_count,
    filter_containing,
    parse_csv,
    parse_log_lines,
    parse_profile_lines,
)
from shoptrail.plans.demographics import (
    count_buyers_by_demographics,
    compute_buyer_shares,
)
from shoptrail.schemas import LOG_RECORD_SCHEMA, USER_INFO_SCHEMA
from shoptrail.sources.readers import read_lines


def report_buyer_shares(
    spark: SparkSession, log_path: str, profiles_path: str, day: str = SALE_DAY
) -> DataFrame:
    """Return counts, totals and shares of the day's buyers by gender and by age band.

    The exports are read as text lines. Headers and malformed lines are skipped. Codes require an exact string
    match, so an action of ``02`` does not count as a purchase.
    """
    log = parse_log_lines(
        filter_containing(read_lines(spark, log_path), f",{day},"), exact_code
    )
    profiles = parse_profile_lines(
        filter_field_count(read_lines(spark, profiles_path), len(USER_INFO_SCHEMA)),
        exact_code,
    )
    return compute_buyer_shares(log, profiles, day)


def report_buyer_counts(
    spark: SparkSession, log_path: str, profiles_path: str, day: str = SALE_DAY
) -> DataFrame:
    """Count the day's buyers by gender and by age code, excluding those with unknown age or gender.

    The exports are parsed as CSV with their declared schemas. Blank and unparsable fields become null. This
    includes every numeric column of a header row, so headers are filtered out wherever they appear.
    """
    log = parse_csv(
        filter_containing(read_lines(spark, log_path), day), LOG_RECORD_SCHEMA
    )
    profiles = parse_csv(read_lines(spark, profiles_path), USER_INFO_SCHEMA)
    return count_buyers_by_demographics(log, profiles, day)
