"""Queries for buyer demographics by gender and age."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.demographics import report_buyer_counts, report_buyer_shares
from shoptrail.plans import demographics
from shoptrail.queries.sql_fragments import (
    AGE_BANDS_SQL,
    ONE_PROFILE_PER_USER_SQL,
    SALE_DAY_BUYERS_SQL,
    SHARE_BUCKETS_SQL,
    split_fields_sql,
    parse_integer_sql,
)
from shoptrail.sources.readers import read_tables, get_table_path

_LENIENT_PROFILES_SQL = (
    "SELECT * FROM user_info WHERE gender <> 2 AND age_range IS DISTINCT FROM 0"
)
_LENIENT_BUYERS_SQL = f"{_LENIENT_PROFILES_SQL} AND user_id IN ({SALE_DAY_BUYERS_SQL})"
KNOWN_BUYERS_SQL = f"SELECT * FROM user_info WHERE gender < 2 AND age_range > 0 AND user_id IN ({SALE_DAY_BUYERS_SQL})"

BUYER_GENDER_SHARE_SQL = f"""
    WITH buyers AS ({_LENIENT_BUYERS_SQL})
    SELECT *, n / nullif(total, 0) AS share
    FROM (SELECT code AS gender, (SELECT count(*) FROM buyers WHERE buyers.gender = code) AS n,
                 (SELECT count(*) FROM buyers) AS total
          FROM (VALUES (0), (1)) genders(code))
"""


def buyer_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the female and male shares of sale-day buyers."""
    return demographics.compute_buyer_gender_share(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


BUYER_AGE_SHARE_SQL = f"""
    WITH buyers AS ({_LENIENT_BUYERS_SQL})
    SELECT *, n / nullif(total, 0) AS share
    FROM (SELECT age_band, (SELECT count(*) FROM buyers WHERE list_contains(codes, age_range)) AS n,
                 (SELECT count(*) FROM buyers) AS total
          FROM ({AGE_BANDS_SQL}))
"""


def buyer_age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sale-day buyers in each age band."""
    return demographics.compute_buyer_age_share(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


BUYER_GENDER_COUNTS_SQL = (
    f"SELECT gender, count(*) AS count FROM ({KNOWN_BUYERS_SQL}) GROUP BY gender"
)


def buyer_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale-day buyers with known age and gender, grouped by gender."""
    return demographics.count_buyers_by_gender(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


BUYER_AGE_COUNTS_SQL = (
    f"SELECT age_range, count(*) AS count FROM ({KNOWN_BUYERS_SQL}) GROUP BY age_range"
)


def buyer_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale-day buyers with known age and gender, grouped by age code."""
    return demographics.count_buyers_by_age(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


def _group_shares_sql(group: str, condition: str) -> str:
    return f"""
        SELECT {group}, dimension, bucket,
               count(*) FILTER (list_contains(codes, IF(dimension = 'age', age_range, gender))) AS n,
               count(*) AS total, n / total AS share
        FROM (SELECT DISTINCT {group}, user_id FROM user_log
              WHERE action_type = 2 AND {group} IS NOT NULL AND {condition})
        JOIN ({_LENIENT_PROFILES_SQL}) USING (user_id), ({SHARE_BUCKETS_SQL})
        GROUP BY {group}, dimension, bucket
    """


MERCHANT_BUYER_SHARES_SQL = _group_shares_sql("seller_id", "time_stamp = '1111'")


def merchant_buyer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender and age shares of sale-day buyers per merchant."""
    return demographics.merchant_buyer_shares(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


DAILY_BUYER_SHARES_SQL = _group_shares_sql("time_stamp", "TRUE")


def daily_buyer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender and age shares of buyers per day."""
    return demographics.compute_daily_buyer_shares(
        *read_tables(spark, data_dir, "user_log", "user_info")
    )


SEGMENT_REPEAT_RATES_SQL = f"""
    SELECT age_range, gender, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (user_id IN ({SALE_DAY_BUYERS_SQL})) AS buyers,
           buyers / users AS buyer_rate,
           count(*) FILTER (label IN (0, 1)) AS labelled, count(*) FILTER (label = 1) AS repeaters,
           repeaters / nullif(labelled, 0) AS repeat_rate
    FROM ({ONE_PROFILE_PER_USER_SQL}) LEFT JOIN train_pairs USING (user_id)
    GROUP BY age_range, gender
"""


def segment_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase and repeat-purchase rates per age and gender segment."""
    return demographics.compute_segment_repeat_rates(
        *read_tables(spark, data_dir, "user_log", "user_info", "train_pairs")
    )


BUYER_SHARES_JOB_SQL = f"""
    WITH buyers AS (
        SELECT f[2] AS age, f[3] AS gender FROM ({split_fields_sql("user_info_lines")})
        WHERE len(f) = 3 AND f[2] <> '0' AND f[3] <> '2' AND {parse_integer_sql("f[1]")} IN (
            SELECT {parse_integer_sql("f[1]")} FROM ({split_fields_sql("user_log_lines")})
            WHERE len(f) = 7 AND f[6] = '1111' AND f[7] = '2'))
    SELECT *, n / nullif(total, 0) AS share
    FROM (SELECT dimension, bucket,
                 (SELECT count(*) FROM buyers
                  WHERE list_contains(codes::VARCHAR[], IF(dimension = 'age', age, gender))) AS n,
                 (SELECT count(*) FROM buyers) AS total
          FROM ({SHARE_BUCKETS_SQL}))
"""


def buyer_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender and age shares of sale-day buyers from the raw exports."""
    return report_buyer_shares(
        spark,
        get_table_path(data_dir, "user_log_lines"),
        get_table_path(data_dir, "user_info_lines"),
    )


def _csv_fields_sql(table: str) -> str:
    return f"""
        SELECT [regexp_replace(field, '^"(.*)"$', '\\1')
                FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1)] AS f
        FROM {table}
    """


BUYER_COUNTS_JOB_SQL = f"""
    WITH buyers AS (
        SELECT {parse_integer_sql("f[2]", "INT")} AS age_range, {parse_integer_sql("f[3]", "INT")} AS gender
        FROM ({_csv_fields_sql("user_info_lines")})
        WHERE gender < 2 AND age_range > 0 AND {parse_integer_sql("f[1]")} IN (
            SELECT {parse_integer_sql("f[1]")} FROM ({_csv_fields_sql("user_log_lines")})
            WHERE f[6] = '1111' AND {parse_integer_sql("f[7]", "INT")} = 2))
    SELECT 'gender' AS dimension, gender AS code, count(*) AS count FROM buyers GROUP BY gender
    UNION ALL SELECT 'age_range', age_range, count(*) FROM buyers GROUP BY age_range
"""


def buyer_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw exports as CSV and count sale-day buyers by gender and by age code."""
    return report_buyer_counts(
        spark,
        get_table_path(data_dir, "user_log_lines"),
        get_table_path(data_dir, "user_info_lines"),
    )
