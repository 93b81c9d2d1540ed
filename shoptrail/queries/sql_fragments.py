"""Shared DuckDB SQL fragments for the reference statements defined alongside the queries."""

AGE_BANDS_SQL = """
    SELECT * FROM (VALUES ('<18', [1]), ('18-24', [2]), ('25-29', [3]), ('30-34', [4]), ('35-39', [5]),
                          ('40-49', [6]), ('>=50', [7, 8])) bands(age_band, codes)
"""

SHARE_BUCKETS_SQL = f"""
    SELECT 'age' AS dimension, age_band AS bucket, codes FROM ({AGE_BANDS_SQL})
    UNION ALL VALUES ('gender', 'female', [0]), ('gender', 'male', [1])
"""


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Build an expression that parses optionally signed ASCII digits as an integer and returns null otherwise."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def split_fields_sql(table: str) -> str:
    """Build a query that splits each line on commas into a list column ``f``, dropping trailing empty fields."""
    return f"""
        SELECT *, CASE WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END AS f
        FROM {table}
    """


def leaderboard_sql(actions_sql: str, key: str, group: str = "", k: int = 100) -> str:
    """Build a query for the top ``k`` keys in ``actions_sql`` by summed ``action_type``, overall or per group."""
    group_prefix, partition_clause = (
        (f"{group}, ", f"PARTITION BY {group}") if group else ("", "")
    )
    return f"""
        SELECT {group_prefix}(row_number() OVER ({partition_clause} ORDER BY score DESC, {key}))::INT AS place, {key}, score
        FROM (SELECT {group_prefix}{key}, sum(action_type)::BIGINT AS score FROM ({actions_sql})
              WHERE {key} IS NOT NULL AND action_type IS NOT NULL GROUP BY ALL)
        QUALIFY place <= {k}
    """


def or_constant_sql(feature: str) -> str:
    """Build an expression that fills nulls in ``feature`` with -1 for age and gender, or 0 otherwise."""
    return f"coalesce({feature}, {-1 if feature in ('age_range', 'gender') else 0})"


def feature_vector_sql(feature_columns: tuple[str, ...]) -> str:
    """Build an expression that assembles ``feature_columns`` into a vector, filling nulls with constants."""
    return f"[{', '.join(map(or_constant_sql, feature_columns))}]::DOUBLE[]"


PARSED_LOG_SQL = f"""
    SELECT line_no AS log_seq, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[2]")} AS item_id,
           {parse_integer_sql("f[3]")} AS cat_id, {parse_integer_sql("f[4]")} AS seller_id, {parse_integer_sql("f[5]")} AS brand_id,
           nullif(f[6], '') AS time_stamp, {parse_integer_sql("f[7]", "INT")} AS action_type
    FROM ({split_fields_sql("user_log_lines")})
    WHERE len(f) = 7 AND action_type IS NOT NULL
"""

CLEANED_PROFILES_SQL = """
    SELECT user_id, coalesce(nullif(age_range, 0), -1) AS age_range, coalesce(nullif(gender, 2), -1) AS gender
    FROM user_info
"""

ONE_PROFILE_PER_USER_SQL = f"""
    SELECT * FROM ({CLEANED_PROFILES_SQL}) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age_range DESC, gender DESC) = 1
"""

SALE_DAY_BUYERS_SQL = """
    SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2 AND user_id IS NOT NULL
"""
