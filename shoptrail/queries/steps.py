"""Individual job steps exposed as standalone queries, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.codes import ACTIONS, FEMALE, MALE, PURCHASE, UNDER_35
from shoptrail.functions import numbers, shoppers, text
from shoptrail.operators import (
    activity,
    aggregates,
    filters,
    joins,
    lines,
    profiles,
    ranking,
    reshape,
)
from shoptrail.queries.features import PAIR_ACTIVITY_SQL
from shoptrail.queries.sql_fragments import (
    AGE_BANDS_SQL,
    CLEANED_PROFILES_SQL,
    ONE_PROFILE_PER_USER_SQL,
    SALE_DAY_BUYERS_SQL,
    split_fields_sql,
    parse_integer_sql,
)
from shoptrail.schemas import (
    DOUBLE,
    LOG_RECORD_SCHEMA,
    LONG,
    PAIR_KEY_COLUMNS,
    STRING,
    build_schema,
)
from shoptrail.sources.readers import read_table, read_tables

DROP_HEADER_SQL = "SELECT * FROM user_log_lines WHERE line <> (SELECT arg_min(line, line_no) FROM user_log_lines)"


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every occurrence of the header from the raw log lines."""
    return lines.drop_header(read_table(spark, data_dir, "user_log_lines"))


SPLIT_FIELDS_SQL = (
    f"SELECT line_no, f AS fields FROM ({split_fields_sql('user_log_lines')})"
)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw log line into an array of fields."""
    return lines.with_fields(read_table(spark, data_dir, "user_log_lines")).drop("line")


FILTER_FIELD_COUNT_SQL = (
    f"SELECT line_no, line FROM ({split_fields_sql('user_log_lines')}) WHERE len(f) = 7"
)


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log lines that have exactly seven fields."""
    return lines.filter_field_count(
        read_table(spark, data_dir, "user_log_lines"), len(LOG_RECORD_SCHEMA)
    ).drop("fields")


def _select_raw_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_fields(spark, data_dir).select(
        "line_no", lines.field(LOG_RECORD_SCHEMA, "action_type").alias("action")
    )


PARSE_INT_SQL = f"""
    SELECT line_no, f[7] AS action, {parse_integer_sql("f[7]", "INT")} AS action_type FROM ({split_fields_sql("user_log_lines")})
"""


def parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw log line's action field and its parsed integer code."""
    return _select_raw_actions(spark, data_dir).withColumn(
        "action_type", text.parse_int(F.col("action"))
    )


FILTER_INTEGER_FIELD_SQL = (
    f"SELECT line_no, action FROM ({PARSE_INT_SQL}) WHERE action_type IS NOT NULL"
)


def filter_integer_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw log lines whose action field is a valid integer."""
    return lines.filter_integer_field(
        _select_raw_actions(spark, data_dir), F.col("action")
    )


FILTER_DAY_SQL = "SELECT * FROM user_log WHERE time_stamp = '1111'"


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to the sale day."""
    return filters.filter_day(read_table(spark, data_dir, "user_log"))


FILTER_NON_CLICKS_SQL = "SELECT * FROM user_log WHERE action_type <> 0"


def filter_non_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to non-click actions."""
    return filters.filter_non_clicks(read_table(spark, data_dir, "user_log"))


FILTER_PURCHASES_SQL = "SELECT * FROM user_log WHERE action_type = 2"


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to purchases."""
    return filters.filter_purchases(read_table(spark, data_dir, "user_log"))


DROP_NULL_ROWS_SQL = "SELECT * FROM user_info WHERE COLUMNS(*) IS NOT NULL"


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop profiles that have a null in any column."""
    return filters.drop_null_rows(read_table(spark, data_dir, "user_info"))


AGE_COHORT_SQL = "SELECT * FROM user_info WHERE age_range IN (1, 2, 3)"


def age_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of shoppers under 30."""
    return profiles.filter_age_cohort(read_table(spark, data_dir, "user_info"))


KNOWN_USERS_LENIENT_SQL = (
    "SELECT * FROM user_info WHERE age_range IS DISTINCT FROM 0 AND gender <> 2"
)


def known_users_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles used for buyer shares: those with a known gender and a known or null age."""
    return profiles.filter_known_users_lenient(read_table(spark, data_dir, "user_info"))


KNOWN_USERS_STRICT_SQL = "SELECT * FROM user_info WHERE age_range > 0 AND gender < 2"


def known_users_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles used for buyer counts: those with a known age and gender."""
    return profiles.filter_known_users_strict(read_table(spark, data_dir, "user_info"))


NORMALIZE_UNKNOWNS_SQL = CLEANED_PROFILES_SQL


def normalize_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null or unknown age and gender codes in the profiles with -1."""
    return profiles.normalize_unknowns(read_table(spark, data_dir, "user_info"))


AGE_BAND_SQL = f"""
    SELECT user_info.*, coalesce(age_band, 'unknown') AS age_band
    FROM user_info LEFT JOIN ({AGE_BANDS_SQL}) ON list_contains(codes, age_range)
"""


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``age_band`` label to each profile."""
    return read_table(spark, data_dir, "user_info").withColumn(
        "age_band", shoppers.age_band(F.col("age_range"))
    )


PAIR_KEY_SQL = "SELECT log_seq, user_id || ':' || item_id AS pair_key FROM user_log"


def pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a collision-free composite key from each log row's user and item IDs."""
    key = text.pair_key(F.col("user_id"), F.col("item_id"))
    return read_table(spark, data_dir, "user_log").select(
        "log_seq", key.alias("pair_key")
    )


PROJECT_COLUMNS_SQL = "SELECT user_id, seller_id AS merchant_id, item_id, cat_id, time_stamp, action_type FROM user_log"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the log columns used to build features, renamed to match the pair tables."""
    columns = ["user_id", "seller_id", "item_id", "cat_id", "time_stamp", "action_type"]
    return reshape.project_columns(
        read_table(spark, data_dir, "user_log"), columns, {"seller_id": "merchant_id"}
    )


CONFORM_SCHEMA_SQL = """
    SELECT label::DOUBLE AS label, user_id::VARCHAR AS user_id, merchant_id::VARCHAR AS merchant_id, row_id
    FROM train_pairs
"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast training pairs to the schema ML tools expect: a double label first, then string user and merchant IDs."""
    target_schema = build_schema(
        label=DOUBLE, user_id=STRING, merchant_id=STRING, row_id=LONG
    )
    return reshape.conform_schema(
        read_table(spark, data_dir, "train_pairs"), target_schema
    )


SPLIT_BY_LABEL_SQL = "SELECT *, IF(label = 1, 'minority', 'majority') AS side FROM train_pairs WHERE label IN (0, 1)"


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each labelled pair as minority or majority class for rebalancing."""
    class_splits = zip(
        ("minority", "majority"),
        filters.split_by_label(read_table(spark, data_dir, "train_pairs")),
    )
    return reshape.union_all(
        *(
            pairs_df.withColumn("side", F.lit(class_name))
            for class_name, pairs_df in class_splits
        )
    )


UNION_ALL_SQL = "SELECT * FROM train_pairs UNION ALL BY NAME SELECT * FROM test_pairs"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test pairs by column name."""
    return reshape.union_all(*read_tables(spark, data_dir, "train_pairs", "test_pairs"))


DISTINCT_BUYERS_SQL = SALE_DAY_BUYERS_SQL


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct shoppers who made a purchase on the sale day."""
    return aggregates.distinct_buyers(read_table(spark, data_dir, "user_log"))


_BUYER_PROFILES_SQL = f"({SALE_DAY_BUYERS_SQL}) JOIN user_info USING (user_id)"
JOIN_PROFILES_SQL = (
    f"SELECT *, count(*) AS n_profiles FROM {_BUYER_PROFILES_SQL} GROUP BY ALL"
)


def join_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sale-day buyers to their distinct profiles, with an occurrence count for each profile."""
    return joins.join_profiles(
        distinct_buyers(spark, data_dir), read_table(spark, data_dir, "user_info")
    )


CONDITIONAL_COUNTS_SQL = f"""
    SELECT count(*) AS total, count(*) FILTER (gender = 0) AS female, count(*) FILTER (gender = 1) AS male,
           count(*) FILTER (age_range IS NULL) AS blank_age
    FROM {_BUYER_PROFILES_SQL}
"""


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unfiltered buyer profiles: in total, by gender, and with a null age."""
    gender = F.col("gender")
    conditions = {
        "female": gender == FEMALE,
        "male": gender == MALE,
        "blank_age": F.col("age_range").isNull(),
    }
    return aggregates.conditional_counts(
        join_profiles(spark, data_dir), conditions, weight="n_profiles"
    )


SEMI_JOIN_COHORT_SQL = """
    SELECT * FROM user_log WHERE user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3, 4))
"""


def semi_join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to shoppers under 35 using a semi join."""
    log_df, profiles_df = read_tables(spark, data_dir, "user_log", "user_info")
    return joins.semi_join_cohort(
        log_df, profiles.filter_age_cohort(profiles_df, UNDER_35)
    )


ATTACH_PROFILES_SQL = (
    f"SELECT * FROM train_pairs LEFT JOIN ({ONE_PROFILE_PER_USER_SQL}) USING (user_id)"
)


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the training pairs to their demographics, without imputing missing values."""
    return joins.attach_profiles(
        *read_tables(spark, data_dir, "train_pairs", "user_info")
    )


ATTACH_FEATURES_SQL = f"SELECT * FROM train_pairs LEFT JOIN ({PAIR_ACTIVITY_SQL}) USING (user_id, merchant_id)"


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the training pairs to their activity counts, without imputing missing values."""
    pairs_df, log_df = read_tables(spark, data_dir, "train_pairs", "user_log")
    return joins.attach_features(
        pairs_df, activity.pair_activity(log_df, needed=pairs_df)
    )


ATTACH_COLUMNS_SQL = f"{ATTACH_PROFILES_SQL} LEFT JOIN ({PAIR_ACTIVITY_SQL}) USING (user_id, merchant_id)"


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training pairs' demographics and activity counts, keeping nulls to show which values get imputed."""
    counts_df = attach_features(spark, data_dir).drop(*PAIR_KEY_COLUMNS, "label")
    return joins.attach_columns(attach_profiles(spark, data_dir), counts_df)


ACTION_SCORE_SQL = """
    SELECT seller_id, sum(action_type)::BIGINT AS score FROM user_log
    WHERE seller_id IS NOT NULL AND action_type IS NOT NULL GROUP BY seller_id
"""


def action_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's popularity score across all days and shoppers."""
    return aggregates.action_score(read_table(spark, data_dir, "user_log"), "seller_id")


COUNT_BY_SQL = (
    f"SELECT age_range, count(*) AS count FROM {_BUYER_PROFILES_SQL} GROUP BY age_range"
)


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyer profiles by raw age code, including null and unknown values."""
    return aggregates.count_by(
        join_profiles(spark, data_dir), "age_range", weight="n_profiles"
    )


SORT_DESCENDING_SQL = f"{ACTION_SCORE_SQL} ORDER BY score DESC, seller_id"


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all merchants by popularity score in descending order."""
    return ranking.sort_descending(action_score(spark, data_dir), "score", "seller_id")


SHARE_BY_SQL = """
    SELECT *, n / nullif(total, 0) AS share
    FROM (SELECT code AS action_type, (SELECT count(*) FROM user_log WHERE user_log.action_type = code) AS n,
                 (SELECT count(*) FROM user_log) AS total
          FROM unnest([0, 1, 2, 3]) codes(code))
"""


def share_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action type's share of all log rows."""
    return aggregates.share_by(
        read_table(spark, data_dir, "user_log"), "action_type", ACTIONS
    )


INDICATOR_WEIGHT_SQL = """
    SELECT seller_id, action_type, count(*) AS count, count(*) FILTER (action_type = 2) AS purchases
    FROM user_log GROUP BY ALL
"""


def indicator_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows and purchases per merchant and action type."""
    counts_df = aggregates.count_by(
        read_table(spark, data_dir, "user_log"), "seller_id", "action_type"
    )
    return counts_df.withColumn(
        "purchases",
        numbers.indicator_weight(F.col("action_type") == PURCHASE, F.col("count")),
    )


def _pair_counts_sql(count_columns: str) -> str:
    return f"SELECT user_id, merchant_id, {count_columns} FROM ({PAIR_ACTIVITY_SQL})"


TOTAL_LOGS_SQL = _pair_counts_sql("total_logs")


def total_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per user and merchant."""
    return activity.total_logs(read_table(spark, data_dir, "user_log"))


UNIQUE_ITEM_IDS_SQL = _pair_counts_sql("unique_item_ids")


def unique_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct items per user and merchant."""
    return activity.unique_item_ids(read_table(spark, data_dir, "user_log"))


CATEGORIES_SQL = _pair_counts_sql("categories")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct categories per user and merchant."""
    return activity.categories(read_table(spark, data_dir, "user_log"))


BROWSE_DAYS_SQL = _pair_counts_sql("browse_days")


def browse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active days per user and merchant."""
    return activity.browse_days(read_table(spark, data_dir, "user_log"))


ACTION_COUNTS_SQL = _pair_counts_sql(
    "one_clicks, shopping_carts, purchase_times, favourite_times"
)


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, cart additions, purchases and favourites per user and merchant."""
    return activity.action_counts(read_table(spark, data_dir, "user_log"))
