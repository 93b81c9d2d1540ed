"""Queries for activity counts and the feature tables built from them."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.features import save_features
from shoptrail.ml import vectors
from shoptrail.operators import activity
from shoptrail.plans import conversion, drift
from shoptrail.queries.feature_tables import INPUT_TABLES, build_all_features
from shoptrail.queries.sql_fragments import (
    ONE_PROFILE_PER_USER_SQL,
    feature_vector_sql,
    or_constant_sql,
)
from shoptrail.schemas import FEATURE_COLUMNS, MODEL_FEATURE_COLUMNS
from shoptrail.sources.readers import read_table, get_table_path
from shoptrail.sources.workspace import new_workspace_path

_ACTIVITY_COUNTS_SQL = """
    count(item_id) AS total_logs, count(DISTINCT item_id) AS unique_item_ids,
    count(DISTINCT cat_id) AS categories, count(DISTINCT time_stamp) AS browse_days,
    count(item_id) FILTER (action_type = 0) AS one_clicks,
    count(item_id) FILTER (action_type = 1) AS shopping_carts,
    count(item_id) FILTER (action_type = 2) AS purchase_times,
    count(item_id) FILTER (action_type = 3) AS favourite_times
"""

PAIR_ACTIVITY_SQL = f"""
    SELECT user_id, seller_id AS merchant_id, {_ACTIVITY_COUNTS_SQL}
    FROM user_log WHERE user_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY user_id, seller_id
"""


def pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight activity counts for each user-merchant pair in the log."""
    return activity.pair_activity(read_table(spark, data_dir, "user_log"))


MERCHANT_ACTIVITY_SQL = f"""
    SELECT seller_id, {_ACTIVITY_COUNTS_SQL}, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (action_type = 2) AS buyers
    FROM user_log WHERE seller_id IS NOT NULL GROUP BY seller_id
"""


def merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight activity counts per merchant, plus distinct visitor and buyer counts."""
    return activity.merchant_activity(read_table(spark, data_dir, "user_log"))


PRESALE_INTEREST_CONVERSION_SQL = """
    SELECT seller_id, count(*) AS interests, count(bought) AS converted, converted / interests AS rate
    FROM (SELECT DISTINCT seller_id, user_id, item_id FROM user_log
          WHERE action_type IN (1, 3) AND regexp_full_match(time_stamp, '[0-9]{4}') AND time_stamp < '1111'
            AND seller_id IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT seller_id, user_id, item_id, TRUE AS bought FROM user_log
               WHERE action_type = 2 AND time_stamp = '1111') USING (seller_id, user_id, item_id)
    GROUP BY seller_id
"""


def presale_interest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's conversion rate from presale add-to-carts and favourites to sale-day purchases."""
    return conversion.compute_presale_conversion(
        read_table(spark, data_dir, "user_log")
    )


MERCHANT_REPEAT_COHORTS_SQL = """
    WITH purchases AS (
        SELECT DISTINCT seller_id, user_id, try_strptime('2000' || time_stamp, '%Y%m%d')::DATE AS day FROM user_log
        WHERE action_type = 2 AND seller_id IS NOT NULL AND user_id IS NOT NULL
          AND regexp_full_match(time_stamp, '[0-9]{4}')),
    buyers AS (
        SELECT seller_id, list(day ORDER BY day) AS days FROM purchases WHERE day IS NOT NULL
        GROUP BY seller_id, user_id)
    SELECT seller_id, month(days[1])::INT AS first_month, count(*) AS new_buyers, count(days[2]) AS repeat_buyers,
           count(*) FILTER (list_contains(days[2:], DATE '2000-11-11')) AS sale_day_returners,
           repeat_buyers / new_buyers AS repeat_rate, median(days[2] - days[1]) AS median_days
    FROM buyers GROUP BY seller_id, first_month
"""


def merchant_repeat_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat rate, days to repurchase and returning sale-day buyers per merchant and first-purchase month."""
    return conversion.compute_merchant_repeat_cohorts(
        read_table(spark, data_dir, "user_log")
    )


_UNFILLED_FEATURES_SQL = f"""
    SELECT * FROM (SELECT 'train' AS source, row_id, user_id, merchant_id, label FROM train_pairs
                   UNION ALL SELECT 'test', row_id, user_id, merchant_id, NULL FROM test_pairs)
    LEFT JOIN ({ONE_PROFILE_PER_USER_SQL}) USING (user_id)
    LEFT JOIN ({PAIR_ACTIVITY_SQL}) USING (user_id, merchant_id)
"""

PAIR_FEATURES_SQL = f"""
    SELECT source, row_id, user_id, merchant_id, label,
           {", ".join(f"last_value({name} IGNORE NULLS) OVER earlier AS {name}" for name in FEATURE_COLUMNS)}
    FROM ({_UNFILLED_FEATURES_SQL})
    WINDOW earlier AS (PARTITION BY source ORDER BY row_id ROWS UNBOUNDED PRECEDING)
"""
TRAIN_FEATURES_SQL = (
    f"SELECT * EXCLUDE (source) FROM ({PAIR_FEATURES_SQL}) WHERE source = 'train'"
)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and reload the forward-filled features of the train and test pairs."""
    return save_features(
        spark,
        *(get_table_path(data_dir, table) for table in INPUT_TABLES),
        new_workspace_path(spark, "features"),
    )


PAIR_FEATURES_CONSTANT_FILL_SQL = f"""
    SELECT source, row_id, user_id, merchant_id, label,
           {", ".join(f"{or_constant_sql(name)} AS {name}" for name in FEATURE_COLUMNS)}
    FROM ({_UNFILLED_FEATURES_SQL})
"""


def pair_features_constant_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the train and test pairs, filling nulls with constants."""
    return build_all_features(spark, data_dir, fill="constant")


ASSEMBLE_FEATURES_SQL = f"""
    SELECT source, row_id, label, {feature_vector_sql(MODEL_FEATURE_COLUMNS)} AS features FROM ({PAIR_FEATURES_SQL})
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the nine-element feature vectors used as model input."""
    return vectors.assemble_features(build_all_features(spark, data_dir)).select(
        "source", "row_id", "label", "features"
    )


FEATURE_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT * FROM (SELECT source, unnest({list(FEATURE_COLUMNS)}) AS feature, unnest([{", ".join(FEATURE_COLUMNS)}]) AS value
                       FROM ({PAIR_FEATURES_SQL}))
        WHERE value IS NOT NULL),
    sides AS (
        SELECT feature, count(*) FILTER (source = 'train') AS n_train, count(*) FILTER (source = 'test') AS n_test,
               avg(value) FILTER (source = 'train') AS mean_train, avg(value) FILTER (source = 'test') AS mean_test
        FROM unnest({list(FEATURE_COLUMNS)}) names(feature) LEFT JOIN cells USING (feature) GROUP BY feature),
    gaps AS (
        SELECT feature, value,
               abs(sum(if(source = 'train', n_test, -n_train)) OVER (PARTITION BY feature ORDER BY value)) AS gap
        FROM cells JOIN sides USING (feature) WHERE n_train > 0 AND n_test > 0)
    SELECT sides.*, gap / (n_train * n_test) AS distance, value AS at_value
    FROM sides LEFT JOIN (SELECT DISTINCT ON (feature) * FROM gaps ORDER BY gap DESC, value) USING (feature)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift as the Kolmogorov-Smirnov distance between its train and test distributions."""
    return drift.compute_feature_drift(build_all_features(spark, data_dir))
