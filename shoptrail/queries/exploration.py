"""Exploratory queries for the distributions, completeness and correlations of inputs and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import aggregates, correlation
from shoptrail.operators.ranking import preview
from shoptrail.plans import exploration
from shoptrail.queries.feature_tables import (
    INPUT_TABLES,
    build_all_features,
    build_train_features,
)
from shoptrail.queries.features import PAIR_FEATURES_SQL, TRAIN_FEATURES_SQL
from shoptrail.queries.sql_fragments import AGE_BANDS_SQL, CLEANED_PROFILES_SQL
from shoptrail.schemas import FEATURE_COLUMNS, PAIR_KEY_COLUMNS
from shoptrail.sources.readers import read_table, read_tables
from shoptrail.sources.workspace import materialize

LOG_PREVIEW_SQL = """
    SELECT (row_number() OVER (ORDER BY log_seq))::INT AS place, * FROM user_log QUALIFY place <= 20
"""


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 log rows in file order."""
    return preview(read_table(spark, data_dir, "user_log"), "log_seq", 20)


VALUE_FREQUENCIES_SQL = f"""
    WITH profiles AS ({CLEANED_PROFILES_SQL})
    SELECT 'age_range' AS column_name, code, (SELECT count(*) FROM profiles WHERE age_range = code) AS n
    FROM unnest([-1, 1, 2, 3, 4, 5, 6, 7, 8]) codes(code)
    UNION ALL SELECT 'gender', code, (SELECT count(*) FROM profiles WHERE gender = code)
    FROM unnest([-1, 0, 1]) codes(code)
    UNION ALL SELECT 'action_type', code, (SELECT count(*) FROM user_log WHERE action_type = code)
    FROM unnest([0, 1, 2, 3]) codes(code)
"""


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each defined age, gender and action code."""
    return exploration.compute_code_frequencies(
        *read_tables(spark, data_dir, "user_info", "user_log")
    )


AGE_BAND_DISTRIBUTION_SQL = f"""
    SELECT age_band, (SELECT count(*) FROM ({CLEANED_PROFILES_SQL}) WHERE list_contains(codes, age_range)) AS n
    FROM ({AGE_BANDS_SQL} UNION ALL SELECT 'unknown', [-1])
"""


def age_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per age band, including unknown ages."""
    return exploration.compute_age_band_distribution(
        read_table(spark, data_dir, "user_info")
    )


AGE_GENDER_CROSSTAB_SQL = f"SELECT age_range, gender, count(*) AS n FROM ({CLEANED_PROFILES_SQL}) GROUP BY ALL"


def age_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per age code and gender."""
    return exploration.compute_age_gender_crosstab(
        read_table(spark, data_dir, "user_info")
    )


DAY_HISTOGRAM_SQL = """
    WITH days AS (SELECT time_stamp::BIGINT AS v FROM user_log WHERE regexp_full_match(time_stamp, '[0-9]{1,9}')),
    extent AS (SELECT IF(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS low, max(v) + pad AS high FROM days)
    SELECT bin::INT AS bin, low + bin * (high - low) / 9 AS lo, low + (bin + 1) * (high - low) / 9 AS hi,
           (SELECT count(*) FROM days WHERE 9 * (v - low) >= bin * (high - low)
                                        AND (9 * (v - low) < (bin + 1) * (high - low) OR bin = 8)) AS n
    FROM (SELECT *, unnest(range(9)) AS bin FROM extent WHERE low IS NOT NULL)
"""


def day_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows in nine equal-width bins of the numeric ``time_stamp``."""
    return exploration.compute_day_histogram(read_table(spark, data_dir, "user_log"))


def _profile_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, stats.non_null, stats.n_rows,
               CASE stats.dtype WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                                ELSE lower(stats.dtype) END AS dtype
        FROM (UNPIVOT (SELECT {{dtype: typeof(min(COLUMNS(*))), non_null: count(COLUMNS(*)), n_rows: count(*)}}
                       FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE stats)
    """


PROFILE_COLUMNS_SQL = f"""
    WITH features AS ({PAIR_FEATURES_SQL}),
    train_features AS (SELECT * EXCLUDE (source, row_id) FROM features WHERE source = 'train'),
    test_features AS (SELECT * EXCLUDE (source, row_id, label) FROM features WHERE source = 'test')
    SELECT table_name, column_name, dtype, non_null, n_rows
    FROM ({" UNION ALL ".join(map(_profile_sql, (*INPUT_TABLES, "train_features", "test_features")))})
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each column in the four input tables and two feature tables."""
    features = materialize(build_all_features(spark, data_dir), "features")
    tables = {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}
    tables["train_features"] = features.filter(F.col("source") == "train").select(
        *PAIR_KEY_COLUMNS, "label", *FEATURE_COLUMNS
    )
    tables["test_features"] = features.filter(F.col("source") == "test").select(
        *PAIR_KEY_COLUMNS, *FEATURE_COLUMNS
    )
    return exploration.profile_tables(tables)


NON_NULL_COUNTS_BY_LABEL_SQL = f"""
    SELECT label, count(COLUMNS(* EXCLUDE (row_id, label))) FROM ({TRAIN_FEATURES_SQL})
    WHERE label IS NOT NULL GROUP BY label
"""


def non_null_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each column of the training features, grouped by label."""
    return aggregates.non_null_counts_by(
        build_train_features(spark, data_dir).drop("row_id"), "label"
    )


CLASS_BALANCE_SQL = """
    SELECT *, n / total AS share
    FROM (SELECT label, count(*) AS n, (SELECT count(*) FROM train_pairs) AS total
          FROM train_pairs WHERE label IS NOT NULL GROUP BY label)
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training pairs."""
    return aggregates.class_balance(read_table(spark, data_dir, "train_pairs"))


CORRELATION_MATRIX_SQL = f"""
    WITH cells AS (
        SELECT row_id, name, (v::HUGEINT - quantile_disc(v, 0.5) OVER (PARTITION BY name))::DOUBLE AS v
        FROM ({TRAIN_FEATURES_SQL}) UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (row_id))))),
    names AS (SELECT unnest({["label", *PAIR_KEY_COLUMNS, *FEATURE_COLUMNS]}) AS name)
    SELECT col_a, col_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (SELECT a.name AS col_a, b.name AS col_b FROM names a, names b)
    LEFT JOIN (SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y FROM cells a JOIN cells b USING (row_id)
               WHERE x IS NOT NULL AND y IS NOT NULL) USING (col_a, col_b)
    GROUP BY col_a, col_b
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the label, id and feature columns of the training pairs."""
    return correlation.correlation_matrix(
        build_train_features(spark, data_dir),
        ["label", *PAIR_KEY_COLUMNS, *FEATURE_COLUMNS],
    )
